"""Jobs that match the two sides of an entity and compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.operators.compare import (
    align_sides as align,
    blank_left_only,
    compare,
    descriptions_equal,
    missing_in_left as only_right,
    missing_in_right as only_left,
    split_by_status as split,
)
from keysync.operators.report import diff_report as side_by_side
from keysync.plans.entities import MAT, UM
from keysync.plans.reconcile import comparison, left_side, right_side
from keysync.session import work_dir
from keysync.sources.snapshot import fresh_folder
from keysync.sources.tables import Catalog


def _material_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog(spark, base_dir)
    return left_side(MAT, catalog), right_side(MAT, catalog)


def align_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP and API materials matched by key, one row per key found on either side."""
    aligned = align(*_material_sides(spark, base_dir))
    return aligned.select(
        "key", "in_left", "in_right",
        F.col("l.code").alias("left_code"), F.col("r.code").alias("right_code"),
        F.col("l.description").alias("left_description"), F.col("r.description").alias("right_description"),
    )


def missing_in_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """API materials whose key the ERP lacks."""
    left, right = _material_sides(spark, base_dir)
    return only_right(left, right).select("key", "code", "description")


def missing_in_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP materials whose key the API lacks, blank descriptions left out."""
    left, right = _material_sides(spark, base_dir)
    return only_left(left, right).select("key", F.col("code").alias("item_no"), "description")


def compare_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material descriptions of keys on both sides, equal ignoring ASCII case and outer white space."""
    aligned = align(*_material_sides(spark, base_dir)).filter(F.col("in_left") & F.col("in_right"))
    return aligned.select(
        "key",
        F.col("l.description").alias("left_description"),
        F.col("r.description").alias("right_description"),
        descriptions_equal(aligned).alias("equal"),
    )


def compare_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict per material key on both sides and per compared field, on folded values."""
    compared = compare(align(*_material_sides(spark, base_dir)), MAT.fields)
    both = compared.filter(F.col("in_left") & F.col("in_right"))
    return both.select("key", F.explode("fields").alias("f")).select(
        "key", F.col("f.field").alias("field"), F.col("f.left").alias("left"),
        F.col("f.right").alias("right"), F.col("f.equal").alias("equal"),
    )


def classify_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per unit-of-measure key: match, mismatch, left_only or right_only."""
    return comparison(UM, Catalog(spark, base_dir)).select("key", "status")


def drop_blank_left_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP-only material keys a sync ignores because their description is blank."""
    compared = compare(align(*_material_sides(spark, base_dir)), ())
    return compared.filter(blank_left_only(compared)).select(
        "key", F.col("l.code").alias("item_no"), F.col("l.description").alias("description")
    )


def split_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-of-measure results split into right-only, left-only and mismatch sets.

    Each set is written to its own folder under a fresh folder of the work
    area (`status=<name>`), and the sets are returned as read back.
    """
    compared = comparison(UM, Catalog(spark, base_dir))
    rows = compared.select("key", "status", F.coalesce(F.col("l.code"), F.col("r.code")).alias("code"))
    folder = fresh_folder(work_dir(spark), "split-by-status")
    for status, part in split(rows).items():
        part.select("key", "code").write.parquet(f"{folder}/status={status}")
    return spark.read.parquet(folder).select("key", "status", "code")


def diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-by-side unit-of-measure report with the compared field on each side and the status."""
    return side_by_side(comparison(UM, Catalog(spark, base_dir)), UM.fields)


def field_drift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per compared material field: keys on both sides, how many disagree, and how many of
    those are blank on one side. One global aggregate; every field gets a row."""
    compared = compare(align(*_material_sides(spark, base_dir)), MAT.fields)
    both = compared.filter(F.col("in_left") & F.col("in_right"))
    aggs = [F.count(F.lit(1)).alias("keys")]
    for i, _ in enumerate(MAT.fields):
        f = F.col("fields")[i]
        differs = ~f["equal"]
        aggs += [
            F.sum(F.when(differs, 1).otherwise(0)).alias(f"d{i}"),
            F.sum(F.when(differs & (f["left"] == ""), 1).otherwise(0)).alias(f"bl{i}"),
            F.sum(F.when(differs & (f["right"] == ""), 1).otherwise(0)).alias(f"br{i}"),
        ]
    totals = both.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                F.col("keys").cast("bigint").alias("keys"),
                F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("differing"),
                F.coalesce(F.col(f"bl{i}"), F.lit(0)).cast("bigint").alias("blank_left"),
                F.coalesce(F.col(f"br{i}"), F.lit(0)).cast("bigint").alias("blank_right"),
            )
            for i, f in enumerate(MAT.fields)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")

