"""Reports over a comparison or a plan: side by side, audit trail, traffic summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.plans.spec import FieldSpec
from keysync.sources.pages import fetch_log


def diff_report(compared: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Side-by-side rows: both codes and descriptions (raw, NULL on the absent side),
    a left and a right column per field (folded, '' on the absent side), status."""
    cols = [
        "key",
        F.col("l.code").alias("left_code"),
        F.col("r.code").alias("right_code"),
        F.col("l.description").alias("left_description"),
        F.col("r.description").alias("right_description"),
    ]
    for i, f in enumerate(fields):
        cols.append(F.col("fields")[i]["left"].alias(f"left_{f.name}"))
        cols.append(F.col("fields")[i]["right"].alias(f"right_{f.name}"))
    return compared.select(*cols, "status")


def change_audit(planned: DataFrame) -> DataFrame:
    """One row per differing value of a mismatched key: its previous and current values
    on both sides and the side history blames (NULL when it cannot tell)."""
    v = planned.filter(F.col("status") == "mismatch").select("entity", "key", F.explode("votes").alias("v"))
    return v.filter(F.col("v.differs")).select(
        "entity",
        "key",
        F.col("v.field").alias("field"),
        F.col("v.prev_left").alias("prev_left"),
        F.col("v.prev_right").alias("prev_right"),
        F.col("v.left").alias("left"),
        F.col("v.right").alias("right"),
        F.col("v.vote").alias("vote"),
    )


def run_metrics(pages: DataFrame) -> DataFrame:
    """API traffic per entity: requests, failed replies, usable page positions and records received."""
    log = fetch_log(pages)
    per_position = log.groupBy("entity", "skip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("records").isNull(), 1).otherwise(0)).alias("failed"),
        F.max(F.when(F.col("records").isNotNull(), F.struct("fetch_id", "records"))).alias("good"),
    )
    return per_position.groupBy("entity").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count("good").cast("bigint").alias("usable_pages"),
        F.coalesce(F.sum("good.records"), F.lit(0)).cast("bigint").alias("records"),
    )


def action_counts(planned: DataFrame) -> DataFrame:
    """Plan summary: keys per (entity, action)."""
    return planned.groupBy("entity", "action").agg(F.count(F.lit(1)).alias("keys"))
