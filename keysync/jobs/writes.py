"""Jobs that turn a plan into the next version of an ERP table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.functions import normalize_key
from keysync.operators.apply import (
    apply_deletes as delete_rows,
    apply_updates as update_rows,
    insert_from_template as from_template,
    insert_ignore_duplicates as ignore_duplicates,
    map_to_native as to_native,
    template_row,
)
from keysync.operators.plan import DELETE_LEFT, INSERT_LEFT, UPDATE_LEFT
from keysync.plans.entities import BRAND, CL, MAT, MATERIAL_CATEGORIES, UM, UNIT_OF_MEASURE, lookup_rows
from keysync.plans.reconcile import reconcile, reconcile_keys, right_records, right_side
from keysync.sources.tables import Catalog

LOOKUP_COLUMNS = ("table_name", "code", "description", "parent_code", "ext_code", "enabled", "modified_at")


def map_to_native(spark: SparkSession, base_dir: str) -> DataFrame:
    """API unit-of-measure records mapped onto the ERP code-list columns, one per key."""
    catalog = Catalog(spark, base_dir)
    records = right_side(UM, catalog)
    schema = catalog.erp_lookup.schema
    return to_native(
        records,
        {
            "table_name": F.lit(UNIT_OF_MEASURE),
            "code": F.col("code"),
            "description": F.col("description"),
            "ext_code": F.col("attrc02"),
        },
        schema,
    )


def _brand_template(catalog: Catalog) -> DataFrame:
    brands = lookup_rows(catalog, BRAND).select(*LOOKUP_COLUMNS)
    newest_first = -F.coalesce(F.unix_micros(F.col("modified_at").cast("timestamp")), F.lit(0))
    return template_row(brands, F.struct(F.col("code"), newest_first))


def insert_from_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full ERP brand rows for API-only brands never seen before, missing columns from a template row."""
    catalog = Catalog(spark, base_dir)
    planned = reconcile(CL, catalog)
    new_rows = planned.filter(F.col("action") == INSERT_LEFT).select(
        F.col("r.code").alias("code"), F.col("r.description").alias("description")
    )
    return from_template(new_rows, _brand_template(catalog), ["code", "description"])


def insert_ignore_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ERP brand list with API-only brand codes appended, skipping codes it already holds."""
    catalog = Catalog(spark, base_dir)
    target = lookup_rows(catalog, BRAND).select("code", "description")
    candidates = right_records(CL, catalog).select("code", "description", "ordinal").filter(F.col("code").isNotNull())
    fresh = ignore_duplicates(target, candidates, "code", ["ordinal"])
    return target.withColumn("source", F.lit("target")).unionByName(
        fresh.select("code", "description", F.lit("inserted").alias("source"))
    )


def apply_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ERP brand list with new API descriptions for keys changed only on the API side."""
    catalog = Catalog(spark, base_dir)
    planned = reconcile(CL, catalog)
    updates = planned.filter(F.col("action") == UPDATE_LEFT).select("key", F.col("r.description").alias("description"))
    target = lookup_rows(catalog, BRAND).select(*LOOKUP_COLUMNS[1:])
    return update_rows(target, updates, normalize_key(F.col("code")), ["description"])


def apply_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ERP item table without the materials deleted in the API since the last run."""
    catalog = Catalog(spark, base_dir)
    planned = reconcile_keys(MAT, catalog)
    deleted = planned.filter(F.col("action") == DELETE_LEFT).select("key")
    items = catalog.erp_item.select("read_seq", "item_no", "item_category")
    kept = delete_rows(items, deleted, normalize_key(F.col("item_no")), F.col("item_category").isin(*MATERIAL_CATEGORIES))
    return kept.select("read_seq", "item_no")
