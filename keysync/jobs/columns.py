"""Jobs that apply one standardization rule to a whole ERP or API column.

Each lists the distinct values of a column beside their standardized form, so
a data team can review what a rule does to the real data before a sync
relies on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.functions import (
    as_text,
    bool_text,
    escape_spaces,
    extract_parenthesized,
    fallback_if_empty,
    fallback_if_null,
    first_number,
    first_token,
    fold,
    is_legacy_encoded,
    keep_digits,
    normalize_key,
    parse_flag,
    prefix_by_category,
    repair_encoding,
    timestamp_text,
    truncate,
)
from keysync.plans.entities import COLLECTION, MODEL_FIELDS, PRODUCT_CATEGORIES, PRODUCT_GROUP, SEASON, lookup_rows
from keysync.sources.pages import MODEL_RECORD, page_records, usable_pages
from keysync.sources.tables import Catalog


def normalize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match key of every distinct ERP item code."""
    items = Catalog(spark, base_dir).erp_item
    return items.select("item_no").distinct().select("item_no", normalize_key("item_no").alias("key"))


def fold_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison form of every distinct ERP item description (NULL included)."""
    items = Catalog(spark, base_dir).erp_item
    return items.select("description").distinct().select("description", fold("description").alias("folded"))


def truncate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit, purchase unit, brand and category cut to two characters, per item read."""
    items = Catalog(spark, base_dir).erp_item
    return items.select(
        "read_seq",
        truncate("base_uom").alias("uom"),
        truncate("purch_uom").alias("purchaseuom"),
        truncate("brand_code").alias("brand"),
        truncate("item_category").alias("category"),
    ).dropDuplicates(["read_seq"])


def keep_digits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digits of every distinct collection code, the form model families are compared in."""
    items = Catalog(spark, base_dir).erp_item
    return items.select("collection").distinct().select("collection", keep_digits("collection").alias("digits"))


def _model_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_records(Catalog(spark, base_dir).plm_page, "MOD", MODEL_RECORD)


def extract_parenthesized_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code in parentheses of every distinct brand value the API sends for models."""
    brands = _model_records(spark, base_dir).select("brand").distinct()
    return brands.select("brand", extract_parenthesized("brand").alias("code"))


def first_token_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status number (first space-delimited token) of every distinct ERP item status."""
    items = Catalog(spark, base_dir).erp_item
    return items.select("item_status").distinct().select("item_status", first_token("item_status").alias("token"))


def first_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP product-group value (first run of digits) of every distinct API model subcategory."""
    subs = _model_records(spark, base_dir).select("subcategory").distinct()
    return subs.select("subcategory", first_number("subcategory").alias("number"))


def parse_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The API's free-text dropped flag, every distinct value over all collections, as a boolean."""
    pages = Catalog(spark, base_dir).plm_page
    flag_only = T.ArrayType(T.StructType([T.StructField("dropped", T.StringType())]))
    values = usable_pages(pages).select(F.explode(F.from_json("body", flag_only)).alias("r")).select("r.dropped")
    return values.distinct().select("dropped", parse_flag("dropped").alias("flag"))


def stringify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor columns as the plain text the API expects."""
    vendors = Catalog(spark, base_dir).erp_vendor
    return vendors.select(
        "vendor_no",
        as_text("country").alias("country"),
        as_text("blocked").alias("blocked"),
        bool_text(F.col("blocked") == 0).alias("active"),
        timestamp_text("modified_at").alias("modified"),
    )


def repair_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor names decoded from stored bytes: UTF-8 when valid, else ISO-8859-1."""
    vendors = Catalog(spark, base_dir).erp_vendor
    return vendors.select(
        "vendor_no", repair_encoding("name").alias("name"), is_legacy_encoded("name").alias("legacy")
    )


def standardize_model_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every left-side rule of the model entity, in order: the folded values its comparison uses."""
    items = Catalog(spark, base_dir).erp_item
    rows = items.filter(F.col("item_category").isin(*PRODUCT_CATEGORIES)).dropDuplicates(["read_seq"])
    shaped = rows.select(
        "read_seq",
        escape_spaces("item_no").alias("code"),
        F.col("base_uom").alias("uom"),
        F.col("item_category").alias("category"),
        prefix_by_category(F.col("item_category"), F.col("product_group")).alias("subcategory"),
        F.col("brand_code").alias("brand"),
        "season",
        F.col("no_2").alias("code2"),
        F.col("ext_item_id").cast("string").alias("ext_id"),
        F.col("collection").alias("family"),
        F.col("item_status").alias("prstatus"),
    )
    rules = {f.name: f for f in MODEL_FIELDS}
    order = ["uom", "category", "subcategory", "brand", "season", "code2", "ext_id", "family", "prstatus"]
    return shaped.select("read_seq", "code", *[rules[c].folded(F.col(c), "left").alias(c) for c in order])


def fallback_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collections take their code for a NULL description, seasons for an empty one."""
    rows = Catalog(spark, base_dir).erp_lookup.filter(F.col("table_name").isin(COLLECTION, SEASON))
    desc = (
        F.when(F.col("table_name") == COLLECTION, fallback_if_null("description", "code"))
        .otherwise(fallback_if_empty("description", "code"))
    )
    return rows.select("table_name", "code", desc.alias("description"))


def prefix_key_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-group keys that carry their category prefix."""
    rows = lookup_rows(Catalog(spark, base_dir), PRODUCT_GROUP)
    return rows.select("parent_code", "code", prefix_by_category("parent_code", "code").alias("key"))


def escape_key_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season codes with spaces encoded as the section sign, as the API keys them."""
    rows = lookup_rows(Catalog(spark, base_dir), SEASON).select("code").distinct()
    return rows.select("code", escape_spaces("code").alias("escaped"))


