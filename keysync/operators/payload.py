"""Outbound rows for the API: sending profiles, de-duplication and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keysync.functions import as_text, extract_parenthesized, truncate

BATCH_ROWS = 100

MATERIAL_PROFILE = ("code", "description", "uom", "brand", "category", "description2", "purchaseuom")
MATERIAL_CUT = ("uom", "purchaseuom", "category")


def material_profile(rows: DataFrame) -> list[Column]:
    """The columns of the material profile over `rows`: NULL and absent ones as '', units and category cut to two characters."""
    cols = []
    for c in MATERIAL_PROFILE:
        v = F.coalesce(F.col(c), F.lit("")) if c in rows.columns else F.lit("")
        cols.append((truncate(v, 2) if c in MATERIAL_CUT else v).alias(c))
    return cols


def payload_material(rows: DataFrame) -> DataFrame:
    """Material rows in the material profile; rows without a unit ('' or '0') are not sent; distinct."""
    return rows.select(*material_profile(rows)).filter(~F.col("uom").isin("", "0")).distinct()


MODEL_PROFILE = (
    "code", "description", "code2", "uom", "category", "subcategory", "brand", "family", "season", "prstatus", "ext_id",
)


def model_profile() -> list[Column]:
    """The columns of the model profile as plain text: brand reduced to its parenthesized code, NULL as ''."""
    return [as_text(extract_parenthesized(F.col(c)) if c == "brand" else F.col(c)).alias(c) for c in MODEL_PROFILE]


def payload_model(rows: DataFrame) -> DataFrame:
    """Model rows in the model profile, with `valid` false when the code or the
    description was NULL (such rows go to rejects)."""
    valid = F.col("code").isNotNull() & F.col("description").isNotNull()
    return rows.select(*model_profile(), valid.alias("valid"))


def distinct_payloads(rows: DataFrame) -> DataFrame:
    """Each distinct payload once, with `copies`, the number of input rows that gave it."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def batch_payloads(
    rows: DataFrame,
    entity: Column | str,
    payload: Column,
    size: int = BATCH_ROWS,
    buckets: int | None = None,
    is_json: bool = False,
) -> DataFrame:
    """Pack payloads into JSON array batches of at most `size`.

    With n payloads of an entity there are exactly ceil(n / size) batches and
    at most one is short. Payloads are spread over `buckets` (by default the
    session's shuffle partition count) by a hash of their content, so a large
    entity is numbered in many tasks; each bucket
    fills whole batches on its own, and only its remainder (fewer than `size`
    rows) is numbered on across buckets, from a running total of their counts. Numbering follows content,
    not arrival, so a retried task rebuilds the same batches.

    `payload` is a struct (serialized with JSON nulls kept) or, with
    `is_json`, text that already holds one JSON object.

    Columns: entity, batch (a stable id), batch_rows, body.
    """
    if buckets is None:
        buckets = max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    ent = F.col(entity) if isinstance(entity, str) else entity
    p = rows.select(ent.alias("entity"), payload.alias("_p"))
    as_json = F.col("_p") if is_json else F.to_json(F.col("_p"), {"ignoreNullFields": "false"})
    p = p.withColumn("_json", as_json)
    p = p.withColumn("_bucket", F.pmod(F.xxhash64("_json"), F.lit(buckets)))
    w = Window.partitionBy("entity", "_bucket")
    p = p.withColumn("_rn", F.row_number().over(w.orderBy("_json")) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(w)
    )
    full = F.floor(F.col("_n") / size) * size
    whole = p.filter(F.col("_rn") < full).withColumn(
        "batch", F.concat_ws("-", F.lit("b"), F.col("_bucket").cast("string"), F.floor(F.col("_rn") / size).cast("string"))
    )
    left_over = F.count(F.lit(1)) % size
    before = Window.partitionBy("entity").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = p.groupBy("entity", "_bucket").agg(left_over.alias("_left")).select(
        "entity", "_bucket", F.coalesce(F.sum("_left").over(before), F.lit(0)).alias("_start")
    )
    rest = p.filter(F.col("_rn") >= full).join(starts, ["entity", "_bucket"]).withColumn(
        "batch", F.concat_ws("-", F.lit("r"), F.floor((F.col("_start") + F.col("_rn") - full) / size).cast("string"))
    )
    both = whole.select("entity", "batch", "_json").unionByName(rest.select("entity", "batch", "_json"))
    grouped = both.groupBy("entity", "batch").agg(F.sort_array(F.collect_list("_json")).alias("_items"))
    return grouped.select(
        "entity",
        "batch",
        F.size("_items").alias("batch_rows"),
        F.concat(F.lit("["), F.array_join("_items", ","), F.lit("]")).alias("body"),
    )
