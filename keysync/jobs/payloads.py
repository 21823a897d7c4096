"""Jobs that build, de-duplicate, batch and send the rows bound for the API."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.functions import flag_from_enabled, is_blank, normalize_key, repair_encoding, truncate
from keysync.operators.payload import batch_payloads as pack
from keysync.operators.payload import distinct_payloads as count_copies
from keysync.operators.payload import payload_material as material_profile
from keysync.operators.payload import payload_model as model_profile
from keysync.operators.plan import INSERT_RIGHT, UPDATE_BOTH, UPDATE_RIGHT
from keysync.operators.prepare import keyed, last_per_key
from keysync.plans.entities import CL, ENTITIES, MAT, MO, MOD, SUP, UM, material_items
from keysync.plans.pipeline import plan_all
from keysync.plans.reconcile import left_side, reconcile
from keysync.plans.sync import outbound, outbound_batches
from keysync.session import work_dir
from keysync.sinks.batches import DirectoryTransport, send_batches
from keysync.sinks.exactly_once import with_keys
from keysync.sources.snapshot import fresh_folder
from keysync.sources.tables import Catalog


def payload_for_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """API insert rows for unit-of-measure codes only in the ERP and never seen before."""
    planned = reconcile(UM, Catalog(spark, base_dir)).filter(F.col("action") == INSERT_RIGHT)
    return planned.select(F.col("l.code").alias("code"), F.col("l.description").alias("description"),
                          F.col("l.attrc02").alias("attrc02"))


def payload_for_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """API update rows for brand keys whose ERP description changed since the last run (raw ERP values)."""
    planned = reconcile(CL, Catalog(spark, base_dir)).filter(F.col("action").isin(UPDATE_RIGHT, UPDATE_BOTH))
    return planned.select("key", F.col("l.code").alias("code"), F.col("l.description").alias("description"))


def payload_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ERP template-header list as API code-list rows, dropped derived from enabled."""
    rows = last_per_key(keyed(MO.left(Catalog(spark, base_dir))), "key", list(MO.left_order))
    return rows.select(
        F.lit("MO").alias("tblcode"), "code", "description",
        flag_from_enabled(F.col("native.enabled")).alias("dropped"), "attrc02",
    )


def payload_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier rows to create in the API: vendors the API lacks and no earlier run saw, code and name."""
    catalog = Catalog(spark, base_dir)
    # Of vendors with one key, the last may lack a name while another has one.
    new_keys = reconcile(SUP, catalog, keep_blank=True).filter(F.col("action") == INSERT_RIGHT).select("key")
    vendors = catalog.erp_vendor.select(
        normalize_key("vendor_no").alias("key"), F.col("vendor_no").alias("code"), repair_encoding("name").alias("description")
    )
    rows = vendors.join(new_keys, "key", "left_semi").filter(~is_blank("description"))
    return rows.select("code", "description").distinct()


def payload_material(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material rows to create in the API, in the material profile (units and category cut, unitless rows out)."""
    planned = reconcile(MAT, Catalog(spark, base_dir)).filter(F.col("action") == INSERT_RIGHT)
    rows = planned.select(*[F.col("l").getField(c).alias(c) for c in ("code", "description", "uom", "brand", "category", "description2", "purchaseuom")])
    return material_profile(rows)


def payload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP product items shaped as API model rows in plain text.

    A row whose item number or description is NULL is flagged invalid and
    written to a rejects table in the work folder; only valid rows are sent.
    """
    items = MOD.left(Catalog(spark, base_dir)).withColumn("key", normalize_key("native.item_no"))
    result = model_profile(last_per_key(items, "key", ["read_seq"]))
    result.filter(~F.col("valid")).write.parquet(fresh_folder(work_dir(spark), "rejected-models"))
    return result


def distinct_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical outbound material rows collapsed, each distinct payload once with its copy count."""
    items = material_items(Catalog(spark, base_dir))
    rows = items.select(
        F.coalesce(F.col("item_no"), F.lit("")).alias("code"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(truncate("base_uom"), F.lit("")).alias("uom"),
    )
    return count_copies(rows)


def batch_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material payloads packed into JSON array batches of at most 100 rows."""
    rows = left_side(MAT, Catalog(spark, base_dir))
    payload = F.struct(F.col("code").alias("code"), F.col("description").alias("description"))
    return pack(rows.withColumn("entity", F.lit("MAT")), "entity", payload).select("entity", "batch_rows", "body")


def write_json_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send every entity's planned inserts and updates: a POST per code-list batch of at most
    100 rows, a PUT per asset batch of at most 1,000 rows. The transport here writes
    each batch to a file in the work folder; receipts come back as rows."""
    catalog = Catalog(spark, base_dir)
    folder = fresh_folder(work_dir(spark), "send")
    plans = plan_all(catalog, ENTITIES, f"{folder}/plan")
    reduce(DataFrame.unionByName, [outbound(s, plans[s.name]) for s in ENTITIES]).write.parquet(f"{folder}/outbound")
    batches = outbound_batches(spark.read.parquet(f"{folder}/outbound"), {e.name: e.kind for e in ENTITIES})
    receipts = send_batches(batches, DirectoryTransport(f"{folder}/api"))
    receipts.write.parquet(f"{folder}/receipts")
    return spark.read.parquet(f"{folder}/receipts")


def send_material_changes(spark: SparkSession, base_dir: str, transport=None) -> DataFrame:
    """Send the API every material that a sync creates or updates there, in the material profile.

    transport: where batches go (see `keysync.sinks.batches`), by default files
    in the work folder. One row per material: code, payload, batch, the reply's
    status (NULL without one) and whether the API took it. A reply speaks for
    its whole batch, so all rows of a refused one are also kept in the run's
    `retry` table, from which they can be batched again.
    """
    folder = fresh_folder(work_dir(spark), "send-materials")
    rows = outbound(MAT, reconcile(MAT, Catalog(spark, base_dir)))
    outbound_batches(rows, {MAT.name: MAT.kind}).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    send_batches(
        batches, transport or DirectoryTransport(f"{folder}/api"), spark.sparkContext.defaultParallelism
    ).write.parquet(f"{folder}/receipts")
    receipts = spark.read.parquet(f"{folder}/receipts").select("entity", "batch", "status")
    payloads = batches.select("entity", "batch", F.explode(F.from_json("body", "array<string>")).alias("payload"))
    sent = payloads.join(receipts, ["entity", "batch"]).withColumn("sent", F.coalesce(F.col("status").between(200, 299), F.lit(False)))
    sent.filter(~F.col("sent")).select("entity", "payload").write.parquet(f"{folder}/retry")
    return sent.select(F.get_json_object("payload", "$.code").alias("code"), "payload", "batch", "status", "sent")


def new_site_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ERP materials for an API site that holds none, in batches of at most 1,000: batch_key, batch_rows, body.

    Of items with one key the last read is sent; those without a unit or description are not.
    """
    catalog = Catalog(spark, base_dir)
    items = material_items(catalog).select(
        normalize_key("item_no").alias("key"), "read_seq", F.col("item_no").alias("code"), "description", "base_uom"
    )
    last = last_per_key(items, "key", ["read_seq"])
    sent = last.filter(~F.coalesce("base_uom", F.lit("")).isin("", "0") & ~is_blank("description"))
    payload = F.struct("code", "description", truncate("base_uom").alias("uom"))
    # The batches of the same items are the same in every session.
    buckets = max(8, catalog.row_count("erp_item") // 100_000)
    return with_keys(pack(sent, F.lit(MAT.name), payload, size=1000, buckets=buckets))
