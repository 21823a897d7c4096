"""Jobs over the landed API pages: choosing fetches, parsing records, restart and traffic."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.operators.report import run_metrics as traffic
from keysync.plans.entities import definition_id, requested_fields, route_of
from keysync.session import work_dir
from keysync.sinks.landing import land_records
from keysync.sources.paced import paced_read
from keysync.sources.paged import finish_read
from keysync.sources.pages import (
    MATERIAL_RECORD,
    SUPPLIER_RECORD,
    missing_positions,
    page_positions,
    page_records,
    rejected_pages,
)
from keysync.sources.snapshot import fresh_folder
from keysync.sources.tables import Catalog


def scan_paged_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every landed page position, the one fetch a sync may use and whether it is usable."""
    positions = page_positions(Catalog(spark, base_dir).plm_page)
    return positions.select("entity", "skip", "fetch_id", "usable", "records", "fetches")


MATERIAL_COLUMNS = (
    "code", "description", "description2", "code2", "uom", "category", "brand", "purchaseuom", "dropped", "ext_id",
)


def parse_json_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable material pages flattened to one typed row per record, in read order.

    Material positions without a usable fetch are written to a rejects table
    in the work folder; the record schema is declared, never inferred.
    """
    pages = Catalog(spark, base_dir).plm_page
    rejects = rejected_pages(pages, ["MAT"])
    rejects.write.parquet(fresh_folder(work_dir(spark), "rejected-pages"))
    recs = page_records(pages, "MAT", MATERIAL_RECORD)
    return recs.select("entity", "ordinal", *MATERIAL_COLUMNS)


def resume_paged_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page positions a restarted read still has to fetch: failed ones and the successors of full pages."""
    return missing_positions(Catalog(spark, base_dir).plm_page)


def finished_read(
    spark: SparkSession, landing_path: str, ask: Callable[[DataFrame], DataFrame], collections: DataFrame | None = None
) -> DataFrame:
    """Restart an API read that broke off, and return the records of the whole read.

    landing_path: the table of pages landed before, to which the new ones are
    added. ask and collections: see `finish_read`. One row per record: entity,
    skip, position in its page, code, description, and whether its page was
    fetched after the restart. Positions that failed again go to a table
    beside the landed pages, `<landing_path>-failed`.
    """
    new = finish_read(spark, landing_path, ask, collections=collections).select("entity", "skip").distinct()
    pages = spark.read.parquet(landing_path)
    rejected_pages(pages).write.parquet(f"{landing_path.rstrip('/')}-failed")
    text = T.StructType().add("code", "string").add("description", "string")
    records = page_records(pages, None, text).join(F.broadcast(new.withColumn("resumed", F.lit(True))), ["entity", "skip"], "left")
    return records.select(
        "entity", "skip", (F.col("ordinal") - F.col("skip")).cast("int").alias("position"), "code", "description",
        F.coalesce("resumed", F.lit(False)).alias("resumed"),
    )


def read_at_pace(positions: DataFrame, client: Any, folder: str, per_second: int = 10, attempts: int = 5, clock: Any = time) -> DataFrame:
    """Read an API's pages side by side within its request limit, and return the log of all requests.

    positions: entity and skip; other columns only go to the client. The other arguments are those of `paced_read`.
    Writes to `folder`: `requests`, the answers; `records`, a row for each record of a good answer, as
    JSON text; `unread`, the positions that never gave a good answer.
    """
    spark = positions.sparkSession
    entity = F.col("entity")
    asked = positions.withColumns({"defid": definition_id(entity), "fields": requested_fields(entity)})
    paced_read(asked, client, per_second, attempts, clock).write.parquet(f"{folder}/requests")
    requests = spark.read.parquet(f"{folder}/requests")
    good = F.col("records").isNotNull()
    records = F.posexplode(F.from_json("body", "array<string>")).alias("position", "record")
    requests.where(good).select("entity", "skip", records).write.parquet(f"{folder}/records")
    answered = requests.where(good).select("entity", "skip")
    positions.select("entity", "skip").join(answered, ["entity", "skip"], "left_anti").write.parquet(f"{folder}/unread")
    return requests.select("entity", "skip", "attempt", "second", "http_status", good.alias("good"), "defid", "fields")


def land_api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supplier pages landed as typed rows, with unreadable positions quarantined.

    Records go to a table partitioned by entity and quarantined positions to
    a rejects table, both in a fresh folder of the work area; the records
    are returned as read back from the landed table.
    """
    pages = Catalog(spark, base_dir).plm_page
    folder = fresh_folder(work_dir(spark), "landed-pages")
    landed = land_records(pages, ["SUP"], SUPPLIER_RECORD, folder)
    return landed.select("ordinal", "siteid", "defid", "objtype", "code", "description")


def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """API traffic per entity: requests, failed replies, usable pages and records received."""
    return traffic(Catalog(spark, base_dir).plm_page)


def route_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sending profile of every entity found in the pages, with its page count."""
    pages = Catalog(spark, base_dir).plm_page
    counts = pages.groupBy("entity").agg(F.count(F.lit(1)).alias("pages"))
    return counts.select("entity", route_of(F.col("entity")).alias("route"), "pages")
