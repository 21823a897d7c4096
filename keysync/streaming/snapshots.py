"""Syncing from the page stream, one complete collection at a time.

A key missing from a partly landed collection is not a delete, so an entity
is synced only once its landed collection is complete: positions 0, 1000,
2000, ... up to the last all have a good fetch and the last page is short
(fewer than 1,000 records; a collection whose size is a multiple of 1,000
ends with an empty page). Each micro-batch checks every code-list entity
and plans those that became complete, using the landed pages as the API read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.plans.entities import ENTITIES
from keysync.plans.reconcile import reconcile
from keysync.plans.spec import LOOKUP
from keysync.session import work_dir
from keysync.sources.pages import complete_collections
from keysync.sources.snapshot import fresh_folder
from keysync.sources.tables import Catalog
from keysync.streaming.landing import complete_parts, land_stream, latest_version, page_stream

PLAN_SCHEMA = "epoch bigint, entity string, key string, status string, action string"


def streaming_sync_on_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code-list plans triggered from the page stream, each only once its collection is complete.

    Columns: epoch, entity, key, status, action (one row per key of each
    entity planned in that micro-batch); no rows when no collection is
    complete. The chosen fetches are joined back to the page table to form the
    API read of the plan.
    """
    folder = fresh_folder(work_dir(spark), "stream-sync")
    catalog = Catalog(spark, base_dir)
    lookups = {e.name: e for e in ENTITIES if e.kind == LOOKUP}
    done: set[str] = set()

    def on_version(session: SparkSession, epoch_id: int) -> None:
        landed = latest_version(session, f"{folder}/landed")
        ready = [r["entity"] for r in complete_collections(landed).collect() if r["entity"] in lookups]
        todo = [e for e in ready if e not in done]
        if not todo:
            return
        chosen = landed.filter(F.col("entity").isin(*todo)).select("fetch_id")
        snapshot = catalog.replaced("plm_page", catalog.plm_page.join(chosen, "fetch_id", "left_semi"))
        for name in todo:
            plan = reconcile(lookups[name], snapshot)
            plan.select(F.lit(epoch_id).cast("bigint").alias("epoch"), "entity", "key", "status", "action").write.parquet(
                f"{folder}/plans/{name}.{uuid.uuid4().hex[:8]}"
            )
            done.add(name)

    stream = page_stream(spark, base_dir, "plm_page.parquet")
    query = land_stream(stream, f"{folder}/landed", f"{folder}/checkpoint", on_version).trigger(availableNow=True).start()
    query.awaitTermination()
    parts = complete_parts(spark, f"{folder}/plans")
    return spark.read.schema(PLAN_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], PLAN_SCHEMA)
