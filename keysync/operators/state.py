"""State rows a run records, and the ledger of deletes that were not propagated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.functions import normalize_key

NO_DESCRIPTION = "No description"


def build_snapshot(compared: DataFrame, run_stamp: dt.datetime, raw: bool = False) -> DataFrame:
    """One state row per reported key, as seen before any write.

    Raw descriptions (NULL on the absent side; on a two-sided key whose
    folded descriptions are equal a NULL right is stored as ''), the folded
    field results when both stored descriptions are not NULL (else NULL), and
    the run stamp. With `raw`, a NULL right description stays NULL.
    """
    dl = F.col("l.description")
    dr = F.col("r.description")
    if not raw:
        both_equal = F.col("in_left") & F.col("in_right") & F.col("description_equal")
        dr = F.when(both_equal, F.coalesce(dr, F.lit(""))).otherwise(dr)
    both = dl.isNotNull() & dr.isNotNull()
    return compared.select(
        "entity",
        "key",
        dl.alias("description_left"),
        dr.alias("description_right"),
        F.when(both, F.col("fields")).alias("fields"),
        F.lit(run_stamp).cast("timestamp_ntz").alias("compared_at"),
    )


def append_tombstones(ledger: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Ledger plus new (entity, code, description) entries; an existing entry for the
    same (entity, code) wins (the smallest ledger_id), and a NULL description
    becomes 'No description'.

    Both inputs are keyed by (entity, code) with a grouped aggregate, so a
    code repeated many times does not gather in one task.
    """
    old = ledger.select(
        "entity", "code", "description", F.lit(0).alias("_src"), F.col("ledger_id").cast("bigint").alias("_rank")
    )
    new = new_entries.select(
        "entity", "code", "description", F.lit(1).alias("_src"), F.lit(0).cast("bigint").alias("_rank")
    )
    both = old.unionByName(new).select(
        "entity", "code", F.struct(F.col("_src"), F.col("_rank"), F.col("description")).alias("_o")
    )
    best = both.groupBy("entity", "code").agg(F.min("_o").alias("_o"))
    return best.select(
        "entity", "code", F.coalesce(F.col("_o.description"), F.lit(NO_DESCRIPTION)).alias("description")
    )


def extend_ledger(ledger: DataFrame, new_entries: DataFrame, stamp: dt.datetime) -> DataFrame:
    """The ledger as the next run reads it: one entry per (entity, code), the stored one with the
    smallest ledger_id or else the new one, which gets an id above all stored ones and the stamp."""
    top = ledger.agg(F.coalesce(F.max("ledger_id"), F.lit(0)).cast("bigint").alias("top"))
    kept = ledger.groupBy("entity", "code").agg(F.min(F.struct("ledger_id", "description", "added_at")).alias("e"))
    kept = kept.select(F.col("e.ledger_id").cast("bigint").alias("ledger_id"), "entity", "code", "e.description", "e.added_at")
    fresh = new_entries.groupBy("entity", "code").agg(F.min("description").alias("description")).join(
        kept.select("entity", "code"), ["entity", "code"], "left_anti"
    )
    # One row of one number: joining it to every new entry is bounded.
    fresh = fresh.withColumn("_one", F.lit(1)).join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one").select(
        (F.col("top") + 1 + F.monotonically_increasing_id()).alias("ledger_id"), "entity", "code", "description",
        F.lit(stamp).cast("timestamp_ntz").alias("added_at"),
    )
    return kept.unionByName(fresh).withColumn("description", F.coalesce("description", F.lit(NO_DESCRIPTION)))


def prune_tombstones(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Ledger entries whose code (by match key) is still held by a record of the same entity.

    `records` needs `entity` and `code`; it is reduced to distinct keys before the semi-join.
    """
    live = records.select("entity", normalize_key(F.col("code")).alias("_key")).distinct()
    keyed = ledger.withColumn("_key", normalize_key(F.col("code")))
    return keyed.join(live, ["entity", "_key"], "left_semi").select(*ledger.columns)


def tombstone_entries(planned: DataFrame) -> DataFrame:
    """New ledger entries from a plan: the tombstone rows, raw right code and description."""
    return planned.filter(F.col("action") == "tombstone").select(
        "entity", F.col("r.code").alias("code"), F.col("r.description").alias("description")
    )

