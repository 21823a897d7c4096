"""The history of API records over daily reads: which values each record held, from when to when.

A read adds only what it changes: versions that end and versions that begin.
A record that is missing ends its version only if the read got every page that
it asked for, since a record on an unread page may still exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.functions import normalize_key
from keysync.sources.changes import ChangeLog
from keysync.sources.pages import page_positions, usable_pages

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def values_digest(record: Column) -> Column:
    """A digest of a record, a map, that neither the order of fields nor fields without a value change."""
    held = F.map_entries(F.map_filter(record, lambda _, value: value.isNotNull()))
    return F.sha2(F.to_json(F.array_sort(held)), 256)


def records_of_read(pages: DataFrame) -> DataFrame:
    """The records of a read, the last of each entity and key: entity, key, description, digest."""
    record = F.posexplode(F.from_json("body", "array<map<string,string>>")).alias("position", "record")
    rows = usable_pages(pages).select("entity", "skip", record).where(F.col("record").isNotNull())
    own = F.struct(F.col("record")["description"].alias("description"), values_digest(F.col("record")).alias("digest"))
    last = rows.groupBy("entity", normalize_key(F.col("record")["code"]).alias("key")).agg(
        F.max_by(own, F.struct("skip", "position")).alias("last")
    )
    return last.select("entity", "key", "last.*")


class RecordHistory:
    """Versions of every API record, kept under `path`.

    Each read is stored as the versions that it ends or begins, so what it costs to store grows with what changed.
    """

    def __init__(self, spark: SparkSession, path: str, merge_after: int = 16):
        self.log = ChangeLog(spark, path, HISTORY_SCHEMA, ["entity", "key", "valid_from"], merge_after=merge_after)

    def read(self) -> DataFrame:
        """A row for each version: entity, key, valid_from, description, digest and valid_to, NULL while it holds."""
        return self.log.read()

    def add(self, pages: DataFrame, date: dt.date) -> bool:
        """Add the read of a date, given its page fetches; False if that date was added before, which changes nothing.

        Reads are added in the order of their dates.
        """
        number = date.toordinal()
        if number in self.log.versions():
            return False
        today = F.lit(date)
        whole = page_positions(pages).groupBy("entity").agg(F.min("usable").alias("whole"))
        now = records_of_read(pages).select("entity", "key", F.struct("description", "digest").alias("now"))
        held = self.read().where("valid_to is null").select("entity", "key", F.struct("valid_from", "description", "digest").alias("old"))
        both = held.join(now, ["entity", "key"], "full").join(whole, "entity", "left")
        ends = F.col("old").isNotNull() & F.when(F.col("now").isNull(), F.coalesce("whole", F.lit(False))).otherwise(
            F.col("old.digest") != F.col("now.digest")
        )
        begins = F.col("now").isNotNull() & (F.col("old").isNull() | ends)
        ended = F.when(ends, F.struct("old.valid_from", "old.description", "old.digest", today.alias("valid_to")))
        begun = F.when(begins, F.struct(today.alias("valid_from"), "now.description", "now.digest", F.lit(None).cast("date").alias("valid_to")))
        changed = both.select("entity", "key", F.explode(F.array_compact(F.array(ended, begun))).alias("row"))
        self.log.add(changed.select("entity", "key", "row.*"), number)
        return True
