"""Reading a `limit`/`skip` paged JSON collection into a landing table.

`PagedJsonSource` is a Spark data source (`spark.read.format("keysync-pages")`):
partition i of n fetches pages i, i + n, i + 2n, ... of one collection until
it meets a short page (so up to n - 1 empty pages past the end are fetched
too), and emits one landing row per fetch (entity, skip,
fetch_id, http_status, fetched_at, body, records). `records` is the length of
a good reply's JSON array (NULL otherwise), counted while the reply is at
hand, so choosing among fetches later never rereads the bodies. Requests leave from executors and
their number in flight is the partition count.

The transport is injected by name (`transport` option, a class importable on
executors, built with the `root` option), so tests and offline runs use a
folder of saved replies and production code plugs in its HTTP client.

`resume_ingest` restarts an interrupted read: it asks for every position
without a good page, appends the replies, and goes on, past failed pages too,
until every collection has its end; landed rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from keysync.sources.pages import PAGE_SIZE, fetch_log, page_positions

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("skip", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("records", T.IntegerType()),
    ]
)


class FolderPages:
    """Replies saved as `<root>/<entity>/<skip>.json`; past the last saved page the
    reply is an empty array, as a paged API answers beyond the end.

    root: an absolute path or the URI of a folder that all executors can reach.
    """

    def __init__(self, root: str):
        self.root = root

    def get(self, entity: str, skip: int, limit: int) -> tuple[int, str]:
        store, root = fs.FileSystem.from_uri(self.root)
        path = f"{root}/{entity}/{skip}.json"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return 200, "[]"
        with store.open_input_stream(path) as page:
            return 200, page.read().decode()


def make_transport(name: str, root: str):
    """Build a transport from 'module:Class' and its root option."""
    module, _, cls = name.partition(":")
    return getattr(importlib.import_module(module), cls)(root)


def fetch_id_of(entity: str, skip: int, attempt_ns: int) -> int:
    """A fetch id that rises with time (nanoseconds of the attempt), unique per entity and position."""
    return attempt_ns + (hash((entity, skip)) & 0xFFFF)


def count_records(body: str | None) -> int | None:
    """The length of a JSON array; None if the text is anything else."""
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return len(value) if isinstance(value, list) else None


class _Stride(InputPartition):
    def __init__(self, index: int, stride: int):
        self.index, self.stride = index, stride


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.entity = options["entity"]
        self.stride = int(options.get("partitions", "4"))
        self.limit = int(options.get("limit", str(PAGE_SIZE)))
        self.transport = options.get("transport", "keysync.sources.paged:FolderPages")
        self.root = options.get("root", "")

    def partitions(self):
        return [_Stride(i, self.stride) for i in range(self.stride)]

    def read(self, partition: _Stride):
        transport = make_transport(self.transport, self.root)
        page = partition.index
        while True:
            skip = page * self.limit
            status, body = transport.get(self.entity, skip, self.limit)
            stamp = time.time_ns()
            n = count_records(body) if status == 200 else None
            yield (fetch_id_of(self.entity, skip, stamp), self.entity, skip, int(status),
                   dt.datetime.now(), body, n)
            if n is None or n < self.limit:
                break
            page += partition.stride


class PagedJsonSource(DataSource):
    """`spark.read.format("keysync-pages").option("entity", ...).option("root", ...).load()`."""

    @classmethod
    def name(cls) -> str:
        return "keysync-pages"

    def schema(self):
        return LANDING_SCHEMA

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the `keysync-pages` format available to `spark.read`."""
    spark.dataSource.register(PagedJsonSource)


def read_collection(spark: SparkSession, entity: str, transport: str, root: str, partitions: int = 4) -> DataFrame:
    """Fetch a whole collection as landing rows.

    Every evaluation fetches again, so write the result to the landing table
    once and read that table afterwards.
    """
    register(spark)
    return (
        spark.read.format("keysync-pages")
        .option("entity", entity).option("transport", transport).option("root", root)
        .option("partitions", str(partitions))
        .load()
    )


def requests(transport: str, root: str, limit: int, schema: T.StructType) -> Callable[[DataFrame], DataFrame]:
    """Asks the API for positions (entity, skip), one request each, and gives the replies as landing rows."""

    def fetch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_transport(transport, root)
        for part in parts:
            rows = []
            for entity, skip in zip(part["entity"], part["skip"]):
                status, body = client.get(entity, int(skip), limit)
                n = count_records(body) if status == 200 else None
                rows.append((fetch_id_of(entity, int(skip), time.time_ns()), entity, int(skip), int(status),
                             pd.Timestamp.now(), body, n))
            frame = pd.DataFrame(rows, columns=LANDING_SCHEMA.names)
            frame["records"] = frame["records"].astype("Int32")
            yield frame[schema.names]

    def ask(positions: DataFrame) -> DataFrame:
        # One row a task: requests leave side by side, however few rows there are.
        tasks = positions.sparkSession.sparkContext.defaultParallelism
        return positions.repartition(tasks, "entity", "skip").mapInPandas(fetch, schema)

    return ask


def positions_to_ask(landed: DataFrame, limit: int, ahead: int, collections: DataFrame | None = None) -> DataFrame:
    """Positions (entity, skip) without a good page, up to the end of each collection.

    A short page ends its collection. Where none was read yet, the end is
    unknown, and `ahead` positions after the last good page are listed too.
    collections: (entity) of those to read; by default, those with a landed page.
    """
    positions = page_positions(landed)
    names = (positions if collections is None else collections).select("entity").distinct()
    last = positions.groupBy("entity").agg(
        F.max(F.when(F.col("usable"), F.struct("skip", "records"))).alias("good"), F.max("skip").alias("tried")
    )
    full = F.coalesce(F.col("good.records") >= limit, F.lit(True))
    after = F.coalesce(F.col("good.skip"), F.lit(-limit)) + F.when(full, F.lit(ahead * limit)).otherwise(F.lit(0))
    end = F.greatest(after, F.coalesce("tried", F.lit(0)))
    wanted = names.join(last, "entity", "left").select("entity", F.explode(F.sequence(F.lit(0).cast("long"), end, F.lit(limit).cast("long"))).alias("skip"))
    return wanted.join(positions.filter("usable").select("entity", "skip"), ["entity", "skip"], "left_anti")


def finish_read(
    spark: SparkSession,
    landing_path: str,
    ask: Callable[[DataFrame], DataFrame],
    limit: int = PAGE_SIZE,
    collections: DataFrame | None = None,
    ahead: int = 8,
) -> DataFrame:
    """Fetch every position without a good page, to the end of every collection, and append the replies.

    ask: gives the landing rows of positions (entity, skip), as `requests` does.
    A failed page may have others behind it, so each round looks past it:
    `ahead` pages first, then twice as many as the round before. A position is
    asked once per call, and the call ends with a round that brings no good
    page. Returns the fetches made in this call; landed rows are never rewritten.
    """
    schema = spark.read.parquet(landing_path).schema
    staged = f"{landing_path.rstrip('/')}-resume-{uuid.uuid4().hex}"
    made: list[str] = []
    while True:
        landed = spark.read.schema(schema).parquet(landing_path)
        todo = positions_to_ask(landed, limit, ahead * 2 ** min(len(made), 10), collections)
        if made:
            todo = todo.join(spark.read.schema(schema).parquet(*made).select("entity", "skip"), ["entity", "skip"], "left_anti")
        # Stored, so that `ask` can use the positions more than once.
        todo.write.parquet(f"{staged}/asked={len(made)}")
        todo = spark.read.schema(todo.schema).parquet(f"{staged}/asked={len(made)}")
        part = f"{staged}/round={len(made)}"
        ask(todo).select(*schema.names).write.parquet(part)
        new = spark.read.schema(schema).parquet(part)
        made.append(part)
        new.write.mode("append").parquet(landing_path)
        if fetch_log(new).filter("records is not null").isEmpty():
            return spark.read.schema(schema).parquet(*made)


def resume_ingest(spark: SparkSession, landing_path: str, transport: str, root: str, limit: int = PAGE_SIZE) -> DataFrame:
    """`finish_read` with requests through a transport.

    New fetches carry `records` only when the landing table already does, so its files keep one schema.
    """
    columns = spark.read.parquet(landing_path).columns
    schema = T.StructType([f for f in LANDING_SCHEMA.fields if f.name in columns])
    return finish_read(spark, landing_path, requests(transport, root, limit, schema), limit)
