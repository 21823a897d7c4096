"""Sending batches so that each counts once, also when replies get lost and tasks run again.

Every batch carries a key made from its rows. The API applies a batch whose key
it hasn't seen and only acknowledges one that it knows, so a batch may be sent as
often as it takes. A task keeps its receipts in a file of its own, and the
write lists the files of the tasks that count when all have finished; receipts
of tasks that failed or ran twice are never read.
"""

from __future__ import annotations

import importlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from keysync.sinks.batches import TransportError

RECEIPTS = pa.schema([("batch_key", pa.string()), ("batch_rows", pa.int32()), ("status", pa.int32()), ("sends", pa.int32())])
RECEIPT_COLUMNS = "batch_key string, batch_rows int, status int, sends int"


@dataclass
class Sent(WriterCommitMessage):
    """Where a task's receipts are; None if it had nothing to send."""

    file: str | None


class BatchWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.transport, self.root, self.receipts = options["transport"], options["root"], options["receipts"]
        self.tries = int(options.get("tries", "5"))

    def _send(self, client, batch: dict) -> dict:
        for sends in range(1, self.tries + 1):
            status = client.put(batch["batch_key"], batch["body"])
            # Without a reply nobody knows whether the batch arrived; its key makes sending it again harmless.
            if status is not None:
                return {"batch_key": batch["batch_key"], "batch_rows": batch["batch_rows"], "status": status, "sends": sends}
        raise TransportError(f"batch {batch['batch_key']}: no reply to {self.tries} sends")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        module, _, name = self.transport.partition(":")
        client = getattr(importlib.import_module(module), name)(self.root)
        rows = [self._send(client, part.slice(k, 1).to_pylist()[0]) for part in iterator for k in range(part.num_rows)]
        if not rows:
            return Sent(None)
        store, folder = fs.FileSystem.from_uri(self.receipts)
        store.create_dir(folder, recursive=True)
        file = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, RECEIPTS), f"{folder}/{file}", filesystem=store)
        return Sent(file)

    def commit(self, messages: list[Sent | None]) -> None:
        """List the receipts that count: one short name a task."""
        store, folder = fs.FileSystem.from_uri(self.receipts)
        store.create_dir(f"{folder}/lists", recursive=True)
        files = pa.table({"file": pa.array([m.file for m in messages if m and m.file], pa.string())})
        pq.write_table(files, f"{folder}/lists/{uuid.uuid4().hex}.parquet", filesystem=store)

    def abort(self, messages: list[Sent | None]) -> None:
        """Nothing to undo: receipts that aren't listed don't count, and the next write sends every batch again."""


class BatchTarget(DataSource):
    """`df.write.format("keysync-batches")`; df has batch_key, batch_rows and body."""

    @classmethod
    def name(cls) -> str:
        return "keysync-batches"

    def schema(self) -> str:
        return "batch_key string, batch_rows int, body string"

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options)


def with_keys(batches: DataFrame) -> DataFrame:
    """Batches (entity, batch_rows, body) with a key that the same rows always have."""
    return batches.select(F.sha2(F.concat_ws("\n", "entity", "body"), 256).alias("batch_key"), "batch_rows", "body")


def send_once(batches: DataFrame, transport: str, root: str, receipts: str) -> DataFrame:
    """Send batches (batch_key, batch_rows, body) and return a receipt for each: batch_key, batch_rows, status, sends.

    transport: 'module:Class' of the API's client, built with `root` on the
    executors; its `put(batch_key, body)` returns the status, or None if no reply
    came. receipts: a folder that all executors reach. If the write fails, call it again
    with the same batches and folder.
    """
    spark = batches.sparkSession
    spark.dataSource.register(BatchTarget)
    tasks = spark.sparkContext.defaultParallelism
    columns = batches.select("batch_key", "batch_rows", "body").repartition(tasks, "batch_key")
    options = {"transport": transport, "root": root, "receipts": receipts}
    columns.write.format("keysync-batches").options(**options).mode("append").save()
    return read_receipts(spark, receipts)


def read_receipts(spark: SparkSession, receipts: str) -> DataFrame:
    """One receipt for each batch that finished writes sent; of several, the one with the fewest sends."""
    listed = spark.read.schema("file string").parquet(f"{receipts}/lists")
    rows = spark.read.schema(RECEIPT_COLUMNS).option("pathGlobFilter", "*.parquet").parquet(receipts)
    rows = rows.select("*", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"))
    kept = rows.join(listed, "file", "left_semi").groupBy("batch_key").agg(F.min(F.struct("sends", "batch_rows", "status")).alias("r"))
    return kept.select("batch_key", "r.batch_rows", "r.status", "r.sends")
