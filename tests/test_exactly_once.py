"""Batches that count once: lost replies, tasks that fail, and the receipts of both."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from keysync.jobs.payloads import new_site_batches
from keysync.sinks.exactly_once import BatchWriter, read_receipts

PUTS: Counter = Counter()


class Deaf:
    """Replies to every second request only, and never about the batch `lost`."""

    def __init__(self, root: str):
        pass

    def put(self, batch_key: str, body: str) -> int | None:
        PUTS[batch_key] += 1
        return 200 if PUTS[batch_key] % 2 == 0 and batch_key != "lost" else None


def batches(*keys: str):
    return iter([pa.RecordBatch.from_pylist([{"batch_key": k, "batch_rows": 2, "body": "[]"} for k in keys])])


def test_only_listed_receipts_count(spark, tmp_path):
    options = {"transport": f"{__name__}:Deaf", "root": "", "receipts": f"{tmp_path}/receipts"}
    writer = BatchWriter(options)
    # The first task finished but its write failed, the last sent nothing.
    writer.abort([writer.write(batches("a", "b")), None])
    writer.commit([writer.write(batches("a", "b")), writer.write(batches("c")), writer.write(iter([]))])
    writer.commit([writer.write(batches("c"))])
    found = {r["batch_key"]: (r["batch_rows"], r["status"], r["sends"]) for r in read_receipts(spark, options["receipts"]).collect()}
    assert found == {k: (2, 200, 2) for k in "abc"}


def test_the_same_items_give_the_same_batches(spark, sf0001):
    first = {tuple(r) for r in new_site_batches(spark, sf0001).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert {tuple(r) for r in new_site_batches(spark, sf0001).collect()} == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(r[1] for r in first) <= 1000
