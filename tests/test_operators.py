"""Operators on small tables built here: batching, ledger, writes, pages and state."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keysync.functions import normalize_key
from keysync.operators.apply import apply_deletes, insert_ignore_duplicates
from keysync.operators.payload import batch_payloads
from keysync.operators.state import append_tombstones, prune_tombstones
from keysync.sources.pages import missing_positions, page_positions, page_records
from keysync.sources.snapshot import STATE_SCHEMA, StateStore


@pytest.mark.parametrize("n", [0, 1, 99, 100, 250, 1001])
def test_batches_hold_every_payload_once(spark, n):
    rows = spark.createDataFrame([("E", f"c{i:05d}", None if i % 7 == 0 else f"d{i}") for i in range(n)] or [("E", "x", "y")],
                                 "entity string, code string, description string")
    if n == 0:
        rows = rows.filter(F.lit(False))
    out = batch_payloads(rows, "entity", F.struct("code", "description"), size=100, buckets=8).collect()
    sizes = sorted(r["batch_rows"] for r in out)
    assert len(out) == math.ceil(n / 100)
    assert sum(1 for s in sizes if s < 100) <= 1
    codes = [item["code"] for r in out for item in json.loads(r["body"])]
    assert sorted(codes) == [f"c{i:05d}" for i in range(n)]
    assert all(s <= 100 for s in sizes)


def test_batch_keeps_json_nulls(spark):
    rows = spark.createDataFrame([("E", "a", None)], "entity string, code string, description string")
    body = batch_payloads(rows, "entity", F.struct("code", "description")).first()["body"]
    assert json.loads(body) == [{"code": "a", "description": None}]


def test_existing_ledger_entry_wins(spark):
    ledger = spark.createDataFrame(
        [(1, "MAT", "X1", None), (2, "MAT", "X1", "later"), (3, "MOD", "X2", "kept")],
        "ledger_id long, entity string, code string, description string",
    )
    new = spark.createDataFrame(
        [("MAT", "X1", "new"), ("MAT", "X3", None), ("MAT", "x2", "other entity code")],
        "entity string, code string, description string",
    )
    got = {(r["entity"], r["code"]): r["description"] for r in append_tombstones(ledger, new).collect()}
    assert got == {
        ("MAT", "X1"): "No description", ("MOD", "X2"): "kept",
        ("MAT", "X3"): "No description", ("MAT", "x2"): "other entity code",
    }


def test_prune_ledger_by_match_key(spark):
    ledger = spark.createDataFrame([(1, "MAT", " a1 ", "d"), (2, "MAT", "gone", "d"), (3, "MOD", "A1", "d")],
                                   "ledger_id long, entity string, code string, description string")
    api = spark.createDataFrame([("MAT", "A1"), ("MAT", "A1")], "entity string, code string")
    assert [r["ledger_id"] for r in prune_tombstones(ledger, api).collect()] == [1]


def test_insert_ignore_duplicates_is_idempotent(spark):
    target = spark.createDataFrame([("A",), ("B",)], "code string")
    cands = spark.createDataFrame([("B", 1, "x"), ("C", 3, "late"), ("C", 2, "early")], "code string, ordinal long, description string")
    first = insert_ignore_duplicates(target, cands, "code", ["ordinal"])
    assert [(r["code"], r["description"]) for r in first.collect()] == [("C", "early")]
    grown = target.unionByName(first.select("code"))
    assert insert_ignore_duplicates(grown, cands, "code", ["ordinal"]).count() == 0


def test_deletes_stay_in_scope(spark):
    items = spark.createDataFrame([(1, "A1", "RM"), (2, "a1 ", "PF"), (3, "B", "RM")], "read_seq long, item_no string, cat string")
    gone = spark.createDataFrame([("a1",)], "key string")
    kept = apply_deletes(items, gone, normalize_key(F.col("item_no")), F.col("cat") == "RM")
    assert sorted(r["read_seq"] for r in kept.collect()) == [2, 3]


PAGE = "fetch_id long, entity string, skip long, http_status int, fetched_at timestamp_ntz, body string"


def pages(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    full = json.dumps([{"code": f"c{i}", "description": f"d{i}"} for i in range(1000)])
    return spark.createDataFrame(
        [
            (1, "E", 0, 200, t, full),
            # A refetch of the same position, a cut-off body and a failed reply (made up for the test).
            (2, "E", 0, 200, t, json.dumps([{"code": "c0", "description": "new"}] * 1000)),
            (3, "E", 1000, 200, t, '[{"code": "x", "descr'),
            (4, "E", 1000, 500, t, '{"error": "upstream timeout"}'),
            (5, "F", 0, 200, t, "[]"),
            (6, "G", 0, 200, t, json.dumps([{"code": "g", "description": None, "extra": 1}])),
            (7, "G", 1000, 200, t, "[]"),
        ],
        PAGE,
    )


def test_page_choice_and_restart_list(spark):
    p = pages(spark)
    pos = {(r["entity"], r["skip"]): (r["fetch_id"], r["usable"], r["records"]) for r in page_positions(p).collect()}
    assert pos == {("E", 0): (2, True, 1000), ("E", 1000): (4, False, None), ("F", 0): (5, True, 0),
                   ("G", 0): (6, True, 1), ("G", 1000): (7, True, 0)}
    todo = {(r["entity"], r["skip"], r["reason"], r["attempts"]) for r in missing_positions(p).collect()}
    assert todo == {("E", 1000, "failed", 2)}
    recs = page_records(p, "G").collect()
    assert [(r["ordinal"], r["code"], r["description"]) for r in recs] == [(0, "g", None)]
    assert {r["description"] for r in page_records(p, "E").collect()} == {"new"}


def test_state_store_commits_last(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="state-"))
    assert store.previous().count() == 0
    rows = spark.createDataFrame([(None, "CL", "k", "a", "a", [], None)], STATE_SCHEMA).drop("run_id")
    store.commit(rows, store.next_run_id())
    store.record_failure(2)
    assert store.next_run_id() == 3
    prev = store.previous(["CL"]).collect()
    assert [(r["run_id"], r["key"]) for r in prev] == [(1, "k")]
    with pytest.raises(FileExistsError):
        store.commit(rows, 1)
    assert os.path.isdir(store.state_path)


def failing_transport():
    """A transport whose every request fails, standing for an unreachable API (made up for the test).

    Built inside a function so that it travels to the Python workers by value.
    """

    class FailingTransport:
        def send(self, entity, batch, method, body):
            raise ConnectionError("no route to host")

    return FailingTransport()


def test_prefix_predicates_cover_every_row_once(spark):
    from keysync.sources.jdbc import prefix_predicates

    rows = spark.createDataFrame([("A1",), ("B2",), ("C3",), (None,), ("a4",), ("O'x",)], "code string")
    rows.createOrReplaceTempView("codes")
    preds = prefix_predicates("code", ["A", "B", "O'"])
    hits = [spark.sql(f"SELECT code FROM codes WHERE {p}").collect() for p in preds]
    assert sorted(len(h) for h in hits) == [1, 1, 1, 3]
    assert sum(len(h) for h in hits) == rows.count()
