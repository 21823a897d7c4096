"""The history of API records: what a read says, and what it can't say."""

from __future__ import annotations

import datetime as dt
import json

from keysync.sources.record_history import RecordHistory


def test_reads_add_versions_and_unread_pages_end_none(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    a, b = {"code": "A", "description": "one"}, {"code": "B", "description": None, "uom": "KG"}
    # Made-up reads: B lacks its empty field on the second, whose other page fails; A is gone on the third.
    reads = [
        [(1, 0, 200, json.dumps([a, b]))],
        [(2, 0, 200, json.dumps([{"uom": "KG", "code": "B"}])), (3, 1000, 500, "{}")],
        [(4, 0, 200, json.dumps([{"code": "b", "uom": "KG"}]))],
    ]
    history = RecordHistory(spark, str(tmp_path))
    for day, fetches in zip(days, reads):
        rows = [(fetch, "MAT", skip, status, dt.datetime.combine(day, dt.time()), body) for fetch, skip, status, body in fetches]
        pages = spark.createDataFrame(rows, "fetch_id long, entity string, skip long, http_status int, fetched_at timestamp_ntz, body string")
        assert history.add(pages, day)
    assert not history.add(pages, days[2])
    found = sorted((r["key"], r["description"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.read().collect())
    assert found == [("a", "one", 1, 3), ("b", None, 1, 3), ("b", None, 3, None)]
