"""Jobs whose result SQL cannot state, checked against exact or brute-force versions."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F
from keysync.jobs import pages, payloads, sync
from keysync.plans.entities import BY_NAME, MAT, SUP
from keysync.plans.pipeline import collections_read
from keysync.plans.reconcile import left_side, reconcile, right_records
from keysync.sources.tables import Catalog
from keysync.streaming import snapshots


def test_batches_cover_every_material_key_once(spark, sf001):
    out = payloads.batch_payloads(spark, sf001).collect()
    keys = left_side(MAT, Catalog(spark, sf001)).count()
    assert len(out) == math.ceil(keys / 100)
    assert sum(1 for r in out if r["batch_rows"] < 100) <= 1
    sent = [(p["code"], p["description"]) for r in out for p in json.loads(r["body"])]
    assert len(sent) == keys == sum(r["batch_rows"] for r in out)
    rows = left_side(MAT, Catalog(spark, sf001)).select("code", "description").collect()
    assert sorted(sent, key=repr) == sorted([(r["code"], r["description"]) for r in rows], key=repr)


def test_sent_batches_have_receipts(spark, sf0001):
    receipts = payloads.write_json_batches(spark, sf0001).collect()
    assert receipts and all(r["status"] == 200 for r in receipts)
    assert all(r["batch_rows"] <= 100 for r in receipts if r["method"] == "POST")
    assert all(r["batch_rows"] <= 1000 for r in receipts if r["method"] == "PUT")


def test_stream_sync_plans_complete_collections_like_a_batch_plan(spark, sf0001):
    got = snapshots.streaming_sync_on_snapshots(spark, sf0001)
    catalog = Catalog(spark, sf0001)
    for entity in [r["entity"] for r in got.select("entity").distinct().collect()]:
        want = reconcile(BY_NAME[entity], catalog).select("key", "status", "action")
        mine = got.filter(F.col("entity") == entity).select("key", "status", "action")
        assert sorted(mine.collect()) == sorted(want.collect())


def test_withheld_entities_say_what_to_mend(spark, sf001):
    withheld = {r["entity"]: r for r in sync.withheld_entities(spark, sf001).collect()}
    pages_read = collections_read(Catalog(spark, sf001).plm_page)
    assert {e for e in BY_NAME if BY_NAME[e].collection not in pages_read} <= set(withheld)
    for name, r in withheld.items():
        if name in pages_read:
            assert r["pages_to_read"] == 0 and r["deletes"] > BY_NAME[name].max_delete_share * r["left_keys"]
        else:
            assert "pages" in r["reason"]


def test_landing_quarantines_unreadable_pages(spark, sf001):
    landed = pages.land_api_pages(spark, sf001)
    assert landed.count() == right_records(SUP, Catalog(spark, sf001)).count()
