"""Whole passes over the small tables: convergence, dry runs, and stream restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keysync.operators.plan import WRITE_ACTIONS
from keysync.plans.entities import CL, UM
from keysync.plans.pipeline import read_version, run_pass, sync_until_stable
from keysync.sources.snapshot import StateStore
from keysync.sources.tables import Catalog
from rows import diff


def test_second_pass_plans_no_writes(spark, sf0001):
    catalog = Catalog(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="until-stable-")
    store = StateStore(spark, os.path.join(folder, "state"))
    rounds = sync_until_stable(catalog, CL, os.path.join(folder, "rounds"), store, history_runs=catalog.sync_run)
    got = rounds.collect()
    last = max(r["round"] for r in got) if got else 1
    assert last <= 2
    assert not [r for r in got if r["round"] == last and r["action"] in WRITE_ACTIONS]


def test_dry_run_writes_nothing(spark, sf0001):
    catalog = Catalog(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="dry-")
    store = StateStore(spark, os.path.join(folder, "state"))
    result = run_pass(catalog, [UM, CL], os.path.join(folder, "run"), store, None, dry_run=True)
    assert result.run_id is None and not result.tables
    assert store.runs().count() == 0
    assert result.actions().count() > 0


def test_pass_applies_and_commits(spark, sf0001):
    catalog = Catalog(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="pass-")
    store = StateStore(spark, os.path.join(folder, "state"))
    import datetime as dt

    result = run_pass(catalog, [CL], os.path.join(folder, "run"), store, dt.datetime(2026, 7, 1),
                      ledger=catalog.tombstone, history_runs=catalog.sync_run)
    plan = result.plans["CL"]
    erp = read_version(spark, result.tables["erp_lookup"])
    # Other code lists are untouched; the brand list lost its delete_left keys.
    others = catalog.erp_lookup.filter(F.col("table_name") != "Brand")
    assert diff(erp.filter(F.col("table_name") != "Brand").collect(), others.collect()) == ""
    deleted = {r["key"] for r in plan.filter(F.col("action") == "delete_left").collect()}
    left_keys = {r[0] for r in erp.filter(F.col("table_name") == "Brand").select(F.lower(F.trim("code"))).collect()}
    assert not deleted & left_keys
    assert store.previous(["CL"]).count() == plan.count()
