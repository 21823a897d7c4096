"""Whole-sync jobs: one entity, all entities, a dry run, repeated runs until stable.

Outputs of a run (plans, ERP table versions, sent batches and receipts,
ledger, committed state) go to a fresh folder of the work area named in
`spark.checkpoint.dir`; the landed pages stand in for the API read and a
directory transport for the API's write endpoint. `sync_entities` takes the
folder of a lasting state store, from which each run continues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.operators.plan import DELETE_LEFT, INSERT_LEFT, UPDATE_BOTH, UPDATE_LEFT, WRITE_ACTIONS
from keysync.plans.entities import CL, ENTITIES, MAT, MOD, SUP
from keysync.plans.pipeline import PassResult, continued, plan_all, run_pass
from keysync.plans.pipeline import sync_until_stable as repeat_until_stable
from keysync.plans.sync import outbound
from keysync.session import work_dir
from keysync.sinks.batches import DirectoryTransport
from keysync.sources.pages import missing_positions
from keysync.sources.snapshot import StateStore, fresh_folder
from keysync.sources.tables import Catalog


def _run(
    spark: SparkSession, base_dir: str, specs, label: str, dry_run: bool = False, state: str | None = None
) -> PassResult:
    folder = fresh_folder(work_dir(spark), label)
    store = StateStore(spark, state or f"{folder}/state")
    # The ERP's own tables are read anew for each run; only the ledger lives with the state.
    catalog = continued(Catalog(spark, base_dir), store, ["ledger"])
    return run_pass(
        catalog,
        specs,
        f"{folder}/run",
        store,
        dt.datetime.now().replace(microsecond=0),
        transport=DirectoryTransport(f"{folder}/api"),
        ledger=catalog.tombstone,
        dry_run=dry_run,
        history_runs=catalog.sync_run,
    )


def sync_lookup_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole two-way sync of the brand code list; returns the action taken per key."""
    return _run(spark, base_dir, [CL], "sync-brand").plans["CL"].select("key", "action")


def sync_supplier_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supplier sync: vendor names decoded, compared with API suppliers and history."""
    return _run(spark, base_dir, [SUP], "sync-supplier").plans["SUP"].select("key", "action")


def sync_material_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole material sync: six compared fields, votes, both-way writes and state.

    When the plan would delete more than the allowed share of ERP materials
    (as a failed API page causes) the writes are withheld and the plan is
    returned for review with `applied` false.
    """
    result = _run(spark, base_dir, [MAT], "sync-material")
    applied = MAT.name not in result.blocked
    return result.plans["MAT"].select("entity", "key", "status", "action", F.lit(applied).alias("applied"))


def sync_model_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole model sync: prefixed groups, escaped codes, nine compared fields, writes and state."""
    result = _run(spark, base_dir, [MOD], "sync-model")
    applied = MOD.name not in result.blocked
    return result.plans["MOD"].select("entity", "key", "status", "action", F.lit(applied).alias("applied"))


def _with_applied(result: PassResult) -> DataFrame:
    actions = result.actions()
    blocked = list(result.blocked)
    flag = ~F.col("entity").isin(*blocked) if blocked else F.lit(True)
    return actions.withColumn("applied", flag)


def sync_entities(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Every configured entity from one consistent read, applied in entity order.

    state: the folder of a state store that earlier runs wrote and later ones
    will read, with the ledger; without it, both come from `base_dir`.
    """
    return _with_applied(_run(spark, base_dir, list(ENTITIES), "sync-all", state=state))


def sync_entities_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keys a full sync plans to write per entity and action, and whether the plan was applied."""
    planned = sync_entities(spark, base_dir).filter(F.col("action").isin(*WRITE_ACTIONS))
    return planned.groupBy("entity", "action", "applied").agg(F.count(F.lit(1)).alias("keys"))


def withheld_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entities that a full sync withholds, with what an operator has to mend before they sync again.

    Nothing is applied or sent. Columns: entity, reason, pages_to_read (API pages that failed or never
    landed), left_keys (keys in the ERP), deletes and writes (of the withheld plan).
    """
    result = _run(spark, base_dir, list(ENTITIES), "withheld", dry_run=True)
    counts = ("left_keys", "deletes", "writes")
    rows = [
        (s.name, s.collection, result.blocked[s.name], *(result.metrics[s.name][c] for c in counts))
        for s in ENTITIES if s.name in result.blocked
    ]
    withheld = spark.createDataFrame(
        rows, "entity string, collection string, reason string, left_keys long, deletes long, writes long"
    )
    gaps = missing_positions(Catalog(spark, base_dir).plm_page).groupBy(F.col("entity").alias("collection")).agg(
        F.count("*").alias("pages_to_read")
    )
    return withheld.join(gaps, "collection", "left").select(
        "entity", "reason", F.coalesce("pages_to_read", F.lit(0)).alias("pages_to_read"), *counts
    )


def dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete plan for all entities; nothing is written to either side and no state is committed."""
    return _run(spark, base_dir, list(ENTITIES), "dry-run", dry_run=True).actions()


def sync_until_stable(spark: SparkSession, base_dir: str, max_rounds: int = 5) -> DataFrame:
    """Brand-list passes repeated until one plans no writes: (round, key, status, action) of
    every key not in agreement per round; keys left in the last round never settle."""
    catalog = Catalog(spark, base_dir)
    folder = fresh_folder(work_dir(spark), "until-stable")
    store = StateStore(spark, f"{folder}/state")
    return repeat_until_stable(catalog, CL, f"{folder}/rounds", store, max_rounds=max_rounds,
                               history_runs=catalog.sync_run)


def union_entity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The planned changes of all twenty entities in two shared buffers.

    Outbound rows (to the API) carry the entity's payload as JSON; inbound
    rows (to the ERP) carry the right-side values that will be written.
    Columns: direction, entity, key, action, payload.
    """
    catalog = Catalog(spark, base_dir)
    plans = plan_all(catalog, ENTITIES, fresh_folder(work_dir(spark), "changes"))
    out = None
    for spec in ENTITIES:
        planned = plans[spec.name]
        to_api = outbound(spec, planned).withColumn("direction", F.lit("outbound"))
        to_erp = planned.filter(F.col("action").isin(INSERT_LEFT, UPDATE_LEFT, UPDATE_BOTH, DELETE_LEFT)).select(
            F.lit("inbound").alias("direction"), F.lit(spec.name).alias("entity"), "key", "action",
            F.to_json(F.col("r"), {"ignoreNullFields": "false"}).alias("payload"),
        )
        both = to_api.unionByName(to_erp)
        out = both if out is None else out.unionByName(both)
    return out.select("direction", "entity", "key", "action", "payload")
