"""Running syncs: one pass over many entities, a dry run, and repeated passes until stable.

A pass plans every entity from one read of all tables and writes each plan
once to the run's folder; every output (ERP table versions, API batches,
ledger, state) is derived from the stored plan, so all of them agree even if
the inputs change meanwhile, and lineage stays short. The new state version
is committed last: a pass that fails before that leaves the previous
committed run as history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keysync.operators.plan import DELETE_LEFT, WRITE_ACTIONS
from keysync.operators.prepare import keyed, last_per_key
from keysync.operators.state import build_snapshot, extend_ledger, prune_tombstones, tombstone_entries
from keysync.plans.reconcile import reconcile, reconcile_together, right_records
from keysync.plans.spec import ASSET, LOOKUP, EntitySpec
from keysync.plans.sync import apply_left, apply_right, inserted_codes, outbound, outbound_batches, rejected
from keysync.sinks.batches import send_batches
from keysync.sources.pages import LOOKUP_RECORD, complete_collections, page_positions, page_records, record_codes
from keysync.sources.snapshot import COMMITTED, STATE_SCHEMA, StateStore, previous_state
from keysync.sources.tables import Catalog


@dataclass
class PassResult:
    """Where one pass put its outputs, and what it refused to apply."""

    folder: str
    run_id: int | None
    plans: dict[str, DataFrame]
    tables: dict[str, str] = field(default_factory=dict)
    blocked: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, dict] = field(default_factory=dict)
    failed: list[str] = field(default_factory=list)

    def actions(self) -> DataFrame:
        """(entity, key, status, action) over all entities of the pass."""
        out = None
        for plan in self.plans.values():
            part = plan.select("entity", "key", "status", "action")
            out = part if out is None else out.unionByName(part)
        return out


@dataclass
class Day:
    """When a run takes place, and what people did to tables since the run before: per table, a change of its rows."""

    stamp: dt.datetime
    edits: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def land_code_lists(catalog: Catalog, specs: Sequence[EntitySpec], folder: str) -> DataFrame:
    """Parse the pages of all these code lists in one job (they share a record schema) and
    store the records once, with their entity and match key."""
    recs = page_records(catalog.plm_page, sorted({s.collection for s in specs}), LOOKUP_RECORD)
    return _stored(catalog.spark, keyed(recs.drop("skip", "fetch_id")), f"{folder}/api-records")


def observed_counts(planned: DataFrame, names: Sequence[str]) -> tuple[DataFrame, Observation]:
    """Count each entity's keys, left keys, deletes and writes, as `<entity>.<count>`, while its plan is written."""
    counts = {
        "keys": F.lit(True),
        "left_keys": F.col("in_left"),
        "deletes": F.col("action") == DELETE_LEFT,
        "writes": F.col("action").isin(*WRITE_ACTIONS),
    }
    obs = Observation(f"plan-{names[0]}")
    of = {n: F.col("entity") == F.lit(n) for n in names}
    return planned.observe(obs, *(F.count_if(of[n] & c).alias(f"{n}.{what}") for n in names for what, c in counts.items())), obs


def planned_alike(specs: Sequence[EntitySpec]) -> list[list[EntitySpec]]:
    """Code lists that order and compare their rows alike, together; every other entity alone."""
    groups: dict[tuple, list[EntitySpec]] = {}
    for s in specs:
        alike = s.kind == LOOKUP and s.collection == s.name
        groups.setdefault((s.left_order, s.fields) if alike else (s.name,), []).append(s)
    return list(groups.values())


def plan_all(
    catalog: Catalog,
    specs: Sequence[EntitySpec],
    folder: str,
    prev: DataFrame | None = None,
    rights: dict[str, DataFrame] | None = None,
    metrics: dict[str, dict] | None = None,
    parallel: int = 8,
) -> dict[str, DataFrame]:
    """Plan every entity from the same read and store the plans under `folder/plan`.

    History is read once for all entities. The code-list pages are parsed once
    for all lists, and lists that are compared alike are planned in one job.
    When `metrics` is given it receives each entity's counts, observed while
    the plan is written.
    """
    spark = catalog.spark
    if prev is None:
        prev = _stored(spark, previous_state(catalog.sync_state, catalog.sync_run, [s.name for s in specs]),
                       f"{folder}/history")
    given = rights or {}
    lists = [s for s in specs if s.kind == LOOKUP and s.name not in given]
    landed = land_code_lists(catalog, lists, folder) if lists else None

    def plan_group(group: list[EntitySpec]) -> dict[str, tuple[DataFrame, dict]]:
        names = [s.name for s in group]
        if len(group) > 1:
            planned = reconcile_together(group, catalog, prev, landed.filter(F.col("entity").isin(*names)))
        else:
            (spec,) = group
            records = given.get(spec.name)
            if records is None and spec.kind == LOOKUP:
                records = landed.filter(F.col("entity") == F.lit(spec.collection)).drop("entity")
            right = None if records is None else last_per_key(records, "key", ["ordinal"])
            planned = reconcile(spec, catalog, prev=prev, right=right)
        planned, obs = observed_counts(planned, names)
        stored = _stored(spark, planned, f"{folder}/plan/{names[0]}")
        counts = {n: {k.split(".")[1]: v for k, v in obs.get.items() if k.startswith(f"{n}.")} for n in names}
        return {n: (stored.filter(F.col("entity") == F.lit(n)) if len(group) > 1 else stored, counts[n]) for n in names}

    # Groups are independent here, so their (often small) jobs run side by side.
    groups = planned_alike(lists) + [[s] for s in specs if s not in lists]
    done: dict[str, tuple[DataFrame, dict]] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for out in pool.map(plan_group, groups):
            done |= out
    if metrics is not None:
        metrics.update({s.name: done[s.name][1] for s in specs})
    return {s.name: done[s.name][0] for s in specs}


def delete_share(metrics: dict) -> tuple[int, float]:
    """Number of deletes a plan makes on the left, and their share of the entity's left keys."""
    keys, deletes = metrics["left_keys"], metrics["deletes"]
    return deletes, (deletes / keys if keys else 0.0)


def collections_read(pages: DataFrame) -> set[str]:
    """The API collections that the landed pages hold whole; one name per collection, so a short list."""
    return {r["entity"] for r in complete_collections(page_positions(pages)).collect()}


def next_state(history: DataFrame, fresh: dict[str, DataFrame], unsent: DataFrame | None = None) -> DataFrame:
    """The rows of the next state version.

    fresh: this run's comparison per entity; other entities keep their
    history. So do the keys of `unsent` (entity, key), which the next run then
    finds changed again.
    """
    columns = [c for c in STATE_SCHEMA.names if c != "run_id"]
    out = history.select(*columns)
    if fresh:
        own = out.filter(F.col("entity").isin(*fresh))
        out = out.filter(~F.col("entity").isin(*fresh))
        for rows in fresh.values():
            rows = rows.select(*columns)
            out = out.unionByName(rows if unsent is None else rows.join(unsent, ["entity", "key"], "left_anti").select(*columns))
        if unsent is not None:
            out = out.unionByName(own.join(unsent, ["entity", "key"], "left_semi").select(*columns))
    return out


def prune_read(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """The ledger without entries whose code the API no longer holds; entities whose pages weren't all read keep theirs."""
    whole = sorted(collections_read(pages)) or [""]
    known = F.col("entity").isin(*whole)
    return prune_tombstones(ledger.filter(known), record_codes(pages, whole)).unionByName(ledger.filter(~known))


def run_pass(
    catalog: Catalog,
    specs: Sequence[EntitySpec],
    folder: str,
    store: StateStore,
    run_stamp: dt.datetime,
    transport=None,
    prev: DataFrame | None = None,
    ledger: DataFrame | None = None,
    rights: dict[str, DataFrame] | None = None,
    dry_run: bool = False,
    history_runs: DataFrame | None = None,
) -> PassResult:
    """One sync pass. With `dry_run`, only the plans are stored, with what would be withheld: no ERP version, no send, no state.

    History is `prev` if given, else what the store committed last, else the
    catalog's saved state. Without any, the pass only saves a baseline: with
    nothing to compare with, every difference would look like a new row.

    An entity is withheld, its plan kept for review and its history carried
    over, when its API collection wasn't read from the first page to the end
    (a key on an unread page looks deleted), or when the plan deletes more than
    the entity's `max_delete_share`. Keys whose send failed keep their history
    too, so the next pass tries them again.
    """
    spark = catalog.spark
    if prev is None:
        prev = store.previous() if store.runs().filter(F.col("status") == COMMITTED).count() else \
            previous_state(catalog.sync_state, catalog.sync_run)
    prev = _stored(spark, prev, f"{folder}/history")
    metrics: dict[str, dict] = {}
    plans = plan_all(catalog, specs, folder, prev, rights, metrics)
    result = PassResult(folder=folder, run_id=None, plans=plans, metrics=metrics)
    baseline = prev.isEmpty()
    whole = collections_read(catalog.plm_page) | {s.collection for s in specs if s.name in (rights or {})}
    applied, compared = [], []
    for spec in specs:
        _, share = delete_share(metrics[spec.name])
        if spec.collection not in whole:
            result.blocked[spec.name] = "its API pages weren't all read"
        elif baseline:
            result.blocked[spec.name] = "first run: only a baseline is saved"
            compared.append(spec)
        elif share > spec.max_delete_share:
            result.blocked[spec.name] = f"deletes {share:.1%} of left keys"
        else:
            applied.append(spec)
            compared.append(spec)
    if dry_run:
        return result

    # ERP side: one new version per table; each row is written once, either in
    # its scope group's part or in the part of rows no entity touches.
    for target, path in write_versions(catalog, [s for s in applied if s.writable], plans, f"{folder}/erp").items():
        result.tables[target] = path

    # API side: a POST per code-list batch, a PUT per asset batch.
    unsent = None
    if applied:
        rows = _stored(spark, reduce(DataFrame.unionByName, [outbound(s, plans[s.name]) for s in applied]), f"{folder}/outbound")
        for s in applied:
            if s.kind == ASSET:  # code lists are sent as they are
                rejected(s, plans[s.name]).write.mode("append").parquet(f"{folder}/rejects")
        batches = outbound_batches(rows, {s.name: s.kind for s in specs})
        if transport is None:
            batches.write.parquet(f"{folder}/outbox")
        else:
            receipts = _stored(spark, send_batches(batches, transport, spark.sparkContext.defaultParallelism), f"{folder}/receipts")
            refused = receipts.filter(~F.coalesce(F.col("status").between(200, 299), F.lit(False))).select("entity").distinct()
            failed = sorted(r["entity"] for r in refused.collect())
            if failed:
                # A batch doesn't tell which of its rows the API took: all of the entity's are tried again.
                unsent = rows.filter(F.col("entity").isin(*failed)).select("entity", "key")
                result.failed = failed

    # Ledger: tombstones added, then pruned against a fresh read of the API.
    if ledger is not None:
        none = spark.createDataFrame([], "entity string, code string, description string")
        new = reduce(DataFrame.unionByName, [tombstone_entries(plans[s.name]) for s in applied], none)
        prune_read(extend_ledger(ledger, new, run_stamp), catalog.plm_page).write.parquet(f"{folder}/ledger")
        result.tables["ledger"] = f"{folder}/ledger"

    # State, committed last.
    fresh = {s.name: build_snapshot(plans[s.name], run_stamp) for s in compared}
    run_id = store.next_run_id(history_runs)
    store.commit(next_state(prev, fresh, unsent), run_id, tables=result.tables)
    result.run_id = run_id
    return result


def scope_group(spec: EntitySpec) -> str:
    """Entities of one group may touch the same rows: one code list, or one asset."""
    return str(dict(spec.insert_constants).get("table_name", spec.name))


def write_versions(
    catalog: Catalog,
    specs: Sequence[EntitySpec],
    plans: dict[str, DataFrame],
    folder: str,
    parallel: int = 8,
) -> dict[str, str]:
    """Write the next version of every target table of `specs`; returns its folder per table.

    Each scope group is applied, in spec order, to the rows of its own scopes
    only, and written as one part (`part=NN`) of the version; rows outside
    every group are carried over as `part=rest`. So a large table shared by
    entities with disjoint scopes (materials and models on the item table)
    has each row read and written once, and the parts are written side by
    side. Read a version back with `read_version`.
    """
    by_target: dict[str, dict[str, list[EntitySpec]]] = {}
    for spec in specs:
        by_target.setdefault(spec.target, {}).setdefault(scope_group(spec), []).append(spec)

    def write_part(target: str, rows: Column, members: list[EntitySpec], path: str) -> None:
        table = catalog.table(target)
        current = table.filter(rows)
        for spec in members:
            # An asset's number is unique over its whole table, a code only within its list.
            taken = None
            if spec.kind == ASSET:
                taken = table
                for other in specs[: specs.index(spec)]:
                    if other.target == target and other not in members:
                        taken = taken.unionByName(inserted_codes(other, plans[other.name]), allowMissingColumns=True)
            current = apply_left(spec, plans[spec.name], current, taken)
        current.write.parquet(path)

    parts = []
    for target, groups in by_target.items():
        covered = F.lit(False)
        for n, members in enumerate(groups.values()):
            in_group = reduce(Column.__or__, [F.coalesce(spec.scope_of_target(), F.lit(False)) for spec in members])
            covered = covered | in_group
            parts.append((target, in_group, members, f"{folder}/{target}/part={n:02d}"))
        parts.append((target, ~covered, [], f"{folder}/{target}/part=rest"))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda part: write_part(*part), parts))
    return {target: f"{folder}/{target}" for target in by_target}


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """A table version written by `write_versions`, as one table."""
    return spark.read.parquet(path).drop("part")


def continued(catalog: Catalog, store: StateStore, names: Sequence[str] | None = None) -> Catalog:
    """The catalog with the ERP tables and the ledger, or only those in `names`, as the store's last runs left them."""
    for name, path in store.tables().items():
        if names is not None and name not in names:
            continue
        catalog = catalog.replaced("tombstone" if name == "ledger" else name, read_version(catalog.spark, path))
    return catalog


def successive_runs(
    catalog: Catalog, specs: Sequence[EntitySpec], folder: str, store: StateStore, days: Sequence[Day], transport=None
) -> DataFrame:
    """One pass per day over one store, each continuing from the state, ledger and ERP tables of the one before.

    Without history, the first only saves a baseline. Returns how many keys had
    each action per day and entity, with why the entity was withheld, if it was.
    """
    counts = []
    for n, day in enumerate(days, 1):
        today = continued(catalog, store)
        for name, change in day.edits.items():
            today = today.replaced(name, change(today.table(name)))
        result = run_pass(today, specs, f"{folder}/day={n}", store, day.stamp, transport, store.previous(), today.tombstone)
        withheld = F.create_map(*(F.lit(x) for pair in result.blocked.items() for x in pair)) if result.blocked else None
        reason = F.lit(None).cast("string") if withheld is None else F.try_element_at(withheld, F.col("entity"))
        actions = result.actions().groupBy("entity", "action").agg(F.count(F.lit(1)).alias("keys"))
        counts.append(actions.select(F.lit(n).alias("day"), "entity", "action", "keys", reason.alias("withheld")))
    return reduce(DataFrame.unionByName, counts)


def sync_until_stable(
    catalog: Catalog,
    spec: EntitySpec,
    folder: str,
    store: StateStore,
    prev: DataFrame | None = None,
    max_rounds: int = 5,
    history_runs: DataFrame | None = None,
) -> DataFrame:
    """Repeat plan, apply and commit on one entity until a pass plans no writes.

    The API side is modelled by its landed records, updated with what each
    pass sends. Returns (round, key, status, action) for every key that
    planned a write or stayed undetermined, per round; the last round lists
    what never settles. `settled` is false on all rows if the last of
    `max_rounds` rounds still planned writes.
    """
    spark = catalog.spark
    writes = 0
    records = right_records(spec, catalog)
    rounds = []
    for n in range(1, max_rounds + 1):
        stamp = dt.datetime.now().replace(microsecond=0)
        planned = reconcile(spec, catalog, prev=prev, right=last_per_key(records, "key", ["ordinal"]))
        planned = _stored(spark, planned, f"{folder}/round={n}/plan")
        rounds.append(planned.select(F.lit(n).alias("round"), "key", "status", "action").filter(F.col("action") != "none"))
        writes = planned.filter(F.col("action").isin(*WRITE_ACTIONS)).count()
        store.commit(build_snapshot(planned, stamp), store.next_run_id(history_runs))
        prev = store.previous([spec.name])
        if writes == 0:
            break
        target = catalog.table(spec.target)
        left_next = _stored(spark, apply_left(spec, planned, target), f"{folder}/round={n}/erp")
        records = _stored(spark, apply_right(spec, planned, records), f"{folder}/round={n}/api")
        catalog = catalog.replaced(spec.target, left_next)
    return reduce(DataFrame.unionByName, rounds).withColumn("settled", F.lit(writes == 0))
