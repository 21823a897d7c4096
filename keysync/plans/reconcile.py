"""Read, compare and decide for one entity: the core plan every sync job builds on.

    left rows ─ key ─ last per key ┐
                                   ├─ full outer join on key ─ compare ─ drop blank left-only
    API records ─ key ─ last read ─┘                                          │
    previous committed state (entity) ─ one per key ─────────── left join on key ─ votes ─ action

Data crosses the network at the scans and once per input in the shuffle by
key; the joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.operators.compare import align_sides, compare, drop_blank_left_only
from keysync.operators.plan import attach_previous, plan_changes
from keysync.operators.prepare import keyed, last_per_key
from keysync.plans.spec import EntitySpec
from keysync.sources.pages import page_records
from keysync.sources.snapshot import STATE_SCHEMA, previous_state
from keysync.sources.tables import Catalog


def compared_columns(spec: EntitySpec) -> list[str]:
    """Columns a comparison reads from each side: code, description and the compared fields."""
    return ["code", "description", *[f for f in spec.field_names if f not in ("code", "description")]]


def left_side(spec: EntitySpec, catalog: Catalog, rows: DataFrame | None = None) -> DataFrame:
    """The entity's left rows, one per key: the row that sorts last by `spec.left_order`.

    Only the compared columns, the ordering columns and the native key struct
    are kept, so the shuffle that makes keys unique carries no unused text.
    """
    return last_per_key(left_rows(spec, catalog, rows), "key", list(spec.left_order))


def left_rows(spec: EntitySpec, catalog: Catalog, rows: DataFrame | None = None) -> DataFrame:
    """The entity's left rows with their key, and only the columns that a plan needs."""
    rows = spec.left(catalog) if rows is None else rows
    problems = spec.validate(rows.columns)
    if problems:
        raise ValueError(f"entity {spec.name}: " + "; ".join(problems))
    keep = compared_columns(spec) + [c for c in spec.sent if c not in compared_columns(spec)] + [c for c in spec.left_order if c not in ("code", "description")]
    if "native" in rows.columns:
        keep.append("native")
    return keyed(rows.select(*keep))


def right_records(spec: EntitySpec, catalog: Catalog) -> DataFrame:
    """Every record of the entity's usable API pages, with its key."""
    recs = page_records(catalog.plm_page, spec.collection, spec.record_schema)
    return keyed(recs.drop("entity", "skip", "fetch_id"))


def right_side(spec: EntitySpec, catalog: Catalog) -> DataFrame:
    """The entity's API records, one per key: the one read last (largest ordinal).

    Only the compared columns travel with the key.
    """
    recs = right_records(spec, catalog).select("key", "ordinal", *compared_columns(spec))
    return last_per_key(recs, "key", ["ordinal"])


def previous(spec: EntitySpec, catalog: Catalog, prev: DataFrame | None = None) -> DataFrame:
    """The previous committed run's rows of this entity, one per key."""
    if prev is None:
        prev = previous_state(catalog.sync_state, catalog.sync_run, [spec.name])
    else:
        prev = prev.filter(F.col("entity") == F.lit(spec.name))
    return prev


def empty_history(catalog: Catalog) -> DataFrame:
    return catalog.spark.createDataFrame([], STATE_SCHEMA)


def comparison(
    spec: EntitySpec,
    catalog: Catalog,
    left: DataFrame | None = None,
    right: DataFrame | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Keyed comparison of both sides, blank left-only rows removed unless `keep_blank`.

    Columns: key, in_left, in_right, l, r (each side's row, NULL when absent),
    description_equal, fields (folded values per compared field), status, entity.
    """
    left = left_side(spec, catalog) if left is None else left
    right = right_side(spec, catalog) if right is None else right
    compared = compare(align_sides(left, right), spec.fields)
    if not keep_blank:
        compared = drop_blank_left_only(compared)
    return compared.withColumn("entity", F.lit(spec.name))


def reconcile(
    spec: EntitySpec,
    catalog: Catalog,
    prev: DataFrame | None = None,
    left: DataFrame | None = None,
    right: DataFrame | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """The entity's plan: the comparison with history attached, votes and an `action` per key."""
    compared = comparison(spec, catalog, left, right, keep_blank)
    with_prev = attach_previous(compared, previous(spec, catalog, prev))
    return plan_changes(with_prev, spec.fields)


def reconcile_in_place(spec: EntitySpec, left: DataFrame, right: DataFrame, prev: DataFrame) -> DataFrame:
    """The plan that `reconcile` gives, with API records and history read where they lie.

    right and prev: one row per key, kept in buckets by key (see
    `sources.buckets`). Only left rows are shuffled. A full outer join would
    lose track of where keys are, and have all rows dealt again for the join
    with history; so keys that only the right has are planned on their own.
    """
    l = left.select("key", F.struct(*[c for c in left.columns if c != "key"]).alias("l"))
    r = right.select("key", F.struct(*[c for c in right.columns if c != "key"]).alias("r"))
    alone = r.join(l.select("key"), "key", "left_anti").select("key", F.lit(None).cast(l.schema["l"].dataType).alias("l"), "r")
    plans = []
    for part in (l.join(r, "key", "left"), alone):
        aligned = part.select("key", F.col("l").isNotNull().alias("in_left"), F.col("r").isNotNull().alias("in_right"), "l", "r")
        compared = drop_blank_left_only(compare(aligned, spec.fields)).withColumn("entity", F.lit(spec.name))
        plans.append(plan_changes(attach_previous(compared, prev), spec.fields))
    return plans[0].unionByName(plans[1])


def reconcile_keys(spec: EntitySpec, catalog: Catalog, keep_blank: bool = False) -> DataFrame:
    """The plan without the compared fields: enough for inserts, deletes and tombstones, which don't depend on them."""
    return reconcile(replace(spec, fields=()), catalog, keep_blank=keep_blank)


def reconcile_together(specs: Sequence[EntitySpec], catalog: Catalog, prev: DataFrame, records: DataFrame) -> DataFrame:
    """The plans of entities that order and compare their rows alike, in one table keyed by (entity, key).

    records: the API records of all of them, with their entity and key. Each
    entity's rows are the same as `reconcile` gives for it alone.
    """
    on = ["entity", "key"]
    names = [s.name for s in specs]
    left = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [left_rows(s, catalog).withColumn("entity", F.lit(s.name)) for s in specs],
    )
    aligned = align_sides(last_per_key(left, on, list(specs[0].left_order)), last_per_key(records, on, ["ordinal"]), on)
    compared = drop_blank_left_only(compare(aligned, specs[0].fields))
    return plan_changes(attach_previous(compared, prev.filter(F.col("entity").isin(*names)), on), specs[0].fields)
