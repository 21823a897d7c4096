"""A whole two-way sync of one or more entities.

For each entity: read both sides, compare with history, decide, then

* ERP side: a new version of the ERP table with deletes, updates and inserts
  applied (inserts take their missing columns from a template row and skip
  codes the table already holds);
* API side: insert and update payloads in the entity's sending profile,
  packed into JSON batches (at most 100 rows for code lists, 1,000 for
  assets) and sent through an injected transport;
* ledger: tombstones for rows deleted in the ERP but kept in the API, pruned
  against a fresh API read;
* state: the comparison as seen before any write, committed last, so an
  interrupted run leaves the previous committed run as history.

Every entity is planned from the same read of all tables; changes are then
applied in entity order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.functions import extract_parenthesized, first_number, first_token, is_blank, keep_digits, normalize_key, truncate
from keysync.operators.apply import insert_from_template, insert_ignore_duplicates, template_row
from keysync.operators.payload import batch_payloads, material_profile, model_profile
from keysync.operators.plan import (
    DELETE_LEFT,
    INSERT_LEFT,
    INSERT_RIGHT,
    UPDATE_BOTH,
    UPDATE_LEFT,
    UPDATE_RIGHT,
)
from keysync.operators.prepare import last_per_key
from keysync.plans.spec import LOOKUP, EntitySpec

def _write_value(spec: EntitySpec, shared: str, value: Column) -> Column:
    """A right-side value as written to the ERP column: the column's own write rule after the cut."""
    names = {f.name: f for f in spec.fields}
    f = names.get(shared)
    if f is None:
        return value
    if f.cut is not None:
        value = truncate(value, f.cut)
    if shared == "subcategory":
        value = first_number(value)
    if f.digits:
        value = keep_digits(value)
    if f.token:
        value = first_token(value)
    return value


def _vote_of(i: int, side: str) -> Column:
    return F.coalesce(F.col("votes")[i]["vote"] == F.lit(side), F.lit(False))


def left_changes(spec: EntitySpec, planned: DataFrame) -> DataFrame:
    """Per key that the ERP deletes or updates: `_gone`, and for each ERP column its new value and whether to set it.

    update_left writes the raw right description and the folded right value
    of every compared field; update_both writes only the values voted right.
    """
    rows = planned.filter(F.col("action").isin(DELETE_LEFT, UPDATE_LEFT, UPDATE_BOTH))
    both = F.col("action") == UPDATE_BOTH
    cols = ["key", (F.col("action") == DELETE_LEFT).alias("_gone")]
    field_index = {f.name: i + 1 for i, f in enumerate(spec.fields)}
    for shared, native in spec.write_columns:
        if shared == "description":
            value, setter = F.col("r.description"), ~both | _vote_of(0, "right")
        elif shared in field_index:
            i = field_index[shared]
            value = _write_value(spec, shared, F.col("votes")[i]["right"])
            setter = ~both | _vote_of(i, "right")
        else:
            continue
        cols += [value.alias(f"_v_{native}"), setter.alias(f"_s_{native}")]
    return rows.select(*cols)


def apply_left(spec: EntitySpec, planned: DataFrame, target: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """The next version of the entity's ERP table: deletes and updates in one join, then inserts.

    taken: rows whose codes a new row may not repeat, `target` by default. A
    value that the ERP column's type can't hold becomes NULL.
    """
    scoped = F.coalesce(spec.scope_of_target(), F.lit(False))
    key = normalize_key(spec.code_of_target())
    changes = left_changes(spec, planned)
    natives = [n for _, n in spec.write_columns if f"_v_{n}" in changes.columns]
    joined = target.filter(scoped).withColumn("_key", key).join(changes, F.col("_key") == F.col("key"), "left")
    changed = joined.filter(~F.coalesce("_gone", F.lit(False))).select(
        *[
            (F.when(F.col(f"_s_{c}"), F.col(f"_v_{c}").try_cast(target.schema[c].dataType)).otherwise(F.col(c))
             if c in natives else F.col(c)).alias(c)
            for c in target.columns
        ]
    )

    own = {"description": F.col("r.description")}
    for shared, native in spec.write_columns:
        if shared != "description" and shared in spec.field_names:
            v = F.col("r").getField(shared)
            own[native] = _write_value(spec, shared, extract_parenthesized(v) if shared == "brand" else v)
    own = {n: v for n, v in own.items() if n in target.columns}
    code_col = _code_column(spec)
    own.pop(code_col, None)
    new_rows = planned.filter(F.col("action") == INSERT_LEFT).select(
        spec.to_native_code(F.col("r.code")).alias(code_col),
        *[v.try_cast(target.schema[n].dataType).alias(n) for n, v in own.items()],
    )
    # The template is the remaining row with the smallest code.
    gone = changes.filter("_gone").select("key")
    remaining = target.filter(scoped).withColumn("key", key).join(gone, "key", "left_anti").select(*target.columns)
    order = F.struct(F.col(code_col), -F.coalesce(F.unix_micros(F.col("modified_at").cast("timestamp")), F.lit(0))) \
        if "modified_at" in target.columns else F.struct(F.col(code_col))
    filled = insert_from_template(new_rows, template_row(remaining, order), [code_col, *own])
    for c, v in spec.insert_constants:
        filled = filled.withColumn(c, F.lit(v))
    for c in spec.reset_on_insert:
        filled = filled.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    codes = (target.filter(scoped) if taken is None else taken).select(code_col)
    fresh = insert_ignore_duplicates(codes, filled.withColumn("_o", F.lit(0)), code_col, ["_o"]).drop("_o")
    return changed.unionByName(target.filter(~scoped)).unionByName(fresh.select(*target.columns))


def inserted_codes(spec: EntitySpec, planned: DataFrame) -> DataFrame:
    """The ERP codes of the rows that the plan inserts there."""
    rows = planned.filter(F.col("action") == INSERT_LEFT)
    return rows.select(spec.to_native_code(F.col("r.code")).alias(_code_column(spec)))


def _code_column(spec: EntitySpec) -> str:
    return {"erp_item": "item_no", "erp_vendor": "vendor_no", "erp_model": "model_no"}.get(spec.target or "", "code")


def apply_right(spec: EntitySpec, planned: DataFrame, records: DataFrame) -> DataFrame:
    """The API collection as it reads after this run's sends: inserted records appended, updated
    values replaced (raw left description, folded left field values). Keyed, one row per key."""
    current = last_per_key(records, "key", ["ordinal"])
    fields = [f.name for f in spec.fields]
    # Inserted keys are new to the collection, so their read position never decides a tie.
    ins = planned.filter(F.col("action") == INSERT_RIGHT).select(
        "key", *[F.col("l").getField(c).alias(c) for c in ["code", "description", *fields]],
        F.lit(-1).cast("bigint").alias("ordinal"),
    )
    upd = planned.filter(F.col("action").isin(UPDATE_RIGHT, UPDATE_BOTH))
    field_index = {f: i + 1 for i, f in enumerate(fields)}
    both = F.col("action") == UPDATE_BOTH
    sets = [F.col("key"), F.lit(True).alias("_hit"),
            F.when(~both | _vote_of(0, "left"), F.col("l.description")).alias("_v_description"),
            (~both | _vote_of(0, "left")).alias("_s_description")]
    for f in fields:
        i = field_index[f]
        sets += [F.col("votes")[i]["left"].alias(f"_v_{f}"), (~both | _vote_of(i, "left")).alias(f"_s_{f}")]
    u = upd.select(*sets)
    joined = current.join(u, "key", "left")
    changed = ["description", *fields]
    updated = joined.select(
        *[
            (F.when(F.coalesce(F.col("_hit"), F.lit(False)) & F.col(f"_s_{c}"), F.col(f"_v_{c}")).otherwise(F.col(c))
             if c in changed else F.col(c)).alias(c)
            for c in current.columns
        ]
    )
    return updated.unionByName(ins, allowMissingColumns=True)


def _to_send(spec: EntitySpec, planned: DataFrame) -> DataFrame:
    """Rows that the API is to hold after the sync, in the entity's columns: the left values, but
    where both sides moved, the right one for each value that only the right changed."""
    both = F.col("action") == UPDATE_BOTH
    cols = [F.col("l.code").alias("code")]
    for i, name in enumerate(["description", *spec.field_names]):
        left, right = F.col("l").getField(name), F.col("r").getField(name)
        cols.append(F.when(both & _vote_of(i, "right"), right).otherwise(left).alias(name))
    cols += [F.col("l").getField(c).alias(c) for c in spec.sent if c not in spec.field_names]
    sent = planned.filter(F.col("action").isin(INSERT_RIGHT, UPDATE_RIGHT, UPDATE_BOTH))
    return sent.select("key", "action", *cols)


def outbound(spec: EntitySpec, planned: DataFrame) -> DataFrame:
    """Payload rows to send: (entity, key, action, payload as JSON text), in the profile of the entity's route.

    Materials without a unit, models without a code or description (see
    `rejected`) and suppliers without a name are not sent.
    """
    rows = _to_send(spec, planned)
    if spec.route == "material":
        shape = material_profile(rows)
        rows = rows.filter(~F.coalesce("uom", F.lit("")).isin("", "0"))
    elif spec.route == "model":
        shape = model_profile()
        rows = rows.filter(F.col("code").isNotNull() & F.col("description").isNotNull())
    elif spec.route == "supplier":
        shape = [F.col("code"), F.col("description")]
        rows = rows.filter(~is_blank("description"))
    else:
        shape = [F.lit(spec.name).alias("tblcode"), *(F.col(c) for c in rows.columns if c not in ("key", "action"))]
    payload = F.to_json(F.struct(*shape), {"ignoreNullFields": "false"})
    return rows.select(F.lit(spec.name).alias("entity"), "key", "action", payload.alias("payload"))


def rejected(spec: EntitySpec, planned: DataFrame) -> DataFrame:
    """Rows that should be sent but can't be: (entity, key, action) of what `outbound` leaves out."""
    sent = outbound(spec, planned).select("key")
    return _to_send(spec, planned).join(sent, "key", "left_anti").select(F.lit(spec.name).alias("entity"), "key", "action")


def outbound_batches(outbound_rows: DataFrame, kinds: dict[str, str], size: int = 100, asset_size: int = 1000) -> DataFrame:
    """JSON batches: code lists POST at most `size` rows per request, assets PUT at most
    `asset_size` rows per request.

    Asset entities are batched too, never gathered whole: a whole entity in one
    request would put an unbounded group in one task.
    """
    is_asset = F.col("entity").isin(*[e for e, k in kinds.items() if k != LOOKUP])
    lookups = batch_payloads(outbound_rows.filter(~is_asset), "entity", F.col("payload"), size=size, is_json=True)
    assets = batch_payloads(outbound_rows.filter(is_asset), "entity", F.col("payload"), size=asset_size, is_json=True)
    return lookups.withColumn("method", F.lit("POST")).unionByName(assets.withColumn("method", F.lit("PUT")))
