"""Deciding, from the previous run's state, which side changed and what to do about it.

Rules, per key after comparison:

* match: nothing to do.
* left only: never seen before, create it on the right; paired before
  (both stored descriptions filled), it was deleted on the right, so delete it
  on the left; seen but not paired, undetermined.
* right only: the same, with a tombstone instead of a delete: nothing is ever
  deleted on the right.
* mismatch: each differing value votes for the side that moved since the
  previous run (the left is tested first, so it wins when both moved). The
  description votes when the raw descriptions differ, a field when its folded
  values differ. Only left votes: update the right; only right votes: update
  the left; both: each field moves in its own direction; none: undetermined.

A side *moved* when its stored value is not NULL and differs from the current
one (a current NULL reads as '').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.functions import is_filled, same_text
from keysync.operators.compare import LEFT_ONLY, MATCH, MISMATCH, RIGHT_ONLY
from keysync.plans.spec import FieldSpec

NONE = "none"
INSERT_RIGHT = "insert_right"
INSERT_LEFT = "insert_left"
DELETE_LEFT = "delete_left"
TOMBSTONE = "tombstone"
UPDATE_RIGHT = "update_right"
UPDATE_LEFT = "update_left"
UPDATE_BOTH = "update_both"
UNDETERMINED = "undetermined"
ACTIONS = (NONE, INSERT_RIGHT, INSERT_LEFT, DELETE_LEFT, TOMBSTONE, UPDATE_RIGHT, UPDATE_LEFT, UPDATE_BOTH, UNDETERMINED)
WRITE_ACTIONS = (INSERT_RIGHT, INSERT_LEFT, DELETE_LEFT, TOMBSTONE, UPDATE_RIGHT, UPDATE_LEFT, UPDATE_BOTH)

VOTE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("prev_left", T.StringType()),
        T.StructField("prev_right", T.StringType()),
        T.StructField("left", T.StringType()),
        T.StructField("right", T.StringType()),
        T.StructField("differs", T.BooleanType()),
        T.StructField("vote", T.StringType()),
    ]
)


def attach_previous(compared: DataFrame, prev: DataFrame, on: Sequence[str] = ("key",)) -> DataFrame:
    """Put the previous run's entry beside each key (`p`, NULL when unseen), with `seen` and `paired`.

    `prev` must have one row per value of `on`, which the comparison is already
    partitioned by.
    """
    p = prev.select(*on, F.struct("description_left", "description_right", "fields").alias("p"))
    out = compared.join(p, list(on), "left")
    seen = F.col("p").isNotNull()
    paired = seen & is_filled(F.col("p.description_left")) & is_filled(F.col("p.description_right"))
    return out.withColumns({"seen": seen, "paired": paired})


def moved(prev_value: Column, current: Column) -> Column:
    """The stored value exists and differs from the current one (NULL current as ''). Never NULL."""
    return F.coalesce(prev_value.isNotNull() & (prev_value != F.coalesce(current, F.lit(""))), F.lit(False))


def _vote(prev_left: Column, prev_right: Column, left: Column, right: Column, differs: Column) -> Column:
    return F.when(
        differs,
        F.when(moved(prev_left, left), F.lit("left")).when(moved(prev_right, right), F.lit("right")),
    )


def _prev_field(name: str) -> Column:
    return F.try_element_at(F.filter(F.col("p.fields"), lambda y: y["field"] == F.lit(name)), F.lit(1))


def votes(fields: Sequence[FieldSpec]) -> Column:
    """array<struct<field, prev_left, prev_right, left, right, differs, vote>>: the description first,
    then each compared field (folded values), for rows on both sides."""
    entries = []
    pl, pr = F.col("p.description_left"), F.col("p.description_right")
    cl, cr = F.col("l.description"), F.col("r.description")
    differs = ~same_text(cl, cr)
    entries.append(
        F.struct(
            F.lit("description").alias("field"), pl.alias("prev_left"), pr.alias("prev_right"),
            cl.alias("left"), cr.alias("right"), differs.alias("differs"),
            _vote(pl, pr, cl, cr, differs).alias("vote"),
        )
    )
    for i, f in enumerate(fields):
        cur = F.col("fields")[i]
        prev = _prev_field(f.name)
        fl, fr = cur["left"], cur["right"]
        d = ~cur["equal"]
        entries.append(
            F.struct(
                F.lit(f.name).alias("field"), prev["left"].alias("prev_left"), prev["right"].alias("prev_right"),
                fl.alias("left"), fr.alias("right"), d.alias("differs"),
                _vote(prev["left"], prev["right"], fl, fr, d).alias("vote"),
            )
        )
    return F.array(*entries).cast(T.ArrayType(VOTE))


def _any_vote(side: str) -> Column:
    return F.coalesce(F.exists(F.col("votes"), lambda v: v["vote"] == F.lit(side)), F.lit(False))


def plan_changes(with_prev: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Add `votes` (mismatches only), `action` and, for undetermined rows, `reason`."""
    status = F.col("status")
    out = with_prev.withColumn("votes", F.when(status == MISMATCH, votes(fields)))
    left_votes, right_votes = _any_vote("left"), _any_vote("right")
    seen, paired = F.col("seen"), F.col("paired")
    action = (
        F.when(status == MATCH, F.lit(NONE))
        .when(status == LEFT_ONLY,
              F.when(~seen, F.lit(INSERT_RIGHT)).when(paired, F.lit(DELETE_LEFT)).otherwise(F.lit(UNDETERMINED)))
        .when(status == RIGHT_ONLY,
              F.when(~seen, F.lit(INSERT_LEFT)).when(paired, F.lit(TOMBSTONE)).otherwise(F.lit(UNDETERMINED)))
        .when(left_votes & right_votes, F.lit(UPDATE_BOTH))
        .when(left_votes, F.lit(UPDATE_RIGHT))
        .when(right_votes, F.lit(UPDATE_LEFT))
        .otherwise(F.lit(UNDETERMINED))
    )
    reason = (
        F.when(action != UNDETERMINED, F.lit(None).cast("string"))
        .when(status != MISMATCH, F.lit("unpaired"))
        .when(~seen, F.lit("not_seen"))
        .otherwise(F.lit("no_vote"))
    )
    return out.withColumns({"action": action, "reason": reason})


def detect(planned: DataFrame, action: str) -> DataFrame:
    """Rows of one action: the change set it stands for."""
    return planned.filter(F.col("action") == action)


def conflicts(planned: DataFrame) -> DataFrame:
    """Differing values that both sides changed since the previous run: (key, field, left, right).

    Descriptions are given raw, other fields folded, as they are compared.
    """
    values = planned.select("key", F.explode("votes").alias("v")).select("key", "v.*").filter("differs")
    raw = F.col("field") == "description"

    def changed(side: str) -> Column:
        before, now = F.col(f"prev_{side}"), F.coalesce(side, F.lit(""))
        # Saved fields may have more than their ASCII letters in upper case.
        return F.when(raw, before != now).otherwise(F.upper(before) != F.upper(now))

    return values.filter(changed("left") & changed("right")).select(
        "key", "field", F.coalesce("left", F.lit("")).alias("left"), F.coalesce("right", F.lit("")).alias("right")
    )
