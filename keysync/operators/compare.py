"""Matching two keyed sides and comparing them field by field.

Both sides arrive with one row per `key` (see `prepare.last_per_key`), so the
full outer join below meets every key at most once per side and cannot skew.
The aggregates that made the sides unique already hash-partition them by
key, so the join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.functions import fold, is_blank
from keysync.plans.spec import FieldSpec
from keysync.sources.snapshot import FIELD_RESULTS

MATCH = "match"
MISMATCH = "mismatch"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"
STATUSES = (MATCH, MISMATCH, LEFT_ONLY, RIGHT_ONLY)


def align_sides(left: DataFrame, right: DataFrame, on: Sequence[str] = ("key",)) -> DataFrame:
    """Full outer join on `on`: one row per key found on either side.

    Each side's columns are packed into a struct (`l`, `r`), NULL when that
    side lacks the key; `in_left` and `in_right` are never NULL.
    """
    l = left.select(*on, F.struct(*[c for c in left.columns if c not in on]).alias("l"))
    r = right.select(*on, F.struct(*[c for c in right.columns if c not in on]).alias("r"))
    return l.join(r, list(on), "full").select(
        *on,
        F.col("l").isNotNull().alias("in_left"),
        F.col("r").isNotNull().alias("in_right"),
        "l",
        "r",
    )


def missing_in_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Right rows whose key the left lacks."""
    return right.join(left.select("key"), "key", "left_anti")


def missing_in_right(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows whose key the right lacks, except those with a blank description."""
    return left.join(right.select("key"), "key", "left_anti").filter(~is_blank(F.col("description")))


def recoded(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows that the right lists under another key: id, left and right (structs of the other columns).

    Both sides hold one row per key, with an `id` that outlives a new key. A pair
    counts if each side lacks the other's key and no other key of either side has that id.
    """
    both = align_sides(left, right)
    alone = F.col("in_left") != F.col("in_right")
    sides = [(F.col(side), F.lit(side == "l")) for side in ("l", "r")]
    rows = both.select(
        alone.alias("alone"),
        F.explode(F.array(*(F.struct(is_left.alias("is_left"), row["id"].alias("id"), row.alias("row")) for row, is_left in sides))).alias("side"),
    ).select("alone", "side.*").where("id is not null")
    # Counts and extremes combine before the shuffle, so an id that very many keys have is no burden.
    ids = rows.groupBy("id").agg(
        F.count_if("is_left").alias("in_left"), F.count_if(~F.col("is_left")).alias("in_right"), F.min("alone").alias("alone"),
        F.max(F.when(F.col("is_left"), F.col("row"))).alias("left"), F.max(F.when(~F.col("is_left"), F.col("row"))).alias("right"),
    )
    return ids.where("alone and in_left = 1 and in_right = 1").select("id", "left", "right")


def descriptions_equal(aligned: DataFrame) -> Column:
    """Descriptions agree after folding (NULL as '', outer white space, ASCII case)."""
    return fold(F.col("l.description")) == fold(F.col("r.description"))


def field_results(fields: Sequence[FieldSpec]) -> Column:
    """array<struct<field, left, right, equal>> of folded values, in spec order.

    A side that lacks the key contributes '' for every field.
    """
    entries = []
    for f in fields:
        lv = f.folded(F.col("l").getField(f.name), "left")
        rv = f.folded(F.col("r").getField(f.name), "right")
        entries.append(
            F.struct(F.lit(f.name).alias("field"), lv.alias("left"), rv.alias("right"), (lv == rv).alias("equal"))
        )
    return F.array(*entries).cast(FIELD_RESULTS) if entries else F.array().cast(FIELD_RESULTS)


def compare(aligned: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Add `description_equal`, `fields` and `status` to aligned rows."""
    desc_equal = descriptions_equal(aligned)
    results = field_results(fields)
    all_equal = F.forall(results, lambda x: x["equal"])
    status = (
        F.when(F.col("in_left") & F.col("in_right"),
               F.when(desc_equal & all_equal, F.lit(MATCH)).otherwise(F.lit(MISMATCH)))
        .when(F.col("in_left"), F.lit(LEFT_ONLY))
        .otherwise(F.lit(RIGHT_ONLY))
    )
    return aligned.withColumns({"description_equal": desc_equal, "fields": results, "status": status})


def blank_left_only(compared: DataFrame) -> Column:
    """Left-only rows whose description is blank; a sync ignores them entirely."""
    return (F.col("status") == LEFT_ONLY) & is_blank(F.col("l.description"))


def drop_blank_left_only(compared: DataFrame) -> DataFrame:
    """Remove left-only rows with a blank description (right-only rows are never dropped)."""
    return compared.filter(~blank_left_only(compared))


def compare_sides(left: DataFrame, right: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Align, compare and classify, then drop blank left-only rows: the comparison a sync reports."""
    return drop_blank_left_only(compare(align_sides(left, right), fields))


def split_by_status(compared: DataFrame) -> dict[str, DataFrame]:
    """The right-only, left-only and mismatched subsets (matches need no handling)."""
    return {s: compared.filter(F.col("status") == s) for s in (RIGHT_ONLY, LEFT_ONLY, MISMATCH)}
