"""Applying a plan to the left table. Each function returns the table's next version.

Spark's writers cannot update or delete rows in place, so every change is a
join against the current version: deletes are anti-joins, updates are left
joins that take the new value where a key matched, and inserts are
anti-joins of the new rows followed by a union. Writing the result as a new
version keeps the previous one readable until the state is committed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def map_to_native(
    records: DataFrame,
    mapping: Mapping[str, Column],
    target_schema: T.StructType,
    generated: Sequence[str] = (),
) -> DataFrame:
    """Shape API rows as rows of the left table.

    `mapping` gives an expression over the record for target columns that
    have a counterpart; every other target column is NULL, and generated
    columns (such as a row version the database maintains) are left out.
    """
    cols = []
    for f in target_schema.fields:
        if f.name in generated:
            continue
        expr = mapping.get(f.name, F.lit(None))
        cols.append(expr.cast(f.dataType).alias(f.name))
    return records.select(*cols)


def conform_to_target(rows: DataFrame, target_schema: T.StructType, generated: Sequence[str] = ()) -> DataFrame:
    """Keep only the target's columns (NULL where missing), cast to its types, minus generated columns."""
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target_schema.fields
            if f.name not in generated
        ]
    )


def template_row(target: DataFrame, order: Column) -> DataFrame:
    """The one target row that sorts first by `order`; empty when the target is empty.

    A global aggregate: every task keeps its own minimum and one row is merged.
    """
    cols = target.columns
    return target.agg(F.min(F.struct(order.alias("_o"), *[F.col(c) for c in cols])).alias("_t")).filter(
        F.col("_t").isNotNull()
    ).select(*[F.col("_t").getField(c).alias(c) for c in cols])


def insert_from_template(new_rows: DataFrame, template: DataFrame, own: Sequence[str]) -> DataFrame:
    """Complete new rows from the template row: columns in `own` come from the new
    row, every other column from the template. No template, no rows.

    The template is a single row (a global aggregate), so broadcasting it is
    bounded; it is joined on a constant so the join stays an equi-join.
    """
    t = template.select(*[F.col(c).alias(f"_t_{c}") for c in template.columns]).withColumn("_one", F.lit(1))
    n = new_rows.withColumn("_one", F.lit(1))
    joined = n.join(F.broadcast(t), "_one", "inner")
    return joined.select(
        *[(F.col(c) if c in own else F.col(f"_t_{c}")).alias(c) for c in template.columns]
    )


def insert_ignore_duplicates(
    target: DataFrame, candidates: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Rows to append: per distinct candidate `key` value absent from the target, the
    candidate that sorts first by `order`; as a primary key would, existing
    keys are skipped, so appending the result twice adds nothing the second time."""
    firsts = candidates.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in candidates.columns if c not in order and c != key])).alias("_c")
    )
    firsts = firsts.select(key, *[F.col("_c").getField(c).alias(c) for c in candidates.columns if c != key])
    return firsts.join(target.select(key).distinct(), key, "left_anti")


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    target_key: Column,
    set_columns: Sequence[str],
) -> DataFrame:
    """Set `set_columns` from `updates` (one row per `key`) on every target row whose
    key matches; other rows and other columns are unchanged. Target rows keep
    their order of columns and their repeats."""
    u = updates.select("key", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_u_{c}") for c in set_columns])
    joined = target.withColumn("_key", target_key).join(u, F.col("_key") == F.col("key"), "left")
    return joined.select(
        *[
            (F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)) if c in set_columns else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def apply_deletes(target: DataFrame, deleted_keys: DataFrame, target_key: Column, scope: Column | None = None) -> DataFrame:
    """Remove target rows whose key is deleted; rows outside `scope` are never removed.

    One anti-join whose condition carries the scope, so the target is read once.
    """
    inside = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    t = target.withColumn("_key", target_key).withColumn("_in", inside)
    gone = deleted_keys.select(F.col("key").alias("_gone")).distinct()
    kept = t.join(gone, (F.col("_key") == F.col("_gone")) & F.col("_in"), "left_anti")
    return kept.drop("_key", "_in")
