"""Taking back what one version of a table changed, without losing what was edited since."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.sources.parts import KeyedTable

RESTORED, REMOVED, KEPT, UNCHANGED = "restored", "removed", "kept", "unchanged"


def without_version(before: DataFrame, bad: DataFrame, now: DataFrame, row: str) -> DataFrame:
    """What rows would be now if the change from `before` to `bad` had not been made.

    row: a column that names a row in all three, never NULL and once in each. Returns it with `outcome` and `kept`, a
    struct of the other columns, NULL for a row that doesn't exist (any more). A value that
    the change set, and nobody since, gets its old value back; a deleted row comes back as it
    was; an added row goes unless it was edited. Everything done since stays.
    """
    names = [c for c in before.columns if c != row]
    sides = [df.select(row, F.struct(*names).alias(side)) for df, side in ((before, "_before"), (bad, "_bad"), (now, "_now"))]
    # Grouped, as a second full join would shuffle what the first one gave again.
    either = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    rows = either.groupBy(row).agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("_before", "_bad", "_now")))
    had, has, held = (F.col(side).isNotNull() for side in ("_before", "_bad", "_now"))
    everywhere = had & has & held
    set_by_it = {c: everywhere & ~F.col(f"_bad.{c}").eqNullSafe(F.col(f"_before.{c}")) for c in names}
    since = {c: ~F.col(f"_now.{c}").eqNullSafe(F.col(f"_bad.{c}")) for c in names}
    back = had & ~has & ~held
    added = ~had & has & held
    edited = ~F.col("_now").eqNullSafe(F.col("_bad"))
    old_values = F.greatest(F.lit(False), *(set_by_it[c] & ~since[c] for c in names))
    new_values = F.greatest(F.lit(False), *(set_by_it[c] & since[c] for c in names))
    merged = F.struct(*(F.when(set_by_it[c] & ~since[c], F.col(f"_before.{c}")).otherwise(F.col(f"_now.{c}")).alias(c) for c in names))
    return rows.select(
        row,
        F.when(back | old_values, RESTORED).when(added & ~edited, REMOVED).when(added | new_values, KEPT).otherwise(UNCHANGED).alias("outcome"),
        F.when(back, F.col("_before")).when(held & ~(added & ~edited), merged).alias("kept"),
    )


def undo_version(table: KeyedTable, version: int, row: str) -> DataFrame:
    """Take back what a version changed, as the table's next version, and return all its rows with their `outcome`.

    Only the parts that the version rewrote are read and written. row: a column
    that names a row for good, whatever else changes. A row that has moved to
    another part since, because its key was edited, stays as it is. With nothing
    left to take back, as when this is done again, there is no new version.
    """
    before, bad = table.folders(version - 1), table.folders(version)
    parts = {part for part in before.keys() | bad.keys() if before.get(part) != bad.get(part)}
    sides = [table.read(number, parts) for number in (version - 1, version, table.newest())]
    folder = f"{table.path}/undone/{uuid.uuid4().hex}"
    without_version(*sides, row).write.parquet(folder)
    judged = table.spark.read.parquet(folder)
    if not judged.where(F.col("outcome").isin(RESTORED, REMOVED)).isEmpty():
        table.put(judged.where("kept is not null").select(row, "kept.*"), parts)
    outcomes = judged.where(F.col("outcome") != UNCHANGED).select(row, "outcome")
    return table.read().join(outcomes, row, "left").withColumn("outcome", F.coalesce("outcome", F.lit(UNCHANGED)))
