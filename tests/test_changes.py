"""Versions stored as changes read like whole ones, also after merging and after a write that failed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.sources.changes import ChangeLog
from rows import diff

SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()), T.StructField("key", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("marks", T.ArrayType(T.StringType())), T.StructField("seen", T.LongType()),
    ]
)


def versions(n: int) -> list[list[tuple]]:
    """Random edits of a small table, with values that only look alike."""
    draw = random.Random(n)
    values, marks = [None, "", " ", "a", "A"], [None, [], [None], [""]]
    state, out = {}, []
    for number in range(n):
        for _ in range(12):
            key = draw.choice("XY"), str(draw.randint(0, 30))
            if draw.random() < 0.3:
                state.pop(key, None)
            else:
                state[key] = draw.choice(values), draw.choice(marks)
        out.append([(*key, *row, number) for key, row in state.items()])
    return out


@pytest.mark.parametrize("merge_after", [100, 2])
def test_every_version_reads_whole(spark, tmp_path, merge_after):
    log = ChangeLog(spark, str(tmp_path / "log"), SCHEMA, ["entity", "key"], aside=["seen"], apart=["entity"], merge_after=merge_after)
    saved = versions(6)
    for number, rows in enumerate(saved):
        log.save(spark.createDataFrame(rows, SCHEMA), 10 * number + 1)
    for number, rows in enumerate(saved):
        got = log.read(10 * number + 1).select("entity", "key", "name", "marks").collect()
        assert diff(got, [r[:4] for r in rows]) == ""
    assert log.read(2).isEmpty()
    assert sum(whole for _, whole, _ in log.log()) == (1 if merge_after == 100 else 3)


def test_a_quiet_run_stores_nothing(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["entity", "key"], aside=["seen"])
    rows = spark.createDataFrame([("X", str(k), "n", [], 1) for k in range(100)], SCHEMA)
    assert log.save(rows, 1) == 100
    assert log.save(rows.withColumn("seen", F.lit(2).cast("long")), 2) == 0
    assert log.save(rows.withColumn("name", F.when(F.col("key") == "7", "m").otherwise(F.col("name"))), 3) == 1
    assert log.save(rows.where("key <> '7'"), 4) == 1
    log.merge()
    log.merge()
    assert [log.read(v).count() for v in (1, 2, 3, 4)] == [100, 100, 100, 99]
    with pytest.raises(FileExistsError):
        log.save(rows, 4)


def test_a_failed_write_is_no_version(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["entity", "key"])
    rows = spark.createDataFrame([("X", str(k), "n", [], 1) for k in range(10)], SCHEMA)

    @F.udf("string")
    def fails(value):
        raise RuntimeError("made to fail")

    log.save(rows, 1)
    with pytest.raises(Exception, match="made to fail"):
        log.save(rows.withColumn("name", fails("name")), 2)
    assert log.versions() == [1] and log.read().count() == 10
    assert log.save(rows.limit(4), 2) == 6 and log.read().count() == 4


def test_history_is_not_shuffled(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["entity", "key"])
    rows = spark.range(2000).select(
        F.lit("X").alias("entity"), F.col("id").cast("string").alias("key"), F.lit("n").alias("name"),
        F.array().cast("array<string>").alias("marks"), F.col("id").alias("seen"),
    )
    log.save(rows, 1)
    log.save(rows.where("seen > 5"), 2)
    plan = log.read()
    assert plan.count() == 1994
    # Only the change sets are grouped by key; they go to where the base is read.
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
