"""Plans on tables kept in buckets: the same as others, and no shuffle of what is kept."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from keysync.plans.entities import MAT
from keysync.plans.reconcile import left_side, previous, reconcile_in_place, right_side
from keysync.sources.buckets import BucketedTable
from keysync.sources.tables import Catalog
from rows import diff


@pytest.fixture
def large_tables(spark):
    """Joins as they are for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def kept(spark, name, path, rows, buckets=None) -> BucketedTable:
    table = BucketedTable(spark, name, str(path), rows.schema, ["key"], buckets)
    table.add(rows)
    return table


def scans_and_exchanges(df) -> tuple[list[str], list[str]]:
    """For each scan of the physical plan, from the top: the table's files, and the shuffles above it up to the plan's top."""
    above, scans, shuffles = [], [], []
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        # Literals with line breaks leave lines that are no operators.
        operator = re.match(r"[ :]*[:+]- ", line)
        if not operator:
            continue
        depth = operator.end()
        above = [(d, text) for d, text in above if d < depth]
        if "FileScan" in line:
            scans.append(line)
            shuffles.append(" ".join(text for _, text in above if "Exchange hashpartitioning" in text))
        above.append((depth, line))
    return scans, shuffles


def test_only_left_rows_are_shuffled(spark, sf0001, tmp_path, large_tables):
    catalog = Catalog(spark, sf0001)
    right = kept(spark, "kept_records", tmp_path / "records", right_side(MAT, catalog)).read()
    state = kept(spark, "kept_state", tmp_path / "state", previous(MAT, catalog)).read()
    scans, shuffles = scans_and_exchanges(reconcile_in_place(MAT, left_side(MAT, catalog), right, state))
    stored = [k for k, line in enumerate(scans) if "kept_" in line]
    assert len(stored) == 4 and len(scans) > 4
    assert all(not shuffles[k] for k in stored)
    assert all(shuffles[k] for k in range(len(scans)) if k not in stored)


def test_a_new_catalog_finds_the_table_again(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").cast("string").alias("key"), F.array(F.struct("id")).alias("more"))
    table = kept(spark, "kept_before", tmp_path / "it's kept", rows, 4)
    spark.sql("DROP TABLE kept_before")
    again = BucketedTable(spark, "kept_again", str(tmp_path / "it's kept"), rows.schema, ["key"], 4)
    assert diff(again.read().collect(), rows.collect()) == ""
    assert len(again.read().inputFiles()) == table.buckets
