"""Physical plan checks of the core compare-and-plan path, and properties of keying."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keysync.functions import fold, normalize_key
from keysync.operators.prepare import keyed, last_per_key
from keysync.plans.entities import CL, MAT
from keysync.plans.reconcile import left_side, reconcile
from keysync.sources.tables import Catalog
from rows import diff


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_stays_in_the_jvm(spark, sf001):
    for spec in (MAT, CL):
        plan = physical(reconcile(spec, Catalog(spark, sf001)))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        # Windows would put a hot key in one task; the path uses grouped aggregates only.
        assert "Window" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = physical(left_side(MAT, Catalog(spark, sf001)))
    assert "PushedFilters: [In(item_category" in plan
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("row_version", "modified_at", "model_no", "ext_item_id", "season"):
        assert unused not in schema


def test_pages_scan_prunes_to_page_columns(spark, sf001):
    plan = physical(reconcile(MAT, Catalog(spark, sf001)))
    assert "EqualTo(entity,MAT)" in plan


codes = st.lists(st.text(alphabet="aAbBÉé 0\t\n\x0b", max_size=6), min_size=1, max_size=30)


def expected_key(v: str) -> str:
    """Outer white space removed, only A-Z lower-cased."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in v.strip(" \t\n\r\x00\x0b"))


@settings(max_examples=15, deadline=None)
@given(codes)
def test_keying_properties(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "code string, ordinal long")
    rows = df.select(
        "code", normalize_key("code").alias("k"), fold("code").alias("f")
    ).select("code", "k", "f", normalize_key("k").alias("kk"), fold("f").alias("ff")).collect()
    for r in rows:
        assert r["k"] == expected_key(r["code"])
        assert r["kk"] == r["k"] and r["ff"] == r["f"]
    once = last_per_key(keyed(df), "key", ["ordinal"]).collect()
    assert sorted(r["key"] for r in once) == sorted({expected_key(v) for v in values})
    last = {}
    for i, v in enumerate(values):
        last[expected_key(v)] = v
    assert {r["key"]: r["code"] for r in once} == last


def test_hot_key_is_combined_before_the_shuffle(spark):
    from keysync.operators.prepare import dimension_join

    # A third of the rows share one key.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("code"),
        F.col("id").alias("ordinal"),
    )
    best = last_per_key(keyed(rows), "key", ["ordinal"])
    plan = physical(best)
    exchange = plan.index("Exchange")
    assert "partial_max" in plan[exchange:] or "partial_max" in plan
    assert best.filter(F.col("key") == "hot").first()["ordinal"] == 29_997
    assert best.count() == 20_001

    dim = spark.createDataFrame([("HOT", "x")], "dim_code string, d string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(dimension_join(rows, dim, "code", "dim_code", "left", broadcast_rows=1))
    assert not hinted(dimension_join(rows, dim, "code", "dim_code", "left", broadcast_rows=10_000_000))
    assert not hinted(dimension_join(rows, dim, "code", "dim_code", "left"))


def test_salted_join_equals_plain_join(spark):
    from keysync.operators.prepare import hot_keys, salted_join

    facts = spark.range(9_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id"),
    )
    dim = spark.createDataFrame([("HOT", "h")] + [(str(i), f"v{i}") for i in range(0, 50, 2)], "dk string, v string")
    hot = hot_keys(facts, "k", 0.05)
    assert hot == ["HOT"]
    for how in ("left", "inner", "left_anti"):
        plain = facts.join(dim, facts["k"] == dim["dk"], how)
        salted = salted_join(facts, dim, "k", "dk", how, hot, salts=8)
        assert diff(salted.collect(), plain.collect()) == ""
