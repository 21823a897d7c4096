"""Decision rules on small sides and histories built here.

Every row of the rule table is exercised: match, the three outcomes of a
one-sided key on each side, the votes of a mismatch, and the blank left-only
row that is ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keysync.operators.compare import compare_sides
from keysync.operators.plan import attach_previous, plan_changes
from keysync.operators.prepare import keyed, last_per_key
from keysync.plans.spec import FieldSpec
from keysync.sources.snapshot import STATE_SCHEMA

FIELDS = (FieldSpec("brand", cut=2), FieldSpec("category"))
SIDE = "code string, description string, brand string, category string, ordinal long"
STAMP = dt.datetime(2026, 1, 1)


def side(spark, rows):
    return last_per_key(keyed(spark.createDataFrame(rows, SIDE)), "key", ["ordinal"])


def state(spark, rows):
    """rows: (key, description_left, description_right, {field: (left, right)} or None)."""
    out = []
    for key, dl, dr, fields in rows:
        fs = None if fields is None else [(f, lv, rv, lv == rv) for f, (lv, rv) in fields.items()]
        out.append((3, "T", key, dl, dr, fs, STAMP))
    return spark.createDataFrame(out, STATE_SCHEMA)


def plan(spark, left, right, prev):
    compared = compare_sides(side(spark, left), side(spark, right), FIELDS)
    planned = plan_changes(attach_previous(compared, state(spark, prev)), FIELDS)
    return {r["key"]: (r["status"], r["action"]) for r in planned.select("key", "status", "action").collect()}


BASE = {"brand": ("BR", "BR"), "category": ("CAT", "CAT")}


def test_every_rule(spark):
    left = [
        ("K0", "d0", "BR", "CAT", 1),          # left only, never seen
        ("K2", "d2", "BR", "CAT", 1),          # left only, paired before
        ("K4", "d4 L", "BR", "CAT", 1),        # left changed description
        ("K5", "d5", "BR", "CAT", 1),          # right changed description
        ("K6", "d6 L", "BR", "CAT", 1),        # both changed: left wins
        ("K7", "d7", "BX", "CAT", 1),          # left changed brand
        ("K8", "d8", "BR", "CAT", 1),          # right changed brand
        ("K9", "d9", "BX", "CAT", 1),          # left brand, right category
        ("K10", "d10 L", "BR", "CAT", 1),      # differs, never seen
        ("K11", "d11 L", "BR", "CAT", 1),      # differs, history equals now
        ("K12", "d12", "BR", "CAT", 1),        # only case and padding differ
        ("K13", "", "BR", "CAT", 1),           # blank left only: ignored
        ("K14", "d14", "BR", "CAT", 1),        # left only, seen but not paired
        ("K16", "d16 X", "BR", "CAT", 1),      # both changed alike
        ("K17", "d17", "BR", "CAT", 1),        # unchanged
        ("K18", "0", "BR", "CAT", 1),          # '0' is blank too
    ]
    right = [
        ("K1", "d1", "BR", "CAT", 1),
        ("K3", "d3", "BR", "CAT", 1),
        ("K4", "d4", "BR", "CAT", 1),
        ("K5", "d5 R", "BR", "CAT", 1),
        ("K6", "d6 R", "BR", "CAT", 1),
        ("K7", "d7", "BR", "CAT", 1),
        ("K8", "d8", "BY", "CAT", 1),
        ("K9", "d9", "BR", "CAX", 1),
        ("K10", "d10", "BR", "CAT", 1),
        ("K11", "d11", "BR", "CAT", 1),
        ("  k12 ", "D12", "br", "cat", 1),
        ("K15", "d15", "BR", "CAT", 1),
        ("K16", "d16 X", "BR", "CAT", 1),
        ("K17", "d17", "BR", "CAT", 1),
    ]
    prev = [
        ("k2", "d2", "d2", BASE), ("k3", "d3", "d3", BASE), ("k4", "d4", "d4", BASE), ("k5", "d5", "d5", BASE),
        ("k6", "d6", "d6", BASE), ("k7", "d7", "d7", BASE), ("k8", "d8", "d8", BASE), ("k9", "d9", "d9", BASE),
        ("k11", "d11 L", "d11", BASE), ("k12", "d12", "d12", BASE), ("k14", "d14", None, None),
        ("k15", None, "d15", None), ("k16", "d16", "d16", BASE), ("k17", "d17", "d17", BASE),
    ]
    got = plan(spark, left, right, prev)
    assert got == {
        "k0": ("left_only", "insert_right"),
        "k1": ("right_only", "insert_left"),
        "k2": ("left_only", "delete_left"),
        "k3": ("right_only", "tombstone"),
        "k4": ("mismatch", "update_right"),
        "k5": ("mismatch", "update_left"),
        "k6": ("mismatch", "update_right"),
        "k7": ("mismatch", "update_right"),
        "k8": ("mismatch", "update_left"),
        "k9": ("mismatch", "update_both"),
        "k10": ("mismatch", "undetermined"),
        "k11": ("mismatch", "undetermined"),
        "k12": ("match", "none"),
        "k14": ("left_only", "undetermined"),
        "k15": ("right_only", "undetermined"),
        "k16": ("match", "none"),
        "k17": ("match", "none"),
    }


def test_null_previous_description_never_votes(spark):
    # The left description was NULL and is now 'A'; the right is 'B' throughout.
    got = plan(spark, [("K", "A", "BR", "CAT", 1)], [("K", "B", "BR", "CAT", 1)], [("k", None, "B", None)])
    assert got == {"k": ("mismatch", "undetermined")}


def test_case_change_votes_when_a_field_differs(spark):
    # Left changed the description's case only; the right changed the brand.
    got = plan(
        spark, [("K", "Abc", "BR", "CAT", 1)], [("K", "abc", "BZ", "CAT", 1)], [("k", "abc", "abc", BASE)]
    )
    assert got == {"k": ("mismatch", "update_both")}


def test_last_read_wins(spark):
    rows = side(spark, [("AB", "first", "B", "C", 1), (" ab\t", "second", "B", "C", 2)])
    assert [(r["key"], r["description"]) for r in rows.collect()] == [("ab", "second")]


def test_leading_zeros_are_distinct_keys(spark):
    rows = side(spark, [("001", "a", "B", "C", 1), ("1", "b", "B", "C", 2)])
    assert sorted(r["key"] for r in rows.collect()) == ["001", "1"]


def test_null_equals_empty_in_fields(spark):
    compared = compare_sides(side(spark, [("K", "d", None, "", 1)]), side(spark, [("K", "d", "", None, 1)]), FIELDS)
    assert compared.select("status").first()[0] == "match"


def test_result_independent_of_partitioning(spark):
    left = [(f"K{i}", f"d{i}", "BR", "CAT", i) for i in range(200)]
    right = [(f"k{i} ", f"D{i}" if i % 3 else f"x{i}", "BR", "CAT", i) for i in range(100, 300)]
    a = plan(spark, left, right, [])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = plan(spark, left, right, [])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert F is not None
