"""A reconciliation scenario derived from the `part` table: twenty cases by p_partkey % 20,
one per rule of the decision table, built here on both sides and in history."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from keysync.operators.compare import compare_sides
from keysync.operators.plan import attach_previous, plan_changes
from keysync.operators.prepare import keyed, last_per_key
from keysync.plans.spec import FieldSpec

FIELDS = (FieldSpec("brand"), FieldSpec("category"))


def scenario(spark, folder):
    part = spark.read.parquet(os.path.join(folder, "part.parquet"))
    base = part.select(
        F.concat(F.lit("P"), F.lpad(F.col("p_partkey").cast("string"), 7, "0")).alias("code"),
        F.col("p_name").alias("description"),
        F.col("p_brand").alias("brand"),
        F.col("p_type").alias("category"),
        (F.col("p_partkey") % 20).alias("m"),
        F.col("p_partkey").alias("ordinal"),
    )
    m = F.col("m")
    d, b, c = F.col("description"), F.col("brand"), F.col("category")
    left = base.filter(m.isin(0, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 17, 18, 19)).select(
        "code",
        F.when(m.isin(4, 6, 10, 11), F.concat(d, F.lit(" L"))).when(m == 13, F.lit(""))
        .when(m == 16, F.concat(d, F.lit(" X"))).otherwise(d).alias("description"),
        F.when(m.isin(7, 9), F.concat(b, F.lit("L"))).otherwise(b).alias("brand"),
        c.alias("category"),
        "ordinal",
    )
    right = base.filter(m.isin(1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 16, 17, 18, 19)).select(
        F.when(m == 12, F.concat(F.lit("  "), F.lower(F.col("code")), F.lit(" "))).otherwise(F.col("code")).alias("code"),
        F.when(m.isin(5, 6), F.concat(d, F.lit(" R"))).when(m == 12, F.upper(d))
        .when(m == 16, F.concat(d, F.lit(" X"))).otherwise(d).alias("description"),
        F.when(m == 8, F.concat(b, F.lit("R"))).otherwise(b).alias("brand"),
        F.when(m == 9, F.concat(c, F.lit("R"))).otherwise(c).alias("category"),
        "ordinal",
    )
    folded = F.array(
        F.struct(F.lit("brand").alias("field"), F.upper(b).alias("left"), F.upper(b).alias("right"), F.lit(True).alias("equal")),
        F.struct(F.lit("category").alias("field"), F.upper(c).alias("left"), F.upper(c).alias("right"), F.lit(True).alias("equal")),
    )
    key = F.lower(F.col("code"))
    prev = base.filter(m.isin(2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 14, 15, 16, 17, 18, 19)).select(
        key.alias("key"),
        F.when(m == 11, F.concat(d, F.lit(" L"))).when(m == 15, F.lit(None)).otherwise(d).alias("description_left"),
        F.when(m == 14, F.lit(None)).otherwise(d).alias("description_right"),
        F.when(m.isin(14, 15), F.lit(None)).otherwise(folded).alias("fields"),
        F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("compared_at"),
    )
    lside = last_per_key(keyed(left), "key", ["ordinal"])
    rside = last_per_key(keyed(right), "key", ["ordinal"])
    return plan_changes(attach_previous(compare_sides(lside, rside, FIELDS), prev), FIELDS)


def test_scenario_counts(spark, sf0001):
    planned = scenario(spark, sf0001)
    got = Counter(r["action"] for r in planned.select("action").collect())
    assert got == {
        "none": 50, "undetermined": 40, "update_right": 30, "update_left": 20,
        "update_both": 10, "insert_left": 10, "insert_right": 10, "delete_left": 10, "tombstone": 10,
    }


def test_scenario_case_by_case(spark, sf0001):
    planned = scenario(spark, sf0001).select(
        (F.regexp_extract("key", "[0-9]+", 0).cast("int") % 20).alias("m"), "status", "action"
    )
    by_case = {(r["m"], r["status"], r["action"]) for r in planned.distinct().collect()}
    assert by_case == {
        (0, "left_only", "insert_right"), (1, "right_only", "insert_left"), (2, "left_only", "delete_left"),
        (3, "right_only", "tombstone"), (4, "mismatch", "update_right"), (5, "mismatch", "update_left"),
        (6, "mismatch", "update_right"), (7, "mismatch", "update_right"), (8, "mismatch", "update_left"),
        (9, "mismatch", "update_both"), (10, "mismatch", "undetermined"), (11, "mismatch", "undetermined"),
        (12, "match", "none"), (14, "left_only", "undetermined"), (15, "right_only", "undetermined"),
        (16, "match", "none"), (17, "match", "none"), (18, "match", "none"), (19, "match", "none"),
    }
