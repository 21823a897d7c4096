"""A table in parts by key: a small change rewrites few parts and gives what a change of the whole table gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keysync.functions import normalize_key
from keysync.sources.parts import KeyedTable
from keysync.sources.tables import Catalog
from rows import diff

VALUES = ("description", "description_2", "no_2", "base_uom", "purch_uom", "item_category", "brand_code")


def table(spark, path, schema, parts: int = 64) -> KeyedTable:
    return KeyedTable(spark, str(path), schema, lambda: normalize_key("item_no"), parts)


def changes_of(spark, items):
    """A few made-up changes: edits, deletes, a new material and one that is there already."""
    keys = [r["key"] for r in items.where("item_category = 'HW'").select(normalize_key("item_no").alias("key")).distinct().orderBy("key").limit(8).collect()]
    new = tuple(f"new {c}" for c in VALUES)
    rows = [(k, n % 2 == 0, False, None if n % 2 == 0 else new, k.upper()) for n, k in enumerate(keys)]
    other = items.where("item_category = 'PF'").agg(F.max("item_no")).first()[0]
    rows += [("zz-new", False, True, new, "ZZ-new"), (other.strip().lower(), False, True, new, other)]
    fields = ", ".join(f"{c}: string" for c in VALUES)
    return spark.createDataFrame(rows, f"key string, gone boolean, added boolean, new struct<{fields}>, code string")


def test_a_failed_change_leaves_the_version_before(spark, sf0001, tmp_path):
    items = Catalog(spark, sf0001).erp_item.limit(50)
    stored = table(spark, tmp_path, items.schema, 8)
    stored.replace(items)
    rows = stored.read().count()

    @F.udf("string")
    def fails(value):
        raise RuntimeError("made to fail")

    key = stored.read().select(normalize_key("item_no").alias("key")).limit(1)
    with pytest.raises(Exception, match="made to fail"):
        stored.change(key, lambda held: held.withColumn("description", fails("description")))
    assert stored.newest() == 1 and stored.read().count() == rows
    assert stored.change(key.limit(0), lambda held: held) == [] and stored.newest() == 1
    with pytest.raises(ValueError):
        stored.change(key, lambda held: stored.read())


def test_empty_versions(spark, sf0001, tmp_path):
    items = Catalog(spark, sf0001).erp_item.limit(5)
    stored = table(spark, os.path.join(tmp_path, "t"), items.schema, 8)
    assert stored.read().isEmpty() and stored.newest() == 0
    stored.replace(items.limit(0))
    assert stored.read().isEmpty() and stored.newest() == 1
    stored.change(items.select(normalize_key("item_no").alias("key")), lambda held: held.unionByName(items))
    assert stored.read().count() == 5 and stored.read(1).isEmpty()
