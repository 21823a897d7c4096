"""Undoing one version of a table keeps what was edited since."""

from __future__ import annotations

from keysync.functions import normalize_key
from keysync.operators.undo import undo_version, without_version
from keysync.sources.parts import KeyedTable


def test_only_what_the_version_did_is_taken_back(spark, tmp_path):
    # Made-up rows: id, code, name, note.
    versions = [
        [(1, "a", "old", None), (2, "b", "old", None), (3, "c", None, "x"), (4, "d", "old", None), (5, "e", "old", None)],
        # The second version renames 1, 2 and 3, deletes 4, and adds 6 and 7.
        [(1, "a", "", None), (2, "b", "", None), (3, "c", "", "x"), (5, "e", "old", None), (6, "f", "new", None), (7, "g", "new", None)],
        # Since then 2 got another name, 3 another note, 7 a note, 5 was deleted and 8 added.
        [(1, "a", "", None), (2, "b", "mine", None), (3, "c", "", "y"), (6, "f", "new", None), (7, "g", "new", "n"), (8, "h", "own", None)],
    ]
    frames = [spark.createDataFrame(rows, "id long, code string, name string, note string") for rows in versions]
    table = KeyedTable(spark, str(tmp_path), frames[0].schema, lambda: normalize_key("code"), 4)
    for frame in frames:
        table.replace(frame)
    found = {r["id"]: tuple(r)[2:] for r in undo_version(table, 2, "id").collect()}
    assert found == {
        1: ("old", None, "restored"), 2: ("mine", None, "kept"), 3: (None, "y", "restored"), 4: ("old", None, "restored"),
        7: ("new", "n", "kept"), 8: ("own", None, "unchanged"),
    }
    assert table.newest() == 4 and table.read(3).count() == 6
    again = undo_version(table, 2, "id")
    assert table.newest() == 4 and {r["id"]: tuple(r)[2:4] for r in again.collect()} == {k: v[:2] for k, v in found.items()}


def test_each_side_is_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(1, "made up")], "id long, name string").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").hint("merge")
    plan = without_version(rows, rows.where("id > 0"), rows.where("id > 1"), "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 3


def test_a_change_in_place_leaves_rows_in_their_parts(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "concat('code ', id) code")
    table = KeyedTable(spark, str(tmp_path), rows.schema, lambda: normalize_key("code"), 4)
    table.replace(rows)
    assert table.change(rows.selectExpr("code key"), lambda held: held.where("id % 2 = 0"), in_place=True) == [0, 1, 2, 3]
    assert sorted(r["id"] for r in table.read().collect()) == list(range(0, 100, 2)) and table.read(1).count() == 100
    parts = {part: table.read(of_parts={part}).select(table.part_of(table.key()).alias("p")).distinct().collect() for part in range(4)}
    assert all([r["p"] for r in found] == [part] for part, found in parts.items())
