"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keysync.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, score string, shard int"


def by_all_pairs(rows: list[tuple]) -> list[tuple]:
    whole = {(i, y, tuple(v)) for i, v, y in rows if i is not None and y is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    points = [(i, y, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int)) for i, y, v in whole]
    out = []
    for a, label, p in points:
        if a % 3:
            continue
        near = sorted((-int(p @ q), i, y) for i, y, q in points)
        for s, i, _ in [r for r in near if r[2] == label and r[1] != a][:5]:
            worse = [r for r in near if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out += [(a, i, k + 1, r[1], -s, -r[0]) for k, r in enumerate(worse)]
    return sorted(out)


@pytest.mark.parametrize("shard", [hard.SHARD, 50])
def test_equals_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(hard, "SHARD", shard)
    monkeypatch.setattr(hard, "TOGETHER", 60)
    draw = np.random.default_rng(3)
    # Few different values make ties; eleven components don't fill their groups of eight.
    rows = [(k, (draw.integers(-3, 4, 11) / 3 * draw.choice([1, 40])).tolist(), int(draw.integers(0, 4))) for k in range(400)]
    rows += [(1000 + k, rows[0][1], k % 2) for k in range(60)]
    odd = [(2000, None, 1), (2001, rows[1][1], None), (2002, [None, *rows[1][1][1:]], 1), (2003, [float("nan")] * 11, 1), (None, rows[2][1], 2), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    found = hard.hard_negatives(table, F.col("vec_id") % 3 == 0)
    assert sorted(tuple(r)[:6] for r in found.collect()) == by_all_pairs(rows + odd)


def test_empty_table(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).collect() == []


def test_scores_are_inner_products():
    draw = np.random.default_rng(4)
    for most in (1, 5, 256, 1 << 20):
        points, anchors = draw.integers(-most, most, (30, 13)), draw.integers(-most, most, (9, 13))
        assert (hard.scores(hard.bit_planes(points), hard.subset_sums(anchors)) == anchors @ points.T).all()
