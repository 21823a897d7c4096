"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keysync.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, kept int, band string"


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    out = []
    for k, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        out.append((doc, len(sets[k]), min(ids, default=None)))
    return sorted(out, key=str)


def texts() -> list[tuple]:
    """Invented texts in families of near copies, with odd ones between."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5)))
    rows: list[tuple] = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([2, 5, 40, 150]))]
        for _ in range(draw.randint(1, 6)):
            own = [word() if draw.random() < 0.02 else w for w in base]
            rows.append((len(rows) * 7 % 101, draw.choice([" ", "\n", " \t "]).join(own).upper() if draw.random() < 0.3 else " ".join(own)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "one"), (504, "ONE"), (505, "one two"), (506, "a " * 30_000), (507, "a " * 40_000)]
    rows += [rows[3], rows[3], (rows[5][0], "another text under a known number"), (None, rows[8][1]), (None, "only here, without a number")]
    return rows


def test_groups_are_those_of_all_pairs(spark):
    rows = texts()
    for size, percent in ((3, 85), (5, 80)):
        docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
        found = [tuple(r) for r in nd.near_duplicates(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()]
        assert sorted(found, key=str) == expected(rows, size, percent)


def test_groups_larger_than_a_block_are_whole(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", 5)
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(base[:k] + [f"x{k}"] + base[k + 1 :])) for k in range(40)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_repeated_rows_with_a_near_copy(spark):
    base = [f"w{k}" for k in range(60)]
    rows = [(3, " ".join(base))] * 3000 + [(1, " ".join(base[:-1])), (2, " ".join(base[1:])), (3, " ".join(base[2:]))]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(k for k, _ in rows)
    assert {r["component_id"] for r in found} == {1}


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_kept_names_the_group(spark):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (9, "other words in this one")]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept")
    assert sorted(r["doc_id"] for r in found.select(F.col("doc_id")).collect()) == [2, 9]


def test_signatures_estimate_overlap():
    draw = np.random.default_rng(3)
    common, one, two = (draw.integers(0, 1 << 62, n).astype(np.uint64) for n in (800, 100, 100))
    hashes = np.concatenate([np.sort(np.append(common, one)), np.sort(np.append(common, two))])
    first, second = nd.signatures(hashes, np.array([0, 900, 1800]))
    assert abs((first == second).mean() - 0.8) < 0.1


def test_signatures_are_those_of_whole_shuffles():
    draw = np.random.default_rng(8)
    sizes = [1, 0, 3, 20, 90, 400, 3000]
    hashes = draw.integers(0, 1 << 62, sum(sizes)).astype(np.uint64)
    begin = np.cumsum([0, *sizes])
    found = nd.signatures(hashes, begin)
    for k, (low, high) in enumerate(zip(begin[:-1], begin[1:])):
        lowest = [(1 << 64) - 1] * nd.SLOTS
        for own in hashes[low:high]:
            order = list(range(nd.SLOTS))
            for turn, drawn in enumerate(nd.mix(own + nd._TURN).tolist()):
                pick = turn + ((drawn & 0xFFFFFFFF) * (nd.SLOTS - turn) >> 32)
                order[turn], order[pick] = order[pick], order[turn]
                lowest[order[turn]] = min(lowest[order[turn]], turn << 32 | drawn >> 32)
        assert found[k].tolist() == lowest


def test_band_rows_find_pairs_at_the_threshold():
    for percent in (60, 80, 85, 95):
        rows = nd.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (nd.SLOTS // rows) <= nd.MISSED


def test_shared_counts():
    sets = [{1, 2, 3}, {2, 3, 4}, {9}, {1, 2, 3, 4}] * 10
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.array([x for s in sets for x in sorted(s)], dtype=np.uint64)
    common = nd.shared_counts(owner, hashes, len(sets))
    assert all(common[a, b] == len(sets[a] & sets[b]) for a in range(40) for b in range(40) if a != b)


def test_a_short_text_is_one_shingle():
    parts = list(nd.shingle_sets(pa.array(["one two", "", None, "one two three four"]), 3))
    assert np.diff(parts[0][2]).tolist() == [1, 0, 0, 2]
