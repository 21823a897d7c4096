"""Vector search, packing, placement and token files."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keysync.llm import near_vectors as near
from keysync.llm import packing
from keysync.llm import top_k as top
from keysync.llm.packing import pack_documents
from keysync.llm.placement import fill_table, place
from keysync.llm.store import connected_components
from keysync.llm.token_files import count_tokens

SCHEMA = "vec_id long, embedding array<float>, rank int, label int"


def vectors() -> list[tuple]:
    """Random vectors with near copies, ties, and rows that can't be compared."""
    draw = np.random.default_rng(2)
    rows = []
    for k in range(60):
        base = draw.normal(size=8)
        rows += [(len(rows) + j, (base + draw.normal(size=8) * 0.05).tolist()) for j in range(1 + k % 4)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, None), (903, [0.0] * 8), (904, [1.0] * 7 + [float("nan")])]
    rows += [(905, [1.0] * 7 + [None]), (906, [1.0] * 3), (907, []), (908, [float("inf")] * 8), (None, rows[1][1]), rows[2]]
    return rows


def usable(rows: list[tuple]) -> dict[int, np.ndarray]:
    out = {}
    for number, vector in rows:
        if number is not None and vector and len(vector) == 8 and all(x is not None and np.isfinite(x) for x in vector):
            out[number] = np.array(vector, dtype=np.float32).astype(float)
    return out


@pytest.mark.parametrize("shard", [4096, 20])
def test_top_k_is_that_of_a_full_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(top, "SHARD", shard)
    monkeypatch.setattr(top, "LEAF", 8)
    if shard == 20:
        monkeypatch.setattr(top, "REGIONS", 2)
        monkeypatch.setattr(top, "TOGETHER", 10)
    rows = vectors()
    points = {k: np.floor(64 * v) for k, v in usable(rows).items()}
    expected = []
    for asks in (k for k in points if k % 3 == 0):
        best = sorted((-int(points[asks] @ v), k) for k, v in points.items() if k != asks)[:5]
        expected += [(asks, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    found = top.top_k(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA), F.col("vec_id") % 3 == 0, 5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_k_deals_equal_vectors_to_several_shards(spark, monkeypatch):
    sizes, meet = [], top.meet_in_shards

    def counted(points, queries):
        sizes.extend(r["count"] for r in points.groupBy("shard").count().collect())
        return meet(points, queries)

    monkeypatch.setattr(top, "SHARD", 50)
    monkeypatch.setattr(top, "meet_in_shards", counted)
    draw = np.random.default_rng(6)
    rows = [(k, [1.0] * 4 if k % 2 else draw.normal(size=4).tolist()) for k in range(1200)]
    found = top.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 1, 5)
    points = {k: np.floor(64 * np.array(v)) for k, v in rows}
    expected = []
    for asks in range(1, 1200, 100):
        best = sorted((-int(points[asks] @ v), k) for k, v in points.items() if k != asks)[:5]
        expected += [(asks, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
    assert max(sizes) < 200


def test_leaves_of_equal_points_stay_small():
    tree = top.ShardTree(np.arange(3000), np.ones((3000, 4)))
    assert max(map(len, tree.points)) <= top.LEAF and sum(map(len, tree.points)) == 3000


def test_top_k_with_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0])]
    few = top.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 20)
    assert [tuple(r) for r in few.collect()] == [(0, 1, 1, 2048)]
    assert top.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 20).collect() == []


@pytest.mark.parametrize("shard", [32_768, 40])
def test_near_vectors_are_those_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(near, "SHARD", shard)
    rows = vectors()
    points = {k: v / np.linalg.norm(v) for k, v in usable(rows).items() if v.any()}
    links = {a: {b for b in points if b != a and points[a] @ points[b] >= 0.95} for a in points}
    found = near.near_vectors(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        number = row["vec_id"]
        reached, new = {number}, {number}
        while new:
            new = {b for a in new for b in links.get(a, ())} - reached
            reached |= new
        assert row["n_links"] == len(links.get(number, ()))
        assert row["component_id"] == (min(reached) if number is not None else None)
        assert row["kept"] == (number is not None and number == min(reached))


def test_near_vectors_of_an_empty_table(spark):
    assert near.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_graph_search_finds_the_nearest():
    points = np.random.default_rng(7).normal(size=(6000, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found, _ = near.Graph(points).search(points[:300], 32)
    assert (found[:, 0] == np.arange(300)).mean() > 0.95


def test_links_of_small_groups_beside_many_copies(monkeypatch):
    draw = np.random.default_rng(3)
    copies, pairs = np.repeat(draw.normal(size=(1, 16)), 400, axis=0), np.repeat(draw.normal(size=(100, 16)), 2, axis=0)
    points = np.concatenate([copies, pairs])
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    def stays_among_copies(self, queries, width):
        score = queries @ self.points[:400].T
        return np.tile(np.arange(width) % 400, (len(queries), 1)), score[:, np.arange(width) % 400]

    monkeypatch.setattr(near.Graph, "search", stays_among_copies)
    shard = near.Shard(np.arange(len(points)), points, 0.95)
    found = [set(hits.tolist()) for hits in shard.links(points[400:])]
    assert all({400 + k, 400 + (k ^ 1)} <= hits for k, hits in enumerate(found))


def test_a_link_that_one_search_finds_counts_for_both(monkeypatch):
    points = np.eye(40)[np.arange(40) // 2]
    shard = near.Shard(np.arange(40), points, 0.95)
    monkeypatch.setattr(shard, "links", lambda vectors: [np.array([k, k + 1] if k % 2 == 0 else [k]) for k in range(40)])
    assert [hits.tolist() for hits in shard.links_within()] == [[k ^ 1] for k in range(40)]


def test_near_copies_from_elsewhere_are_found_by_searching():
    draw = np.random.default_rng(8)
    points = draw.normal(size=(5000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    copies = points[:600] + draw.normal(size=(600, 32)) * 0.03
    copies /= np.linalg.norm(copies, axis=1, keepdims=True)
    shard = near.Shard(np.arange(5000), points, 0.95)
    assert shard.beam <= near.WIDEST_BEAM
    wanted = [set(np.flatnonzero(row >= 0.95)) for row in copies @ points.T]
    found = [set(hits.tolist()) for hits in shard.links(copies)]
    assert sum(map(len, wanted)) > 500
    assert sum(len(a & b) for a, b in zip(wanted, found)) >= 0.98 * sum(map(len, wanted))


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 103), (103, 101), (7, 7), (100, 103)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {103: 100, 101: 100}


def test_packing_keeps_every_token_and_no_conflict(spark):
    rows = [(k, f"text {k % 50}", None if k % 11 == 0 else f"s{k % 5}", (k * 37) % 260, 1) for k in range(300)]
    rows += [(400, None, "s1", None, 1), (401, "", None, 0, 1), (402, "long", "s2", 1000, 1), (None, "no number", "s3", 10, 1), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, piece int")
    packed = pack_documents(docs, F.col("size"), 100, F.col("source"), F.col("text")).collect()
    total: Counter = Counter()
    places = defaultdict(list)
    by_id = {r[0]: r for r in rows}
    for row in packed:
        total[row["doc_id"]] += row["length"]
        if row["length"]:
            places[row["sequence_id"]].append((row["position"], row["length"], by_id[row["doc_id"]]))
        else:
            assert row["sequence_id"] is None
    assert total == Counter({r[0]: (r[3] or 0) * (1 + (r is rows[3])) for r in by_id.values()})
    for pieces in places.values():
        pieces.sort(key=lambda p: p[0])
        assert all(a[0] + a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and pieces[-1][0] + pieces[-1][1] <= 100
        assert len({p[2][2] for p in pieces}) == len({p[2][1] for p in pieces}) == len(pieces)
    assert pack_documents(docs.limit(0), F.col("size"), 100, F.col("source"), F.col("text")).collect() == []


def test_placement_is_even_and_stable(spark):
    names = [f"node {k}" for k in range(10)]
    owner = fill_table(names, 1009)
    assert np.ptp(np.bincount(owner)) <= 1
    assert (fill_table(names[::-1], 1009) == 9 - owner).all()
    fewer = fill_table(names[:-1], 1009)
    assert (fewer == owner)[owner < 9].mean() > 0.8
    rows = [(k, "old", k) for k in range(500)] + [(None, None, 1), (3, "again", 2)]
    placed = place(spark.createDataFrame(rows, "doc_id long, shard string, placement_slot long"), F.col("doc_id"), names)
    assert placed.columns == ["doc_id", "placement_slot", "shard"]
    found = placed.collect()
    assert len(found) == 502 and {r["shard"] for r in found} == set(names)
    assert len({r["shard"] for r in found if r["doc_id"] == 3}) == 1
    with pytest.raises(ValueError):
        fill_table([])


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block):
    end = 9
    files = {"a": [[1, 2, 3, 4, 5, 6, 7], [], [1], []], "b": [[1] * 20, [2]], "c": [[]]}
    for name, docs in files.items():
        tokens = [t for doc in docs for t in [*doc, end]]
        np.array(tokens[:-1] if name == "b" else tokens, dtype="<u2").tofile(tmp_path / name)
    (tmp_path / "d").write_bytes(b"")
    found = defaultdict(dict)
    for row in count_tokens(spark, str(tmp_path), end, block=block).collect():
        found[row["file"]][row["document"]] = (row["start"], row["n_tokens"])
    for name, docs in files.items():
        starts = np.cumsum([0, *(len(d) + 1 for d in docs)]).tolist()
        assert found[name] == {k: (starts[k], len(doc)) for k, doc in enumerate(docs)}
    assert set(found) == set(files)


def test_repeated_rows_are_packed_in_several_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL", 50)
    monkeypatch.setattr(packing, "REPEATS", 64)
    docs = spark.createDataFrame([(7, 30, "a")] * 500 + [(k, 250, "b") for k in range(3)], "doc_id long, size int, source string")
    packed = pack_documents(docs, F.col("size"), 100, F.col("source"), F.col("doc_id")).collect()
    repeats = [row["sequence_id"] for row in packed if row["doc_id"] == 7]
    assert len(repeats) == len(set(repeats)) == 500
    assert max(Counter(s >> 32 for s in repeats).values()) < 120
    assert Counter(row["doc_id"] for row in packed if row["doc_id"] != 7) == {0: 3, 1: 3, 2: 3}
