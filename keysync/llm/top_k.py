"""Exact search for the highest inner products, with a KD-tree per shard.

Vectors are dealt to shards by median splits. Each query first searches the
shard it would lie in; its k-th best score there travels with it to the other
shards, and it skips those whose bounding box cannot hold a better one. Within
a shard a tree of tight boxes gives the order of the search, best box first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keysync.llm.store import stored
from keysync.llm.vectors import each_shard, matrix, meet_in_shards, usable_vectors

#: Vectors in a shard and in a leaf of its tree, about; queries that search a shard together.
SHARD, LEAF, TOGETHER = 4_096, 256, 65_536
#: Vectors that the splits into shards are chosen from, and the most regions they make.
SPLIT_SAMPLE, REGIONS = 20_000, 1_024


def median_splits(points: np.ndarray, parts: int) -> tuple[list[tuple[int, float]], list[np.ndarray]]:
    """Halve a set of points `parts` times over, each time at the median of its widest dimension.

    parts: a power of two. Returns the splits (dimension, limit) level by level,
    where the points above the limit go right, and the rows of each part.
    """
    splits, sets = [], [np.arange(len(points))]
    while len(sets) < parts:
        halves = []
        for rows in sets:
            own = points[rows]
            at = int((own.max(axis=0) - own.min(axis=0)).argmax()) if len(rows) else 0
            limit = float(np.median(own[:, at])) if len(rows) else 0.0
            above = own[:, at] > limit
            splits.append((at, limit))
            halves += [rows[~above], rows[above]]
        sets = halves
    return splits, sets


def region_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The part that each point falls in."""
    node = np.zeros(len(points), dtype=np.int64)
    at = np.array([s[0] for s in splits], dtype=np.int64)
    limit = np.array([s[1] for s in splits])
    for _ in range((len(splits) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), at[node]] > limit[node])
    return node - len(splits)


def box_bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that each query can have with a point in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class ShardTree:
    """The leaves of a KD-tree over a shard's vectors, each with its tight box."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        parts = 1 << max(0, (len(points) // LEAF).bit_length())
        # Equal points can't be split: what is too large for a leaf is cut into blocks.
        rows = [r[low : low + LEAF] for r in median_splits(points, parts)[1] for low in range(0, len(r), LEAF)]
        self.ids, self.points = [ids[r] for r in rows], [points[r] for r in rows]
        self.low = np.stack([p.min(axis=0) for p in self.points])
        self.high = np.stack([p.max(axis=0) for p in self.points])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best vectors for each query, scores and ids, best first; missing ones score minus infinity.

        own: the queries' ids, which they don't find; least: scores below this are of no use to a query.
        """
        n = len(queries)
        score = np.full((n, k), -np.inf)
        found = np.full((n, k), np.iinfo(np.int64).max)
        bound = box_bound(queries, self.low, self.high)
        order = np.argsort(-bound, axis=1)
        going = np.arange(n)
        for turn in range(len(self.ids)):
            leaf = order[going, turn]
            # A tie can still win by its smaller id.
            useful = bound[going, leaf] >= np.maximum(score[going, -1], least[going])
            going, leaf = going[useful], leaf[useful]
            if not len(going):
                break
            for at in np.unique(leaf):
                who = going[leaf == at]
                new = queries[who] @ self.points[at].T
                new[own[who][:, None] == self.ids[at][None, :]] = -np.inf
                better = (new >= np.maximum(score[who, -1], least[who])[:, None]).any(axis=1)
                who, new = who[better], new[better]
                both = np.concatenate([score[who], new], axis=1)
                ids = np.concatenate([found[who], np.broadcast_to(self.ids[at], new.shape)], axis=1)
                best = np.lexsort((ids, -both), axis=-1)[:, :k]
                score[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
        return score, found


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, ids, points, least in each_shard(batches, ShardTree):
            score, found = tree.search(ids, points, k, least)
            real = np.isfinite(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, real.sum(axis=1))), pa.array(found[real]), pa.array(score[real].astype(np.int64))],
                ["query_id", "vec_id", "score"],
            )

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0) -> DataFrame:
    """The k vectors with the highest inner product for each query, among all rows but those with its vec_id.

    vectors: vec_id and embedding. Components count as floor(scale * x), so
    scores are integers; they are exact below 2^53. is_query: which rows ask.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer candidates gets them all.

    Rows that can't be compared (see `usable_vectors`) take no part; a repeated
    row counts once. Different vectors with one vec_id are separate candidates,
    and as queries are ranked together.
    """
    points = stored(
        usable_vectors(vectors).select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("point"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
    )
    rows, asking = points.count(), points.where("asks").count()
    regions = 1 << min(max(1, rows // SHARD).bit_length() - 1, REGIONS.bit_length() - 1)
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SPLIT_SAMPLE).select("point").toArrow()
    splits, _ = median_splits(matrix(sample.column("point")) if rows else np.zeros((0, 1)), regions)
    # Very many queries search a shard in several rounds.
    rounds = -(-asking // TOGETHER) or 1

    @F.arrow_udf("long")
    def region(column: pa.Array) -> pa.Array:
        return pa.array(region_of(matrix(column), splits))

    points = stored(points.withColumn("region", region("point")))
    size = len(sample.column("point")[0]) if rows else 0
    corners = [f(F.get("point", F.lit(d))) for f in (F.min, F.max) for d in range(size)]
    boxes = points.groupBy("region").agg(F.array(*corners).alias("box"), F.count("*").alias("rows")).collect() if rows else []
    number = np.array([b["region"] for b in boxes], dtype=np.int64)
    low, high = np.split(np.array([b["box"] for b in boxes]).reshape(len(boxes), 2 * size), 2, axis=1)

    @F.arrow_udf("array<long>")
    def worth_a_visit(column: pa.Array, least: pa.Array, home: pa.Array) -> pa.Array:
        """The other regions that can hold a vector as good as the query's k-th best."""
        visit = box_bound(matrix(column), low, high) >= least.to_numpy(zero_copy_only=False)[:, None]
        visit &= number[None, :] != home.to_numpy()[:, None]
        return pa.array([number[row].tolist() for row in visit], pa.list_(pa.int64()))

    # A region holds several shards if it has many rows, as with the most regions reached or many equal points.
    parts = np.zeros(regions, dtype=np.int64)
    parts[number] = [-(-b["rows"] // (2 * SHARD)) for b in boxes]
    several = F.get(F.lit(parts.tolist()), F.col("region").cast("int"))
    before = F.get(F.lit((np.cumsum(parts) - parts).tolist()), F.col("region").cast("int"))
    part = lambda part, turn: (before + part) * rounds + turn
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), several - 1))
    shards = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("turn")).select(
        part(F.pmod(F.xxhash64("vec_id", "point"), several), F.col("turn")).alias("shard"), "vec_id", "point"
    )
    turn = F.pmod(F.hash("vec_id"), F.lit(rounds))
    found = "query_id long, vec_id long, score long"
    asks = points.where("asks")
    home = asks.select("*", all_parts.alias("part")).select(
        part(F.col("part"), turn).alias("shard"), "vec_id", "point", F.lit(float("-inf")).alias("least")
    )
    first = stored(meet_in_shards(shards, home).mapInArrow(_searcher(k), found))
    best = F.sort_array(F.collect_list("score"), asc=False)
    kth = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.get(best, F.lit(k - 1)).cast("double").alias("least"))
    away = (
        asks.join(kth, "vec_id", "left")
        .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .select("vec_id", "point", "least", F.explode(worth_a_visit("point", "least", "region")).alias("region"))
        .select("*", all_parts.alias("part"))
        .select(part(F.col("part"), turn).alias("shard"), "vec_id", "point", "least")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.union(meet_in_shards(shards, away).mapInArrow(_searcher(k), found))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
