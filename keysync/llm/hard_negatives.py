"""Hard negatives: for an anchor and each of its positives, the best rows of other labels that are clearly worse.

Scores come from tables instead of products. Eight components of an anchor have
256 subset sums. The candidates' components are integers, cut into planes of
one bit; eight bits of a plane make a byte, which picks the sum of the anchor's
components where the bits are set. Added up over the bytes of a plane, and each
plane shifted to its place, this is the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keysync.llm.store import each_meeting, stored
from keysync.llm.vectors import matrix, usable_vectors

#: Rows in a shard, anchors whose tables are held at once, and anchors that ask a shard in one task.
SHARD, TABLES, TOGETHER = 8_192, 512, 65_536

_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sums of every subset of each eight components: (groups of eight, 256 subsets, anchors)."""
    count, size = anchors.shape
    groups = -(-size // 8)
    padded = np.zeros((count, groups * 8), dtype=np.int64)
    padded[:, :size] = anchors
    parts = padded.reshape(count, groups, 8).transpose(1, 2, 0)
    sums = np.zeros((groups, 256, count), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit : bit + 1]
    return sums


def bit_planes(points: np.ndarray) -> np.ndarray:
    """Integers as planes of bits, the sign's first: (planes, rows, groups of eight components) bytes."""
    most = int(max(points.max(initial=0), -(points.min(initial=0) + 1)))
    places = range(most.bit_length(), -1, -1)
    return np.stack([np.packbits((points >> place & 1).astype(np.uint8), axis=1, bitorder="little") for place in places])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate."""
    total = np.zeros((planes.shape[1], sums.shape[2]), dtype=np.int64)
    for number, plane in enumerate(planes):
        total <<= 1
        for group, table in enumerate(sums):
            part = table[plane[:, group]]
            # The sign's plane counts negative.
            total = total + part if number else total - part
    return total.T


class Rows:
    """A shard's rows by vec_id, ready to be scored."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("vec_id")
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.planes = bit_planes(matrix(rows.column("point")))

    def ranked(self, anchors: pa.RecordBatch, alike: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Rows of the anchor's label, or of all others, best first: (anchors, scores, ids). What doesn't count comes last."""
        points, ids, labels = matrix(anchors.column("point")), anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        for low in range(0, len(points), TABLES):
            own = slice(low, low + TABLES)
            found = scores(self.planes, subset_sums(points[own]))
            counts = (labels[own, None] == self.labels) == alike
            if alike:
                counts &= ids[own, None] != self.ids
            found[~counts] = _NONE
            # Sorted from the end, equal scores keep the order of their ids.
            order = found.shape[1] - 1 - np.argsort(found[:, ::-1], axis=1, kind="stable")[:, ::-1]
            yield own, np.take_along_axis(found, order, axis=1), self.ids[order]


def _positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors in each_meeting(batches, Rows):
            for own, score, ids in rows.ranked(anchors, alike=True):
                anchor, at = np.nonzero(score[:, :k] != _NONE)
                yield pa.RecordBatch.from_arrays(
                    [anchors.column("vec_id").to_numpy()[own][anchor], ids[anchor, at], score[anchor, at]],
                    ["anchor_id", "positive_id", "positive_score"],
                )

    return run


def _negatives(k: int, least: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors in each_meeting(batches, Rows):
            name, lists = anchors.column("vec_id").to_numpy(), anchors.column("positives")
            for own, score, ids in rows.ranked(anchors, alike=False):
                part = lists.slice(own.start, len(score))
                owner = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                place, positive_id, positive = (column.to_numpy() for column in part.flatten().flatten())
                # 100 * score lies between least and most times the positive's: rounded inwards, as scores are whole.
                low, high = -(-least * positive // 100), most * positive // 100
                at = (score[owner] > high[:, None]).sum(axis=1)[:, None] + np.arange(k)
                inside = at < score.shape[1]
                at = np.minimum(at, score.shape[1] - 1)
                found = score[owner[:, None], at]
                of, turn = np.nonzero(inside & (found != _NONE) & (found >= low[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [
                        name[own][owner[of]], place[of], positive_id[of],
                        ids[owner[of], at[of, turn]], positive[of], found[of, turn],
                    ],
                    ["anchor_id", "positive_rank", "positive_id", "negative_id", "positive_score", "negative_score"],
                )

    return run


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and its best rows of the same label, the best rows of other labels within a range of scores.

    vectors: vec_id, embedding and label. Components count as floor(scale * x),
    and a row's score is its inner product with the anchor, exact below 2^63;
    ties go to the smaller vec_id. An anchor's positives are the `positives`
    best other rows of its label. A negative scores from `least` to `most`
    percent of the positive. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score and positive_rank; a positive
    without such rows is left out.

    Rows without a label or that can't be compared (see `usable_vectors`) take
    no part; a repeated row counts once. Different rows with one vec_id are
    separate candidates, and as anchors are ranked together.
    """
    rows = stored(
        usable_vectors(vectors.where("label is not null"), "label").select(
            "vec_id",
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("point"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        )
    )
    count, asking = rows.count(), rows.where("asks").count()
    shards, turns = -(-count // SHARD) or 1, -(-asking // TOGETHER) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    own = rows.select("*", every(turns).alias("turn")).select(
        (F.pmod(F.xxhash64("vec_id", "point"), F.lit(shards)) * turns + F.col("turn")).alias("shard"),
        F.lit(0).alias("asking"), "vec_id", "label", "point",
    )

    def met(anchors: DataFrame) -> DataFrame:
        """Every anchor with every shard."""
        asks = anchors.select("*", every(shards).alias("part")).select(
            (F.col("part") * turns + F.pmod(F.hash("vec_id"), F.lit(turns))).alias("shard"), F.lit(1).alias("asking"), *anchors.columns
        )
        both = own.unionByName(asks, allowMissingColumns=True)
        # The number of tasks is given, since a few MB of vectors can mean minutes of work.
        return both.repartition(min(shards * turns, 20_000), "shard").sortWithinPartitions("shard", "asking")

    anchors = rows.where("asks").select("vec_id", "label", "point")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (
        met(anchors)
        .mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    )
    found = "anchor_id long, positive_rank int, positive_id long, negative_id long, positive_score long, negative_score long"
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        met(stored(anchors.join(near, "vec_id")))
        .mapInArrow(_negatives(negatives, least, most), found)
        .withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank")
    )
