"""Packing documents into training sequences of fixed length.

Documents are placed longest first, each into the sequence with the least room
that still holds it. A sequence remembers the sources and the groups of
duplicates in it as bits, and never takes a second document of either, so the
search goes on through sequences with more and more room until one fits.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import whole_groups

#: Documents packed together, about. More of them leave less room unused, and take longer each.
POOL = 8_000
#: Repeats of a row that are listed at once.
REPEATS = 4_096


def pack(length: np.ndarray, source: np.ndarray, group: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first: (sequence of each piece, where it begins there).

    source, group: small integers; two pieces of one sequence never share either,
    but for group 0, which conflicts with nothing.
    """
    sequence = np.zeros(len(length), dtype=np.int64)
    offset = np.zeros(len(length), dtype=np.int64)
    # Open sequences by the room they have: for each size, a list of sequence numbers.
    rooms: list[int] = []
    open_: dict[int, list[int]] = {}
    sources: list[int] = []
    groups: list[int] = []
    free: list[int] = []

    def put(number: int) -> None:
        room = free[number]
        if room:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append(number)

    for k, (size, own_source, own_group) in enumerate(
        zip(length.tolist(), [1 << s for s in source.tolist()], [1 << g if g else 0 for g in group.tolist()])
    ):
        best = -1
        for at in range(bisect_left(rooms, size), len(rooms)):
            here = open_[rooms[at]]
            best = next((n for n in here if not (sources[n] & own_source or groups[n] & own_group)), -1)
            if best >= 0:
                here.remove(best)
                if not here:
                    del open_[rooms.pop(at)]
                break
        if best < 0:
            best = len(free)
            free.append(capacity)
            sources.append(0)
            groups.append(0)
        sequence[k], offset[k] = best, capacity - free[best]
        free[best] -= size
        sources[best] |= own_source
        groups[best] |= own_group
        put(best)
    return sequence, offset


def _packer(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, pools in whole_groups(batches, 1):
            for low, high in zip(pools[:-1].tolist(), pools[1:].tolist()):
                own = table.slice(low, high - low).combine_chunks()
                length, source, group = (own.column(c).to_numpy() for c in ("length", "source", "group"))
                source = np.unique(source, return_inverse=True)[1]
                # Only groups with several pieces here can be in each other's way; bit 0 is for the rest, and never set.
                _, which, times = np.unique(group, return_inverse=True, return_counts=True)
                shared = np.where(times > 1, np.cumsum(times > 1), 0)[which]
                sequence, offset = pack(length, source, shared, capacity)
                pool = own.column("pool").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id").chunk(0),
                        own.column("piece").chunk(0),
                        pa.array((pool << 32) + sequence, mask=length == 0),
                        pa.array(offset, mask=length == 0),
                        own.column("length").chunk(0),
                    ],
                    ["doc_id", "piece", "sequence_id", "position", "length"],
                )

    return run


def pack_documents(docs: DataFrame, length: Column, capacity: int, source: Column, group: Column) -> DataFrame:
    """Pack documents into sequences of `capacity`, in whatever unit `length` counts.

    Two documents of one source, or of one group of duplicates, never share a
    sequence; a null source or group is one like any other. A document longer
    than a sequence is cut into pieces, all full but the last. Returns a row
    per piece: doc_id, piece (from 0), sequence_id, position (where it begins
    in the sequence) and length. A document without length has one piece, in
    no sequence. Repeated rows are packed as often as they occur, spread over
    all pools.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(length.cast("long"), F.lit(0)).alias("all"),
        F.xxhash64(source).alias("source"),
        F.xxhash64(group).alias("group"),
    )
    own = ["doc_id", "all", "source", "group"]
    pools = max(1, round(docs.count() / POOL))
    last = F.greatest(F.lit(0), F.ceil(F.col("all") / capacity) - 1)
    # Equal rows are counted and numbered, so that each can go to a pool of its own.
    block = F.sequence(F.lit(0).cast("long"), F.col("times") - 1, F.lit(REPEATS).cast("long"))
    repeat = F.sequence("block", F.least(F.col("times"), F.col("block") + REPEATS) - 1)
    return (
        rows.groupBy(*own)
        .agg(F.count("*").alias("times"))
        .select(*own, "times", F.explode(block).alias("block"))
        .select(*own, F.explode(repeat).alias("repeat"))
        .select(*own, "repeat", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("piece"))
        .select(
            F.pmod(F.xxhash64("doc_id", "piece", "group", "repeat"), F.lit(pools)).alias("pool"),
            "doc_id",
            "piece",
            F.least(F.lit(capacity), F.col("all") - F.col("piece").cast("long") * capacity).alias("length"),
            "source",
            "group",
        )
        .repartition("pool")
        .sortWithinPartitions("pool", F.desc("length"), "doc_id", "piece")
        .mapInArrow(_packer(capacity), "doc_id long, piece int, sequence_id long, position long, length long")
    )
