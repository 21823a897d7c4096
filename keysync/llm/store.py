"""Tables written once and read several times, and the links between their rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    What follows starts from the files: nothing before them runs again, also
    when an executor is lost.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes: (node, root) for every node but the roots themselves.

    links has two columns of one orderable type, in any order, repeats allowed;
    the root is the smallest node of a component. Each round points every node
    to its smallest known root, links that root with the node's other roots,
    and skips one step along the chain, so long chains halve. A round never
    has more rows than the one before.
    """
    a, b = (F.col(c) for c in links.columns)
    chains = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    while True:
        lowest = chains.groupBy("node").agg(F.min("root").alias("lowest"))
        above = lowest.select(F.col("node").alias("lowest"), F.col("lowest").alias("next"))
        extra = F.col("root") != F.col("lowest")
        chains = stored(
            chains.join(lowest, "node")
            .join(above, "lowest", "left")
            .select(
                F.when(extra, F.col("root")).otherwise(F.col("node")).alias("node"),
                F.coalesce("next", "lowest").alias("root"),
                (extra | F.col("next").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        if chains.where("moved").isEmpty():
            return chains.select("node", "root")


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Collect a partition sorted by its first column, a long, into tables of whole groups.

    Yields (table, where each group begins, with the number of rows at the end)
    as soon as a table has at least `rows` rows, so small groups share a table
    and no group is cut.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = held[-1].column(0)[-1].as_py() if held else None
        cut = np.flatnonzero(np.concatenate([[last is not None and key[0] != last], key[1:] != key[:-1]]))
        if len(cut) and count + cut[-1] >= rows:
            yield _with_bounds([*held, batch.slice(0, cut[-1])])
            held, count = [], 0
            batch = batch.slice(cut[-1])
        held.append(batch)
        count += batch.num_rows
    if held:
        yield _with_bounds(held)


def _with_bounds(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    key = table.column(0).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])


def each_meeting(batches: Iterator[pa.RecordBatch], build: Callable[[pa.Table], Any]) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Read partitions sorted by `shard` and `asking`, where a shard's own rows (asking 0) come before those that ask it.

    Yields what `build` makes of a shard's own rows, with some rows of one value of `asking` at a time. Rows that ask a
    shard without rows of its own are passed over.
    """
    number, held, built = None, [], None
    for batch in batches:
        key = np.stack([batch.column("shard").to_numpy(), batch.column("asking").to_numpy()])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            if key[0, low] != number:
                number, held, built = key[0, low], [], None
            if not key[1, low]:
                held.append(part)
                continue
            if held:
                built, held = build(pa.Table.from_batches(held)), []
            if built is not None:
                yield built, part
