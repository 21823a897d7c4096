"""Vector columns as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """vec_id, embedding (doubles) and other columns of the rows that can be compared, each repeated row once.

    Rows without a vec_id or vector, and vectors with null or non-finite
    components, are left out; so are those whose length isn't the table's most
    common one (the smaller of two equally common).
    """
    own = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *others
    )
    whole = own.where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    sizes = whole.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("embedding") == (sizes["n"] if sizes else 0)).distinct()


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def meet_in_shards(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Bring the queries for each shard to its vectors: in each partition, a shard's vectors come before its queries.

    points: shard, vec_id, point; queries: those and `least`, which tells them apart and may not be null.
    """
    both = points.withColumn("least", F.lit(None).cast("double")).unionByName(queries.select("shard", "vec_id", "point", "least"))
    return both.repartition("shard").sortWithinPartitions("shard", F.col("least").isNotNull(), "vec_id")


def each_shard(
    batches: Iterator[pa.RecordBatch], build: Callable[[np.ndarray, np.ndarray], Any]
) -> Iterator[tuple[Any, np.ndarray, np.ndarray, np.ndarray]]:
    """Read what `meet_in_shards` brought together: (index of a shard, and the ids, points and `least` of some queries).

    build: makes the index from ids and points. Queries for a shard without vectors are passed over.
    """
    shard, held, index = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("shard").to_numpy() * 2 + batch.column("least").is_valid().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for low, high in zip(cuts, cuts[1:]):
            part, (number, asks) = batch.slice(low, high - low), divmod(int(key[low]), 2)
            ids, points = part.column("vec_id").to_numpy(), matrix(part.column("point"))
            if number != shard:
                shard, held, index = number, [], None
            if not asks:
                held.append((ids, points))
                continue
            if held:
                index, held = build(*map(np.concatenate, zip(*held))), []
            if index is not None:
                yield index, ids, points, part.column("least").to_numpy()
