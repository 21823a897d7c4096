"""Counting the tokens of documents in flat token files.

Such a file is nothing but token ids of fixed width; an end-of-document id
closes each document. Files are read in blocks, side by side. A block only
knows where documents end in it; a running maximum over the blocks before tells
where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keysync.llm.store import stored

#: Tokens read at once.
BLOCK_TOKENS = 1 << 22


def _scanner(separator: int, width: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, number in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    file.seek(number * block * width)
                    ids = np.frombuffer(file.read(min(block, tokens - number * block) * width), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator) + number * block
                if number * block + len(ids) == tokens and len(ids) and ids[-1] != separator:
                    # The file ends inside a document.
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, "block": number, "ends": ends.tolist()}],
                    schema=pa.schema([("path", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))]),
                )

    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """The length of every document in the flat token files of a folder.

    separator: the id that closes a document; width: bytes of an id, little-endian.
    Returns file (its name), document (its number in the file, from 0), start
    (its first token) and n_tokens (without the separator). A last document
    that nothing closes counts too; two separators in a row hold an empty one.
    An empty file has no documents. The tasks read the files with pyarrow, so
    the folder's address must be one that it knows too.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", F.floor(F.col("length") / width).alias("tokens"))
        .where("tokens > 0")
    )
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block))).alias("block"))
    found = stored(
        blocks.repartition("path", "block")
        .mapInArrow(_scanner(separator, width, block), "path string, block long, ends array<long>")
        .where(F.size("ends") > 0)
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
    )
    ends = F.col("ends")
    start = lambda k: F.when(k == 0, F.col("previous")).otherwise(F.get(ends, k - 1)) + 1
    return (
        found.join(carried, ["path", "block"])
        .select(
            F.element_at(F.split("path", "/"), -1).alias("file"),
            "documents",
            F.explode(F.transform(ends, lambda end, k: F.struct(k.alias("k"), start(k).alias("start"), end.alias("end")))).alias("d"),
        )
        .select(
            "file",
            (F.col("documents") + F.col("d.k")).alias("document"),
            "d.start",
            (F.col("d.end") - F.col("d.start")).alias("n_tokens"),
        )
    )
