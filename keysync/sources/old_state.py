"""The comparison state that the older sync script kept: one JSON file, by entity and key.

    {"CL": {"ab": {"description_sql": "...", "description_api": "...", "last_comparison": "2026-06-05 02:30:00",
                   "fields": {"uom": {"sql": "M", "api": "M", "status": "congruenza"}}}}}

Where it has no entries, an object is written as an empty list.

The file is one JSON object, but with a line for each value, and no line break
stands inside a text. So it is read as lines, in blocks side by side: brackets
are counted in each block, their sums tell how deep a block begins, and then
every block gives the entries that it holds whole. What is left of the blocks,
an entry cut in two here and there and the names of the entities, is a small
file of the same form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keysync.session import work_dir
from keysync.sources.snapshot import FIELD_RESULTS, fresh_folder

#: How the file marks a field that is equal on both sides; any other status means that it differs.
EQUAL = "congruenza"

# Parts that can be an object or an empty list are read as text first.
_ENTRY = "struct<description_sql string, description_api string, fields string, last_comparison string>"
_FIELDS = "map<string, struct<sql string, api string, status string>>"


#: A text with its quotes, or a bracket.
_TOKEN = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[][{}]', re.DOTALL)

#: Where a block of lines lies: its file, the part of it that one task reads, and its number there.
_PLACE = ["file", "start", "n"]
_BLOCK = "file string, start long, n long, text string, deeper long, opened map<int, long>"
_CUT = "file string, start long, n long, entity long, name string, key string, entry string, rest string"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines joined to blocks, with how much deeper each ends than it begins, and how many brackets open at each depth from its begin."""
    n = 0
    for batch in batches:
        places = list(zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()))
        lines, low = batch.column("value").to_pylist(), 0
        while low < len(lines):
            high = next((i for i in range(low, len(lines)) if places[i] != places[low]), len(lines))
            text, depth, opened = "\n".join(lines[low:high]), 0, Counter()
            for token in _TOKEN.findall(text):
                if token in "{[":
                    opened[depth] += 1
                    depth += 1
                elif token in "}]":
                    depth -= 1
            row = [*places[low], n, text, depth, list(opened.items())]
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.map_(pa.int32(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], _names(_BLOCK))
            n, low = n + 1, high


def _names(schema: str) -> list[str]:
    return re.findall(r"(\w+) (?:string|long|map)", schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries that lie whole in a block, the names of entities that begin in it, and the rest of its text.

    Keys and names keep their quotes. An entity goes by its number in the file.
    """
    for batch in batches:
        for block in range(len(batch)):
            file, start, n, text, depth, entity = (batch.column(c)[block].as_py() for c in (*_PLACE, "text", "depth", "entity"))
            rows, rest, done, word, begin = [], [], 0, None, None
            for token in _TOKEN.finditer(text):
                first = text[token.start()]
                if first == '"':
                    if depth <= 2:
                        word = token
                elif first in "{[":
                    if depth == 1:
                        entity += 1
                        rows.append((entity, word and word[0], None, None, None))
                        word = None
                    elif depth == 2:
                        begin = token.start()
                    depth += 1
                else:
                    depth -= 1
                    if depth == 2:
                        if word:
                            rows.append((entity, None, word[0], text[begin : token.end()], None))
                            rest.append(text[done : word.start()])
                            done = token.end()
                        word = None
            rows.append((None, None, None, None, "".join([*rest, text[done:]])))
            columns = [pa.array([v] * len(rows), t) for v, t in ((file, pa.string()), (start, pa.int64()), (n, pa.int64()))]
            types = [pa.int64(), *[pa.string()] * 4]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], _names(_CUT))


def _text(quoted: str) -> Column:
    return F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>")[0]


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """entity, key and the text of each entry."""
    folder = fresh_folder(work_dir(spark), "old-state-read")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    # Stored, so that the lines are dealt to blocks only once. A reader holds a row group in memory, so each has one block.
    found = spark.read.text(path).select("value", *place).mapInArrow(_blocks, _BLOCK)
    found.write.option("parquet.block.row.count.limit", 1).parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row of numbers for thousands of lines.
    before = Window.orderBy(*_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select(*_PLACE, "opened", F.coalesce(F.sum("deeper").over(before), F.lit(0)).alias("depth"))
    # Entities open at depth 1.
    own = F.coalesce(F.try_element_at("opened", (1 - F.col("depth")).cast("int")), F.lit(0))
    places = places.select(*_PLACE, "depth", F.coalesce(F.sum(own).over(before), F.lit(0)).alias("entity"))
    cut = blocks.select(*_PLACE, "text").join(F.broadcast(places), _PLACE).mapInArrow(_cut, _CUT)
    rest = F.array_sort(F.collect_list(F.struct(*_PLACE, "rest")))
    left = cut.where("rest is not null").agg(F.array_join(F.transform(rest, lambda r: r["rest"]), "\n").alias("text"))
    first = {"file": F.lit(""), "start": F.lit(0).cast("long"), "n": F.lit(0).cast("long")}
    none = {"depth": F.lit(0).cast("long"), "entity": F.lit(0).cast("long")}
    left.withColumns(first | none).mapInArrow(_cut, _CUT).where("rest is null").write.parquet(f"{folder}/left")
    left = spark.read.schema(_CUT).parquet(f"{folder}/left")
    names = left.where("name is not null").select("entity", _text("name").alias("name"))
    entries = cut.where("key is not null").unionByName(left.where("key is not null"))
    return entries.join(F.broadcast(names), "entity").select(names["name"].alias("entity"), _text("key").alias("key"), "entry")


def read_old_state(spark: SparkSession, path: str) -> DataFrame:
    """The file's entries as state rows: entity, key, both descriptions, fields in order of their names, compared_at.

    path: the file, or a folder with its pieces in order of their names, cut at line breaks. Keys stay the text that
    they are. Fields are NULL where a description is, as in state saved here.
    """
    rows = _entries(spark, path).select("entity", "key", F.from_json("entry", _ENTRY).alias("e"))
    named = F.array_sort(F.map_entries(F.from_json("e.fields", _FIELDS)))
    fields = F.transform(
        F.coalesce(named, F.array()),
        lambda f: F.struct(
            f["key"].alias("field"), f["value"]["sql"].alias("left"), f["value"]["api"].alias("right"),
            F.coalesce(f["value"]["status"] == EQUAL, F.lit(False)).alias("equal"),
        ),
    )
    both = F.col("e.description_sql").isNotNull() & F.col("e.description_api").isNotNull()
    return rows.select(
        "entity",
        "key",
        F.col("e.description_sql").alias("description_left"),
        F.col("e.description_api").alias("description_right"),
        F.when(both, fields.cast(FIELD_RESULTS)).alias("fields"),
        F.col("e.last_comparison").cast("timestamp_ntz").alias("compared_at"),
    )
