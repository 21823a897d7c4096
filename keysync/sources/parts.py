"""A table whose rows are stored in parts by key, so that a new version rewrites only parts that hold changed keys.

A version names the folder of each of its parts, most of which are those of
the version before. It is listed last, in one file, so readers see all of it
or none. Versions and parts are never overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keysync.sources.storage import exists

VERSION_SCHEMA = "version long, part int, folder string"


class KeyedTable:
    """Versions of one table under `path`.

    key: gives a row's key, as text that is never NULL. parts: how many parts
    the keys are dealt to, fixed for the life of the table; a part should hold
    some tens of MB at most, so that a small change stays cheap.
    """

    def __init__(self, spark: SparkSession, path: str, schema, key: Callable[[], Column], parts: int = 64):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path.rstrip("/"), schema, key, parts

    def versions(self) -> DataFrame:
        """version, part and folder of every committed version."""
        if not exists(self.spark, f"{self.path}/versions"):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")

    def newest(self) -> int:
        """The number of the newest version; 0 if there is none."""
        return self.versions().agg(F.max("version")).first()[0] or 0

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part of a version, the newest by default; at most `parts` of them."""
        version = self.newest() if version is None else version
        return {r["part"]: r["folder"] for r in self.versions().where(F.col("version") == version).where("part >= 0").collect()}

    def read(self, version: int | None = None, of_parts: set[int] | None = None) -> DataFrame:
        """The rows of a version, the newest by default, or only those in some of its parts."""
        folders = [folder for part, folder in sorted(self.folders(version).items()) if of_parts is None or part in of_parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def part_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def replace(self, rows: DataFrame) -> int:
        """Write all rows as the next version; returns its number."""
        return self._commit(self._written(rows))

    def change(self, keys: DataFrame, rewrite: Callable[[DataFrame], DataFrame], in_place: bool = False) -> list[int]:
        """Write the next version from the newest one; returns the parts that were rewritten.

        keys: (key) of every row that is changed, added or removed. rewrite:
        gives the new rows of those parts from all rows that they hold; it may
        only touch rows of `keys`. in_place: it only drops rows and sets other
        columns than the key, so rows are written where they were read and
        aren't shuffled. Without keys there is no new version.
        """
        touched = {r["part"] for r in keys.select(self.part_of(F.col("key")).alias("part")).distinct().collect()}
        if touched:
            self.put(rewrite(self.read(of_parts=touched)), touched, in_place)
        return sorted(touched)

    def put(self, rows: DataFrame, parts: set[int], in_place: bool = False) -> int:
        """Write the next version from the newest one, with these rows in some parts; returns its number."""
        held, new = self.folders(), self._written(rows, in_place)
        if not set(new) <= parts:
            raise ValueError("the rows have other keys than those of the parts named")
        return self._commit({part: folder for part, folder in held.items() if part not in parts} | new)

    def _written(self, rows: DataFrame, in_place: bool = False) -> dict[int, str]:
        folder = f"{self.path}/parts/{uuid.uuid4().hex}"
        names = [f.name for f in self.schema.fields]
        parted = rows.select(*names, self.part_of(self.key()).alias("_part"))
        if not in_place:
            # Each part is written by one task, but for parts so large that adaptive execution splits them.
            parted = parted.hint("rebalance", "_part")
        parted.write.partitionBy("_part").parquet(folder)
        found = self.spark.read.schema("_part int").parquet(folder).distinct().collect()
        return {r["_part"]: f"{folder}/_part={r['_part']}" for r in found}

    def _commit(self, folders: dict[int, str]) -> int:
        version = self.newest() + 1
        # An empty version needs a row too.
        rows = [(version, part, folder) for part, folder in folders.items()] or [(version, -1, None)]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version
