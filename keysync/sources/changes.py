"""Versions of a keyed table, stored as what each changes about the one before.

The first version is stored whole, as a base. Of every later one only the keys
that it adds, changes or removes are stored; reading puts them over the base.
Since they are few, the base is read where it lies and isn't shuffled. From
time to time the changes are merged into a new base. A version counts once it
is listed, which happens last; folders that aren't listed are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.sources.storage import exists

LOG_SCHEMA = "version long, base boolean, folder string"


class ChangeLog:
    """Versions of one table under `path`.

    on: the key columns, never NULL, one row per key in a version. schema: all
    columns. aside: columns that alone don't make a row changed; an unchanged
    key keeps their older values. apart: a column whose values a base keeps in
    folders of their own, so that few of them can be read alone. merge_after:
    change sets after which a new version is merged into a new base.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, on: Sequence[str],
        aside: Sequence[str] = (), apart: Sequence[str] = (), merge_after: int = 16,
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.on, self.aside, self.apart, self.merge_after = list(on), list(aside), list(apart), merge_after
        self.values = [f.name for f in schema.fields if f.name not in on]

    def log(self) -> list[tuple[int, bool, str]]:
        """What is stored, by version: (version, whether it is whole, folder). A merged version is listed twice."""
        if not exists(self.spark, f"{self.path}/log"):
            return []
        return sorted(tuple(r) for r in self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect())

    def versions(self) -> list[int]:
        return sorted({version for version, _, _ in self.log()})

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the newest by default; none if there is no such version."""
        log = self.log()
        version = max((v for v, _, _ in log), default=None) if version is None else version
        bases = [(v, folder) for v, whole, folder in log if whole and v <= (version or 0)]
        if version not in {v for v, _, _ in log} or not bases:
            return self.spark.createDataFrame([], self.schema)
        start, folder = bases[-1]
        base = self.spark.read.schema(self.schema).parquet(folder).select(*self.schema.names)
        later = [(v, folder) for v, whole, folder in log if not whole and start < v <= version]
        if not later:
            return base
        sets = [self._change_set(folder).withColumn("_version", F.lit(v)) for v, folder in later]
        row = F.struct("_gone", *self.values)
        last = reduce(DataFrame.unionByName, sets).groupBy(*self.on).agg(F.max_by(row, "_version").alias("_row"))
        now = last.where("not _row._gone").select(*self.on, *(F.col(f"_row.{c}").alias(c) for c in self.values))
        return base.join(last.select(*self.on), self.on, "left_anti").select(*self.schema.names).unionByName(now)

    def save(self, rows: DataFrame, version: int) -> int:
        """Store a version with a number above all others; returns how many keys it changes."""
        log = self.log()
        if log and version <= log[-1][0]:
            raise FileExistsError(f"version {version} comes after {log[-1][0]} in the log")
        rows = rows.select(*self.schema.names)
        if not log:
            return self.add(rows, version)
        changed_by = [c for c in self.values if c not in self.aside]
        old = self.read().select(*self.on, F.struct(*changed_by).alias("_old"))
        new = rows.select(*self.on, F.struct(*self.values).alias("_new"), F.struct(*changed_by).alias("_now"))
        changes = new.join(old, self.on, "full").where(~F.col("_now").eqNullSafe(F.col("_old")))
        return self._put(changes.select(*self.on, F.col("_new").isNull().alias("_gone"), *(F.col(f"_new.{c}").alias(c) for c in self.values)), version)

    def add(self, rows: DataFrame, version: int) -> int:
        """Store a version, numbered above all others, that has these rows instead of those with the same keys, and all other rows of the one before."""
        log = self.log()
        if log and version <= log[-1][0]:
            raise FileExistsError(f"version {version} comes after {log[-1][0]} in the log")
        rows = rows.select(*self.schema.names)
        if log:
            return self._put(rows.withColumn("_gone", F.lit(False)), version)
        folder = self._folder(version)
        rows.write.partitionBy(*self.apart).parquet(folder)
        self._list(version, True, folder)
        return self.spark.read.schema(self.schema).parquet(folder).count()

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/{version}-{uuid.uuid4().hex}"

    def _put(self, changes: DataFrame, version: int) -> int:
        """Store a change set as the next version; returns its number of keys."""
        folder = self._folder(version)
        changes.write.parquet(folder)
        self._list(version, False, folder)
        if sum(not whole for _, whole, _ in self.log()) % self.merge_after == 0:
            self.merge()
        return self._change_set(folder).count()

    def merge(self) -> None:
        """Store the newest version whole, as the base of what follows. Nothing stored before is touched."""
        log = self.log()
        if log and not any(whole for v, whole, _ in log if v == log[-1][0]):
            folder = self._folder(log[-1][0])
            self.read().write.partitionBy(*self.apart).parquet(folder)
            self._list(log[-1][0], True, folder)

    def _change_set(self, folder: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_gone", T.BooleanType())])).parquet(folder)

    def _list(self, version: int, base: bool, folder: str) -> None:
        row = self.spark.createDataFrame([(version, base, folder)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
