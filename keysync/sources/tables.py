"""Named Parquet tables in one folder, read lazily and reused within a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Catalog:
    """Reads `<base_dir>/<name>.parquet` once per name and hands out the same DataFrame.

    Handing out one DataFrame per table lets Spark reuse a scan or an exchange
    when a plan reads the same table along two branches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.base_dir}/{name}.parquet")
        return self._cache[name]

    def replaced(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog that reads `df` for `name` and shares every other table with this one."""
        other = Catalog(self.spark, self.base_dir)
        other._cache = {**self._cache, name: df}
        other._counts = {k: v for k, v in self._counts.items() if k != name}
        return other

    def row_count(self, name: str) -> int:
        """Row count of a table, measured once (Parquet answers it from file footers)."""
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
