"""Tables kept in buckets by key, so that joins on the key read them where they lie.

A table that many plans are joined with, such as the saved state or the API's
records of the day, is shuffled once, when it is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keysync.sources.storage import make_folder


class BucketedTable:
    """A Parquet table under `path`, known to Spark's catalog as `name`.

    on: the columns that deal rows to buckets; few rows should share their
    values. buckets: their number, fixed for the life of the table. By default
    it is that of the session's shuffle partitions, so that the rows a plan
    joins with the table are dealt alike. A catalog that ends with its session
    learns of the table again when this is made anew with the same arguments.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: T.StructType, on: Sequence[str], buckets: int | None = None):
        self.spark, self.name, self.schema, self.on = spark, name, schema, list(on)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = ", ".join(f"`{c}`" for c in on)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        make_folder(spark, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )

    def add(self, rows: DataFrame) -> None:
        """Write rows to their buckets, one file each."""
        rows.select(*self.schema.names).repartition(self.buckets, *self.on).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
