"""Landing API records as a typed table, with a quarantine for unreadable pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keysync.sources.pages import page_records, rejected_pages


def land_records(pages: DataFrame, entities: Sequence[str], schema: T.StructType, folder: str) -> DataFrame:
    """Write the records of usable pages to `<folder>/records` (partitioned by entity)
    and positions without a good fetch to `<folder>/rejects`; return the landed records.

    Both outputs are pure functions of the pages, so landing the same pages
    again writes the same rows.
    """
    spark = pages.sparkSession
    recs = None
    for entity in entities:
        part = page_records(pages, entity, schema)
        recs = part if recs is None else recs.unionByName(part)
    rejected_pages(pages, entities).write.parquet(f"{folder}/rejects")
    recs.write.partitionBy("entity").parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")
