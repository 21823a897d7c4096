"""Reading an entity's left rows straight from its database with Spark's JDBC reader.

The entity's query runs as a subquery, split into parallel range reads on a
numeric column (or into explicit predicates for text keys), so no single
connection reads the whole table. The result has the same columns as the
Parquet copies the jobs read, so any job can take it through
`Catalog.replaced(name, df)`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of `query`, read in parallel.

    With `partition_column` (and its `lower`/`upper` bounds) the read is split
    into `partitions` ranges; with `predicates` (for text keys, e.g. one per
    leading character) each predicate is one partition; with neither it is
    one read.
    """
    table = f"({query}) AS entity_rows"
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def prefix_predicates(column: str, prefixes: Sequence[str]) -> list[str]:
    """One predicate per leading character of a text key, plus one for everything else.

    Together they cover every row exactly once (NULL keys fall in the last one).
    """
    quoted = [p.replace("'", "''") for p in prefixes]
    parts = [f"{column} LIKE '{p}%'" for p in quoted]
    others = " AND ".join(f"{column} NOT LIKE '{p}%'" for p in quoted)
    parts.append(f"({column} IS NULL OR ({others}))" if others else f"{column} IS NULL OR 1 = 1")
    return parts
