"""Shaping a side before comparison: projection, scoping, mapping, de-duplication, enrichment.

De-duplication and top-1 selections are written as grouped `max` over a
struct whose leading fields are the ordering columns. Unlike a window
partitioned by key, a grouped aggregate combines rows map-side before the
shuffle, so a key holding a third of all rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.functions import normalize_key


def project_entity(df: DataFrame, columns: Mapping[str, Column | str], constants: Mapping[str, str] | None = None) -> DataFrame:
    """Rename native columns to the shared shape and add constant columns (entity, site, ...).

    `constants` come first, then `columns` in order; values are not changed.
    """
    out = [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    out += [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return df.select(*out)


def filter_scope(
    df: DataFrame,
    column: str,
    include: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    """Carve an entity out of a shared table. Exact comparison; a NULL value passes neither form."""
    c = F.col(column)
    if include is not None:
        df = df.filter(c.isin(*list(include)))
    if exclude is not None:
        df = df.filter(~c.isin(*list(exclude)) & c.isNotNull())
    return df


def map_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Copy native columns to shared field names where the native column exists.

    The native columns stay. A NULL native value leaves an existing shared
    value alone (or gives NULL when the shared column is new).
    """
    present = set(df.columns)
    updates = {}
    for shared, native in mapping.items():
        if native not in present:
            continue
        updates[shared] = F.coalesce(F.col(native), F.col(shared)) if shared in present else F.col(native)
    return df.withColumns(updates) if updates else df


def last_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the one with the greatest `order` values.

    Remaining columns break ties, so the choice is deterministic. NULL ranks
    below every value. `count_as` adds the number of input rows of the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    aggs = [F.max(packed).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    best = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_row").getField(c).alias(c) for c in df.columns if c not in keys]]
    if count_as:
        cols.append(count_as)
    return best.select(*cols)


def keyed(df: DataFrame, code: str = "code") -> DataFrame:
    """Add the match key of `code`."""
    return df.withColumn("key", normalize_key(F.col(code)))


def union_seed_rows(seed: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct union of literal rows and a table projection, by column name."""
    return seed.unionByName(rows).distinct()


def hot_keys(facts: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Key values holding at least `min_share` of the rows of `facts`.

    Counts combine map-side, and at most 1 / min_share values can reach the
    share, so the list brought to the Spark driver is bounded whatever the data.
    """
    total = facts.select(F.count(F.lit(1))).scalar()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = int(1 / min_share) + 1
    return [r[key] for r in counts.filter(F.col("_n") >= total * min_share).limit(limit).collect()]


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str,
    hot: list,
    salts: int = 16,
) -> DataFrame:
    """Equi-join `facts` to `dim` with the hot key values split over `salts` tasks.

    Fact rows of a hot value get a salt from a hash of their content; the
    dimension rows of hot values are repeated once per salt (only those rows,
    so the dimension grows by at most len(hot) x salts rows). Rows without a
    key match nothing, and are spread by their salt too. Other values keep
    salt 0. The result equals the plain join.
    """
    is_hot = F.col(fact_key).isNull() | F.coalesce(F.col(fact_key).isin(*hot), F.lit(True))
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*facts.columns), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    dim_hot = F.coalesce(F.col(dim_key).isin(*hot), F.lit(False))
    salted_dim = dim.withColumn(
        "_dsalt", F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_dsalt"])
    return salted_facts.join(salted_dim, cond, how).drop("_salt", "_dsalt")


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    broadcast_rows: int | None = None,
    limit: int = 500_000,
    salt_hot: bool = True,
) -> DataFrame:
    """Join facts to a dimension that is unique on its key: `facts[fact_key] == dim[dim_key]`.

    The dimension is broadcast only when `broadcast_rows`, its measured row
    count (callers count a pruned projection), is within `limit`. Otherwise the
    join shuffles, and fact key values holding an outsized share of rows are
    salted over several tasks (see `salted_join`), so a hot key never lands
    whole in one task even without adaptive execution.
    """
    if broadcast_rows is not None and broadcast_rows <= limit:
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)
    hot = hot_keys(facts.select(fact_key), fact_key) if salt_hot else []
    return salted_join(facts, dim, fact_key, dim_key, how, hot)
