"""Landed pages of a paged JSON API, turned into usable records.

A landing table holds one row per fetch: `entity`, `skip` (record offset of
the page), `fetch_id` (rises with time), `http_status`, `fetched_at` and the
raw reply `body`. A position (entity, skip) may be fetched several times; a
fetch is *good* when its status is 200 and its body is a JSON array. For each
position the newest good fetch is used, and its records get
`ordinal = skip + position in the array`, the order in which they were read.

Bodies are parsed only on the chosen fetches. The validity test
(`json_array_length`) walks the text without building rows, and the choice
of fetch is an aggregate over page metadata, so page bodies are not shuffled
to choose them; they move only when a small landing table must be spread
over more cores for parsing (see `spread`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SIZE = 1000


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Record shapes of the API's collections. Every value is read as text, numbers
# included, so that a number and its text compare alike.
LOOKUP_RECORD = _strings("tblcode", "siteid", "code", "description", "attrc01", "attrc02", "dropped", "parentcode")
MATERIAL_RECORD = _strings(
    "siteid", "defid", "objtype", "code", "description", "description2", "code2", "uom", "category",
    "brand", "purchaseuom", "family", "season", "prstatus", "supplier", "model_code", "ext_id", "dropped",
)
MODEL_RECORD = _strings(
    "siteid", "defid", "objtype", "code", "code2", "description", "uom", "category", "subcategory",
    "brand", "family", "season", "prstatus", "ext_id", "dropped",
)
SUPPLIER_RECORD = _strings("siteid", "defid", "objtype", "code", "description", "dropped")

ASSET_RECORDS = {"MAT": MATERIAL_RECORD, "MOD": MODEL_RECORD, "SUP": SUPPLIER_RECORD}


def record_schema(entity: str) -> T.StructType:
    """Declared record schema of an entity's collection; code lists share one shape."""
    return ASSET_RECORDS.get(entity, LOOKUP_RECORD)


def array_length(pages: DataFrame) -> Column:
    """Number of records of a fetch, NULL when the fetch is not good.

    A landing table written by the paged source stores this count as
    `records`, so the choice of fetch reads page metadata only; for other
    landing tables the body text is walked (`json_array_length`).
    """
    if "records" in pages.columns:
        return F.when(F.col("http_status") == 200, F.col("records"))
    return F.when(F.col("http_status") == 200, F.json_array_length(F.col("body")))


def counted(pages: DataFrame, path: str) -> DataFrame:
    """The fetches stored under `path` with their `records`, so that choosing among them, however often, walks no body again."""
    pages.withColumn("records", array_length(pages).cast("int")).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def _scoped(pages: DataFrame, entities: Iterable[str] | None) -> DataFrame:
    if entities is None:
        return pages
    return pages.filter(F.col("entity").isin(*list(entities)))


def fetch_log(pages: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """Page metadata with the record count of each good fetch; bodies are not carried.

    Columns: entity, skip, fetch_id, http_status, fetched_at, records (NULL when not good).
    """
    return _scoped(pages, entities).select(
        "entity", "skip", "fetch_id", "http_status", "fetched_at", array_length(pages).alias("records")
    )


def page_positions(pages: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """One row per landed position: the fetch a sync may use and whether it is usable.

    fetch_id is the newest good fetch, or the newest fetch when none is good;
    records is the chosen fetch's array length (NULL when unusable); fetches
    counts every stored fetch of the position.
    """
    log = fetch_log(pages, entities)
    good = F.when(F.col("records").isNotNull(), F.struct("fetch_id", "records", "fetched_at"))
    agg = log.groupBy("entity", "skip").agg(
        F.max(good).alias("good"),
        F.max("fetch_id").alias("newest_fetch"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return agg.select(
        "entity",
        "skip",
        F.coalesce(F.col("good.fetch_id"), F.col("newest_fetch")).alias("fetch_id"),
        F.col("good").isNotNull().alias("usable"),
        F.col("good.records").cast("int").alias("records"),
        F.col("good.fetched_at").alias("fetched_at"),
        "fetches",
    )


def rejected_pages(pages: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """Positions with no good fetch: (entity, skip, fetch_id of the newest attempt, fetches)."""
    return page_positions(pages, entities).filter(~F.col("usable")).select("entity", "skip", "fetch_id", "fetches")


def usable_pages(pages: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """The chosen fetch of every usable position, with its body.

    The chosen fetch ids are a small aggregate, one number per page of up to
    1,000 records. They are sent to where the bodies lie: adaptive execution
    learns their size only when it has shuffled the bodies, too.
    """
    scoped = _scoped(pages, entities)
    chosen = page_positions(pages, entities).filter(F.col("usable")).select("fetch_id")
    used = scoped.join(F.broadcast(chosen), "fetch_id", "left_semi").select("entity", "skip", "fetch_id", "fetched_at", "body")
    return spread(used, scoped)


def spread(used: DataFrame, scan: DataFrame) -> DataFrame:
    """Spread page rows over the cluster's cores when their scan yields fewer splits than cores.

    A landing table of a few large rows (pages of up to 1,000 records) can
    sit in one file split, which would leave JSON parsing to a single task.
    A large landing table has enough splits already and is not shuffled.
    """
    try:
        cores = used.sparkSession.sparkContext.defaultParallelism
        splits = scan.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own splits.
        return used
    if splits >= cores:
        return used
    return used.repartition(cores, "fetch_id")


def page_records(
    pages: DataFrame, entity: str | Sequence[str] | None, schema: T.StructType | None = None
) -> DataFrame:
    """Records of the usable pages of one entity (or of several sharing a record schema; None: of all,
    with a schema that they share), one row each, in read order.

    Columns: entity, skip, fetch_id, ordinal, then the fields of `schema`
    (the entity's declared record schema by default); missing fields are NULL.
    """
    entities = [entity] if isinstance(entity, str) else list(entity or [])
    schema = schema or record_schema(entities[0])
    exploded = usable_pages(pages, None if entity is None else entities).select(
        "entity",
        "skip",
        "fetch_id",
        F.posexplode(F.from_json(F.col("body"), T.ArrayType(schema))).alias("pos", "rec"),
    )
    return exploded.select(
        "entity",
        "skip",
        "fetch_id",
        (F.col("skip") + F.col("pos")).alias("ordinal"),
        *[F.col("rec").getField(f.name).alias(f.name) for f in schema.fields],
    )


def missing_positions(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Positions a restarted read still has to fetch.

    'failed': stored positions without a good fetch. 'missing': the position
    after a full page (exactly `page_size` records) that was never fetched;
    a collection whose size is a multiple of the page size ends with an
    empty page, so a full page always has a successor. attempts counts the
    stored fetches of the position.
    """
    positions = page_positions(pages)
    failed = positions.filter(~F.col("usable")).select(
        "entity", "skip", F.lit("failed").alias("reason"), F.col("fetches").alias("attempts")
    )
    landed = positions.select("entity", "skip")
    successors = positions.filter(F.col("records") == page_size).select(
        "entity", (F.col("skip") + F.lit(page_size)).alias("skip")
    )
    missing = successors.join(landed, ["entity", "skip"], "left_anti").select(
        "entity", "skip", F.lit("missing").alias("reason"), F.lit(0).cast("bigint").alias("attempts")
    )
    return failed.unionByName(missing)


def complete_collections(positions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Entities whose collection was read from its first page to its end.

    positions: entity, skip and records (NULL where no fetch was good). A
    collection is whole when every position up to the last has a good fetch
    and the last page is short. Keys missing from any other read may still
    exist, so nothing may be deleted because of them.
    """
    per_entity = positions.groupBy("entity").agg(
        F.count("records").alias("good"),
        F.max("skip").alias("last_skip"),
        F.max(F.struct("skip", "records")).alias("last"),
    )
    whole = (F.col("good") == F.col("last_skip") / page_size + 1) & (F.col("last.records") < page_size)
    return per_entity.filter(whole).select("entity")


def record_codes(pages: DataFrame, entities: Iterable[str] | None = None) -> DataFrame:
    """(entity, code) of every record of every usable page: one parse of the collections
    with a one-field schema, as a fresh read of what the API holds."""
    code_only = T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))
    recs = usable_pages(pages, entities).select("entity", F.explode(F.from_json("body", code_only)).alias("r"))
    return recs.select("entity", F.col("r.code").alias("code"))
