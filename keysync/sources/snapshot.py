"""Comparison state saved by earlier runs, and a versioned store for new runs.

State rows hold what a run saw for each (entity, key): both raw descriptions
and the folded field values. A run's rows count as history only once the
run is recorded as committed, so rows of an interrupted run are never read
as history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.sources.changes import ChangeLog
from keysync.sources.storage import exists

FIELD_RESULT = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("left", T.StringType()),
        T.StructField("right", T.StringType()),
        T.StructField("equal", T.BooleanType()),
    ]
)
FIELD_RESULTS = T.ArrayType(FIELD_RESULT)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("description_left", T.StringType()),
        T.StructField("description_right", T.StringType()),
        T.StructField("fields", FIELD_RESULTS),
        T.StructField("compared_at", T.TimestampNTZType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLE_SCHEMA = "run_id long, name string, path string"

COMMITTED = "committed"
FAILED = "failed"


def newest_committed_run(runs: DataFrame) -> int | None:
    """run_id of the newest committed run, or None. The run table is tiny metadata;
    reading one number to the Spark driver lets the state scan prune by run_id."""
    row = runs.filter(F.col("status") == COMMITTED).agg(F.max("run_id").alias("r")).first()
    return None if row is None else row["r"]


def state_of_run(state: DataFrame, run_id: int | None, entities: list[str] | None = None) -> DataFrame:
    """Rows of one run, one per (entity, key): the latest compared_at, then the largest state_id."""
    rows = state.filter(F.lit(False)) if run_id is None else state.filter(F.col("run_id") == F.lit(run_id))
    if entities is not None:
        rows = rows.filter(F.col("entity").isin(*entities))
    order = ["compared_at"] + (["state_id"] if "state_id" in state.columns else [])
    rest = [c for c in rows.columns if c not in order and c not in ("entity", "key")]
    best = rows.groupBy("entity", "key").agg(
        F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    )
    out = best.select("entity", "key", "_row.*")
    return out.select(*[c for c in state.columns if c in out.columns])


def previous_state(
    state: DataFrame, runs: DataFrame, entities: list[str] | None = None
) -> DataFrame:
    """History for this run: the newest committed run's rows, one per (entity, key).

    Empty, with the same columns, when no run was ever committed.
    """
    return state_of_run(state, newest_committed_run(runs), entities)


class StateStore:
    """Versioned state under one folder: `runs/` (one row per run), `state/`
    (each run's rows, stored as what they change about the run before) and
    `tables/` (where a run wrote its versions of the ERP tables and the ledger).

    A run writes its rows first and is marked committed only after that write
    succeeded; readers take the newest committed run, so a failed or
    half-written run never becomes history. Versions are never overwritten or
    removed. A key that a run finds as before keeps the `compared_at` of the
    run that saw it first like that.
    """

    def __init__(self, spark: SparkSession, path: str, merge_after: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        columns = T.StructType([f for f in STATE_SCHEMA.fields if f.name != "run_id"])
        self.saved = ChangeLog(
            spark, self.state_path, columns, ["entity", "key"], aside=["compared_at"], apart=["entity"], merge_after=merge_after
        )

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    @property
    def state_path(self) -> str:
        return f"{self.path}/state"

    def runs(self) -> DataFrame:
        if not exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)

    def version(self, run_id: int | None) -> DataFrame:
        """The whole state as a run left it; without a run, no rows."""
        rows = self.saved.read(-1 if run_id is None else run_id)
        return rows.select(F.lit(run_id).cast("long").alias("run_id"), "*")

    def previous(self, entities: list[str] | None = None) -> DataFrame:
        """What the newest committed run left, one row per (entity, key)."""
        rows = self.version(newest_committed_run(self.runs()))
        return rows if entities is None else rows.filter(F.col("entity").isin(*entities))

    def tables(self) -> dict[str, str]:
        """The folder of the newest committed version of each table that runs wrote."""
        path = f"{self.path}/tables"
        if not exists(self.spark, path):
            return {}
        versions = self.spark.read.schema(TABLE_SCHEMA).parquet(path)
        committed = self.runs().filter(F.col("status") == COMMITTED).select("run_id")
        newest = versions.join(committed, "run_id", "left_semi").groupBy("name").agg(F.max_by("path", "run_id").alias("path"))
        return {r["name"]: r["path"] for r in newest.collect()}

    def next_run_id(self, seed_runs: DataFrame | None = None) -> int:
        """A run id above all recorded ones that no interrupted commit has used."""
        ids = [self.runs()]
        if seed_runs is not None:
            ids.append(seed_runs.select(*[F.col(c).cast(RUN_SCHEMA[c].dataType) for c in RUN_SCHEMA.names]))
        union = ids[0]
        for extra in ids[1:]:
            union = union.unionByName(extra)
        row = union.agg(F.max("run_id").alias("r")).first()
        run_id = 1 if row["r"] is None else int(row["r"]) + 1
        return max(run_id, *(saved + 1 for saved in self.saved.versions()), 0)

    def _record_run(self, run_id: int, started: dt.datetime, mode: str, status: str) -> None:
        finished = dt.datetime.now() if status == COMMITTED else None
        row = self.spark.createDataFrame([(run_id, started, finished, mode, status)], RUN_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.runs_path)

    def commit(self, rows: DataFrame, run_id: int, mode: str = "live", tables: dict[str, str] | None = None) -> DataFrame:
        """Store `rows` (state columns without run_id, one row per entity and key) as version `run_id`, then mark it committed.

        tables: the folder of each table version that the run wrote.
        Returns the committed version as read back from storage.
        """
        started = dt.datetime.now()
        self.saved.save(rows, run_id)
        if tables:
            versions = [(run_id, name, path) for name, path in tables.items()]
            self.spark.createDataFrame(versions, TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/tables")
        self._record_run(run_id, started, mode, COMMITTED)
        return self.version(run_id)

    def record_failure(self, run_id: int, mode: str = "live") -> None:
        self._record_run(run_id, dt.datetime.now(), mode, FAILED)


def fresh_folder(base: str, label: str) -> str:
    """A new, unique folder name under `base` for one run's outputs."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
