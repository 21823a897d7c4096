"""Following a paged API as a stream: one read after the other, each collection page by page.

An offset names the pages of every collection that a micro-batch asks for, so the
checkpoint says where to go on after a stop. Tasks ask for the pages, and note
how many records each had; from these notes the next offset follows. The first
pages of a collection are asked for together, then as many again as before,
until a page is short. Failed pages don't stop a collection unless a whole such
round fails.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.query import StreamingQuery

from keysync.sources.pages import PAGE_SIZE
from keysync.sources.paged import count_records, make_transport

#: Pages of a collection that are asked for first, and at most together; pages that one task asks for.
FIRST, MOST, OF_A_TASK = 8, 1024, 4

SCHEMA = "read_date date, entity string, skip long, http_status int, body string, records int"


class SavedReads:
    """An API whose replies are files in `<root>/read=<date>/entity=<entity>/skip=<skip>/`; all other requests fail."""

    def __init__(self, root: str):
        self.store, self.root = fs.FileSystem.from_uri(root)

    def reads(self) -> list[str]:
        """The dates of all reads that can be made by now."""
        names = [f.base_name for f in self.store.get_file_info(fs.FileSelector(self.root))]
        return sorted(n.removeprefix("read=") for n in names if n.startswith("read="))

    def get(self, read: str, entity: str, skip: int, limit: int) -> tuple[int, str | None]:
        folder = f"{self.root}/read={read}/entity={entity}/skip={skip}"
        for file in self.store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if not file.base_name.startswith((".", "_")):
                with self.store.open_input_stream(file.path) as reply:
                    return 200, reply.read().decode()
        return 500, None


class Pages(InputPartition):
    def __init__(self, read: str, entity: str, begin: int, end: int):
        self.read, self.entity, self.begin, self.end = read, entity, begin, end


class PageFollower(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.transport, self.root, self.notes = options["transport"], options["root"], options["notes"]
        self.entities = json.loads(options["entities"])
        self.limit = int(options.get("limit", str(PAGE_SIZE)))
        self.at: dict | None = None

    def initialOffset(self) -> dict:
        return {"read": "", "pages": {}}

    def latestOffset(self) -> dict:
        self.at = self._after(self.at or self.initialOffset())
        return self.at

    def _after(self, at: dict) -> dict:
        going = {}
        for entity, (begin, end) in at["pages"].items():
            counts = [n for part in self._parts(at["read"], entity, begin, end) for n in self._noted(part)]
            good = [n for n in counts if n is not None]
            if good and min(good) >= self.limit:
                going[entity] = [end, end + min(end // self.limit, MOST) * self.limit]
        if going:
            return {"read": at["read"], "pages": going}
        later = [read for read in make_transport(self.transport, self.root).reads() if read > at["read"]]
        return {"read": later[0], "pages": {e: [0, FIRST * self.limit] for e in self.entities}} if later else at

    def _parts(self, read: str, entity: str, begin: int, end: int) -> list[Pages]:
        step = OF_A_TASK * self.limit
        return [Pages(read, entity, low, min(low + step, end)) for low in range(begin, end, step)]

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        # After a restart, the last planned batch is asked for first: the stream goes on from there.
        self.at = self.at or end
        return [part for entity, pages in end["pages"].items() for part in self._parts(end["read"], entity, *pages)]

    def commit(self, end: dict) -> None:
        self.at = self.at or end

    def _note(self, part: Pages) -> tuple[fs.FileSystem, str, str]:
        store, root = fs.FileSystem.from_uri(self.notes)
        return store, f"{root}/{part.read}/{part.entity}", f"{part.begin}.json"

    def _noted(self, part: Pages) -> list[int | None]:
        store, folder, name = self._note(part)
        with store.open_input_stream(f"{folder}/{name}") as note:
            return json.loads(note.read())

    def read(self, partition: Pages) -> Iterator[tuple]:
        client, counts = make_transport(self.transport, self.root), []
        for skip in range(partition.begin, partition.end, self.limit):
            status, body = client.get(partition.read, partition.entity, skip, self.limit)
            counts.append(count_records(body) if status == 200 else None)
            yield dt.date.fromisoformat(partition.read), partition.entity, skip, status, body, counts[-1]
        store, folder, name = self._note(partition)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}") as note:
            note.write(json.dumps(counts).encode())


class FollowedApi(DataSource):
    """`spark.readStream.format("keysync-follow")`; see `follow`."""

    @classmethod
    def name(cls) -> str:
        return "keysync-follow"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> PageFollower:
        return PageFollower(self.options)


def follow(spark: SparkSession, transport: str, root: str, entities: list[str], folder: str) -> StreamingQuery:
    """Start landing every page of every read in `folder`, or go on where an earlier call with that folder stopped.

    transport: 'module:Class' of the API's client, built with `root`. Its `reads()` gives the dates of the reads
    that can be made by now, and `get(read, entity, skip, limit)` a status and a body.
    """
    spark.dataSource.register(FollowedApi)
    options = {"transport": transport, "root": root, "entities": json.dumps(sorted(entities)), "notes": f"{folder}/notes"}
    pages = spark.readStream.format("keysync-follow").options(**options).load()
    return pages.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint").start(f"{folder}/pages")


def followed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records landed so far: read_date, entity, skip, position, code, description."""
    pages = spark.read.schema(SCHEMA).parquet(f"{folder}/pages").where("records is not null")
    record = F.posexplode(F.from_json("body", "array<struct<code: string, description: string>>")).alias("position", "record")
    return pages.select("read_date", "entity", "skip", record).select("read_date", "entity", "skip", "position", "record.code", "record.description")


def failed_positions(spark: SparkSession, folder: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Pages that failed though their collection goes on to them: read_date, entity, skip.

    Without a good page nothing is known of a collection but that its first page failed.
    """
    pages = spark.read.schema(SCHEMA).parquet(f"{folder}/pages")
    last = pages.groupBy("read_date", "entity").agg(F.max(F.when(F.col("records").isNotNull(), F.struct("skip", "records"))).alias("last"))
    end = F.coalesce(F.col("last.skip") + F.when(F.col("last.records") >= limit, limit).otherwise(0), F.lit(0))
    return pages.where("records is null").join(last, ["read_date", "entity"]).where(F.col("skip") <= end).select("read_date", "entity", "skip")
