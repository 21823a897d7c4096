"""Reading the pages of an API side by side without exceeding its request limit.

Time is cut into slots, as many a second as the API takes requests. The slots
are dealt to the tasks in turn, and a task sends one request in each of its own,
so all tasks together keep the limit without talking to each other. A task that
runs again goes on with the slots still to come.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import deque
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keysync.sources.paged import count_records

REQUEST_SCHEMA = (
    "entity string, skip long, defid string, fields string, attempt int, second long, "
    "fetch_id long, http_status int, fetched_at timestamp_ntz, body string, records int"
)


class SimulatedClock:
    """Stands in for the `time` module: waiting takes no time, but moves the clock on."""

    def __init__(self) -> None:
        self.now = 0.0

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


class Pace:
    """One task's share of the slots."""

    def __init__(self, task: int, tasks: int, per_second: int, start: float, clock: Any = time) -> None:
        self.task, self.tasks, self.per_second, self.start, self.clock = task, tasks, per_second, start, clock
        self.turn = -1

    def wait(self) -> int:
        """Wait for the task's next slot, and return its number, counted over all tasks."""
        begun = (self.clock.time() - self.start) * self.per_second
        self.turn = max(self.turn + 1, math.ceil((begun - self.task) / self.tasks))
        slot = self.turn * self.tasks + self.task
        self.clock.sleep(max(0.0, self.start + slot / self.per_second - self.clock.time()))
        return slot


def paced_read(positions: DataFrame, client: Any, per_second: int = 10, attempts: int = 5, clock: Any = time) -> DataFrame:
    """Ask an API for every position, again if an answer isn't good, with at most `per_second` requests a second.

    positions: entity, skip, and defid and fields, which the request names.
    client: its `get(request, attempt)` sends a request, a dict of all columns
    of a position, and returns (HTTP status, body), or None if it gives up on
    it. An answer is good if its status is 200 and its body a JSON array.
    Positions that fail are asked again, up to `attempts` times, after all others
    of their task. Returns a row per request; `second` counts from the start.
    `fetch_id` rises with time. A second evaluation sends all requests again, so write the result first.

    Give a limit somewhat below the API's own: a request can leave a little after its slot began.
    """
    tasks = max(1, positions.sparkSession.sparkContext.defaultParallelism)
    start = clock.time()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pace = Pace(TaskContext.get().partitionId(), tasks, per_second, start, clock)
        failed: deque[tuple[dict, int]] = deque()

        def ask(request: dict, attempt: int) -> Iterator[pa.RecordBatch]:
            slot = pace.wait()
            answer = client.get(request, attempt)
            if answer is None:
                return
            status, body = answer
            records = count_records(body) if status == 200 else None
            if records is None and attempt < attempts:
                failed.append((request, attempt + 1))
            row = {k: request[k] for k in ("entity", "skip", "defid", "fields")} | {
                "attempt": attempt, "second": slot // per_second, "fetch_id": slot, "http_status": status,
                "fetched_at": dt.datetime.now(), "body": body, "records": records,
            }
            # Each answer leaves at once, so a task never holds more than a page.
            yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for k in range(batch.num_rows):
                yield from ask(batch.slice(k, 1).to_pylist()[0], 1)
        while failed:
            yield from ask(*failed.popleft())

    schema = pa.schema(
        [
            ("entity", pa.string()), ("skip", pa.int64()), ("defid", pa.string()), ("fields", pa.string()), ("attempt", pa.int32()),
            ("second", pa.int64()), ("fetch_id", pa.int64()), ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us")),
            ("body", pa.string()), ("records", pa.int32()),
        ]
    )
    return positions.repartition(tasks, "entity", "skip").mapInArrow(run, REQUEST_SCHEMA)
