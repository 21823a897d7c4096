"""Reading an API within its request limit."""

from __future__ import annotations

import json
from collections import Counter

from keysync.jobs.pages import read_at_pace
from keysync.sources.paced import Pace, SimulatedClock


def test_tasks_share_the_slots():
    slots = []
    for task in range(4):
        pace = Pace(task, 4, 10, 0.0, SimulatedClock())
        slots += [pace.wait() for _ in range(25)]
    assert sorted(slots) == list(range(100))


def test_a_task_that_starts_late_uses_no_past_slots():
    clock = SimulatedClock()
    clock.sleep(7.25)
    pace = Pace(1, 4, 10, 0.0, clock)
    assert [pace.wait(), pace.wait()] == [73, 77]
    assert clock.time() == 7.7


def test_no_page_is_lost_and_no_second_is_full(spark, tmp_path):
    class Flaky:
        """Fails as often as a position's `fails` says, then answers with one record."""

        def get(self, request: dict, attempt: int) -> tuple[int, str]:
            if attempt <= request["fails"]:
                return (500, "busy") if attempt % 2 else (200, '{"error": "not a page"}')
            return 200, json.dumps([{"code": f"{request['entity']}{request['skip']}"}])

    rows = [(entity, 1000 * k, (k + len(entity)) % 5) for entity in ("MAT", "CL", "PS") for k in range(30)]
    positions = spark.createDataFrame(rows, "entity string, skip long, fails int")
    log = read_at_pace(positions, Flaky(), str(tmp_path), per_second=7, attempts=4, clock=SimulatedClock()).collect()
    assert max(Counter(r["second"] for r in log).values()) <= 7
    assert Counter((r["entity"], r["skip"]) for r in log) == {(e, s): min(4, fails + 1) for e, s, fails in rows}
    seconds = {(r["entity"], r["skip"], r["attempt"]): r["second"] for r in log}
    assert all(seconds.get((e, s, n - 1), 0) <= at for (e, s, n), at in seconds.items())
    landed = {r["record"] for r in spark.read.parquet(f"{tmp_path}/records").collect()}
    assert landed == {f'{{"code":"{e}{s}"}}' for e, s, fails in rows if fails < 4}
    unread = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/unread").collect()}
    assert unread == {(e, s) for e, s, fails in rows if fails == 4}
    assert {(r["entity"], r["defid"], r["fields"]) for r in log} == {("MAT", "S01MAT", None), ("CL", None, ""), ("PS", None, "attrc01,attrc02")}
