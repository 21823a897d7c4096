"""Taking over the state file of the older sync script."""

from __future__ import annotations

import datetime as dt
import json
import re
from keysync.sources.old_state import read_old_state

# A made-up file with what such files hold: empty objects as lists, keys that look like numbers, letters as escapes.
FILE = """{"CL": {"007": {"description_sql": "M\\u00fchle", "description_api": "", "last_comparison": "2026-06-05 02:30:00",
  "fields": {"uom": {"sql": "M", "api": "KG", "status": "incongruenza dati"}, "brand": {"sql": "a", "api": "a", "status": "congruenza"}}},
  "": {"description_sql": null, "description_api": "only there", "fields": [], "last_comparison": "2026-06-05 02:30:01"},
  "x": {"description_sql": "x", "description_api": "x", "fields": [], "last_comparison": "2026-06-05 02:30:02"}}, "UM": []}"""


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up entries, with brackets, quotes and an escaped line break in their texts.
    odd = ['a } "b": {', "[\\", 'last"', "\n]", None]
    state = {
        name: {
            f"{odd[n % 4]}{n}": {
                "description_sql": odd[n % 5], "description_api": f"{n}", "last_comparison": "2026-06-05 02:30:00",
                "fields": {"uom": {"sql": "{", "api": "M", "status": "incongruenza dati"}} if n % 3 else [],
            }
            for n in range(size)
        } or []
        for name, size in (("CL", 40), ("UM", 0), ('"{', 1), ("MAT", 60))
    }
    lines = re.sub(r'(?<!\\)": {', '":\n{', json.dumps(state, indent=1)).splitlines(keepends=True)
    (tmp_path / "pieces").mkdir()
    for piece, low in enumerate(range(0, len(lines), 301)):
        (tmp_path / "pieces" / f"{piece}.json").write_text("".join(lines[low : low + 301]))
    small = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        read = read_old_state(spark, f"{tmp_path}/pieces")
        assert read.rdd.getNumPartitions() > 10
        found = {(r["entity"], r["key"]): (r["description_left"], r["description_right"], r["fields"]) for r in read.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {
        (entity, key): (
            e["description_sql"], e["description_api"],
            None if e["description_sql"] is None else [("uom", "{", "M", False)] if e["fields"] else [],
        )
        for entity, keys in state.items() for key, e in (keys or {}).items()
    }
