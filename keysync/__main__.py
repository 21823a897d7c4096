"""Run one job over a folder of tables and write its result.

    python -m keysync <job> <tables folder> <output folder> [--format parquet|json|csv]
    python -m keysync --list

A job is any function of `keysync.jobs.*` taking (spark, folder). The result
is written once to the output folder; jobs that write their own outputs put
them under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keysync.jobs import columns, compare, days, decide, pages, payloads, shaping, state, sync, writes
from keysync.streaming import landing, snapshots

MODULES = (columns, compare, days, decide, pages, payloads, shaping, state, sync, writes, landing, snapshots)


def jobs() -> dict:
    """Every job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keysync", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    from keysync.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    registry[args.job](spark, args.tables).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
