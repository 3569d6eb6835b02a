"""Starting any job by its name, for example from ``spark-submit``.

    python -m metricmill refresh RAW_OR_LANDED WAREHOUSE [--landed]
    python -m metricmill withdraw WAREHOUSE BATCH_DATE
    python -m metricmill ingest RAW WAREHOUSE BATCH_DATE
    python -m metricmill run JOB ROOT OUTPUT
    python -m metricmill jobs

``refresh`` runs the whole daily job, ``withdraw`` takes a landed batch back and
``ingest`` brings one in or up to date.  ``run`` writes the result of one job as a
Parquet table; ROOT is a folder of raw tables or a warehouse.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metricmill.plans import analysis, backtests, checks, drill, drivers, faults, history, incremental, levels, medallion, profiles, sketches, steps
from metricmill.sources import landing
from metricmill.sources.raw import read_raw
from metricmill.sources.tables import write_table
from metricmill.specs import FEEDS

_MODULES = (analysis, backtests, checks, drill, drivers, faults, history, incremental, landing, levels, medallion, profiles, sketches, steps)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that takes a session and a root and needs nothing else, by name."""
    found = {}
    for module in _MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(job).parameters.values())
            if job.__module__ == module.__name__ and [p.name for p in parameters[:2]] == ["spark", "root"] and all(
                    p.default is not p.empty for p in parameters[2:]) and not name.startswith("_"):
                found[name] = job
    return found


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="metricmill", description="Run a job of the daily metrics pipeline.")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, *names: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name)
        for n in names:
            added.add_argument(n)
        return added

    command("refresh", "root", "warehouse").add_argument("--landed", action="store_true", help="ROOT holds landed CSV files")
    command("withdraw", "warehouse", "batch_date")
    command("ingest", "root", "warehouse", "batch_date")
    command("run", "job", "root", "output")
    command("jobs")
    given = parser.parse_args(args)
    if given.command == "jobs":
        print("\n".join(sorted(jobs())))
        return
    if given.command == "run" and given.job not in jobs():
        parser.error(f"no job {given.job!r}; 'jobs' lists them")
    spark = SparkSession.builder.appName(f"metricmill {given.command}").getOrCreate()
    if given.command == "refresh":
        incremental.refresh_all(spark, given.root, given.warehouse, landed=given.landed)
    elif given.command == "withdraw":
        incremental.replace_batch(spark, given.warehouse, given.batch_date)
    elif given.command == "ingest":
        incremental.replace_batch(spark, given.warehouse, given.batch_date, {s.feed: read_raw(spark, given.root, s) for s in FEEDS})
    else:
        write_table(jobs()[given.job](spark, given.root), given.output, mode="errorifexists")


if __name__ == "__main__":
    main()
