"""A folder of Parquet tables that change together.

A run writes its tables, or the partitions that it changes, to folders of its own.
One small commit file then makes them the current state all at once.  A run that
stops halfway leaves the state as it was, and readers that began with an older
state go on reading it: nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .tables import child_names, read_text, rename, write_text
from .versioned import NULL_PARTITION

WHOLE = ""  # stands for the one folder of an unpartitioned table


@dataclass
class State:
    """The run that made a state and, for every table, which run wrote each of its partition folders."""

    run: str
    tables: dict[str, dict[str, str]] = field(default_factory=dict)


def partition_folder(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


class Warehouse:
    """The tables under ``path``.  One run writes at a time; any number of others may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> State | None:
        """The latest committed state, or None when no run has finished yet."""
        commits = [int(n) for n in child_names(self.spark, f"{self.path}/_commits") if n.isdigit()]
        return State(**json.loads(read_text(self.spark, f"{self.path}/_commits/{max(commits)}"))) if commits else None

    def folder(self, table: str, run: str) -> str:
        """Where a run writes a table."""
        return f"{self.path}/{table}/run={run}"

    def written(self, table: str, run: str) -> dict[str, str]:
        """The partition folders of a table that a run has written."""
        names = child_names(self.spark, self.folder(table, run))
        partitions = [n for n in names if "=" in n]
        return dict.fromkeys(partitions or ([WHOLE] if any(n.startswith("part-") for n in names) else []), run)

    def commit(self, state: State) -> None:
        """Make ``state`` the current one."""
        last = max((int(n) for n in child_names(self.spark, f"{self.path}/_commits") if n.isdigit()), default=0)
        temporary = f"{self.path}/_commits/{uuid.uuid4().hex}"
        write_text(self.spark, temporary, json.dumps(vars(state)))
        rename(self.spark, temporary, f"{self.path}/_commits/{last + 1}")

    def read(self, state: State, table: str, schema: str | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """A table in a given state, or only some of its partition folders."""
        held = state.tables[table]
        if only is not None:
            held = {name: held[name] for name in only if name in held}
        runs = set(held.values())
        if len(runs) == 1 and held == self.written(table, *runs):  # one folder to list instead of one a day
            reader, paths = self.spark.read, [self.folder(table, *runs)]
        else:
            reader = self.spark.read.option("basePath", f"{self.path}/{table}")
            paths = [f"{self.folder(table, run)}/{name}" for name, run in held.items()]
        if schema is None:
            return reader.parquet(*paths).drop("run")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return reader.schema(schema).parquet(*paths).select(*StructType.fromDDL(schema).fieldNames())


__all__ = ["WHOLE", "State", "Warehouse", "partition_folder"]
