"""Replacing groups of rows in a versioned table.

Streaming jobs keep tables current by replacing, for each changed group (an
event id, a unit, a unit-day), all of that group's rows.  Only partitions that
hold a changed group's old or new rows are read and written.  Replacing the
same groups with the same rows again changes nothing, which makes a repeated
micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpointed
from ..sources.versioned import VersionedTable


def _match(keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
    return cond


def replace_groups(
    table: VersionedTable, rows: DataFrame, groups: DataFrame, group_keys: Sequence[str], label: str | None = None
) -> None:
    """Make ``rows`` the only rows of the groups in ``groups``; other groups are kept.

    Where the partition column is one of the keys, the groups name their
    partitions; otherwise the old rows are looked up by key.
    """
    part = table.partition_col
    rows = checkpointed(rows.select(*table.columns))
    g = checkpointed(groups.select(*[F.col(k).alias(f"_g_{k}") for k in group_keys]).distinct())
    if part in group_keys:
        parts = g.select(F.col(f"_g_{part}"))
    else:
        parts = table.read().join(g, _match(group_keys, "_g_"), "left_semi").select(part).union(rows.select(part))
    values = [r[0] for r in parts.distinct().collect()]  # days, buckets or feeds
    kept = table.read(values).join(g, _match(group_keys, "_g_"), "left_anti")
    table.replace(kept.unionByName(rows), values, label)


__all__ = ["replace_groups"]
