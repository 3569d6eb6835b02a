"""Gold-layer reshaping: daily facts, the event fact and the long metric table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("unit_id", "date")
METRIC_COLUMNS = ("unit_id", "date", "metric_name", "value")


def daily_fact(silver: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Key and measures of a silver table, flags left out."""
    return silver.select(*ID_COLUMNS, *measures)


def event_fact(events: DataFrame, category: str = "event_type", value: str = "event_count") -> DataFrame:
    """Sum of ``value`` per unit, day and category, as a 64-bit integer.

    A sum, not a row count: an event with count 0 still makes its row exist.
    The partial aggregate runs before the shuffle, so a unit that emits a large
    share of all events is reduced on the map side.
    """
    return events.groupBy(*ID_COLUMNS, category).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def to_metrics(fact: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Wide to long: each measure becomes ``(unit_id, date, metric_name, value double)``.

    One ``unpivot`` (a single Expand over one scan) instead of one projection
    per measure; NULL values are kept.
    """
    wide = fact.select(*ID_COLUMNS, *[F.col(c).cast("double").alias(m) for c, m in names.items()])
    return wide.unpivot(list(ID_COLUMNS), list(names.values()), "metric_name", "value")


def category_metrics(
    fact: DataFrame, category: str = "event_type", value: str = "event_count", prefix: str = "ops_events_"
) -> DataFrame:
    """Each category becomes its own metric ``<prefix><category>``; the names depend on the data."""
    return fact.select(
        *ID_COLUMNS,
        F.concat(F.lit(prefix), F.col(category)).alias("metric_name"),
        F.col(value).cast("double").alias("value"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL matched by column name."""
    return reduce(DataFrame.unionByName, frames)


def union_apart(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL whose inputs are computed by separate tasks.

    When all inputs are dealt by the same key, Spark may give one task the same
    partition of each, and that task then needs memory for all of them.
    ``coalesce`` to the number of partitions that they have at most moves no row,
    but keeps them apart.
    """
    width = int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return union_all([df.coalesce(width) for df in frames])


def select_metric(long: DataFrame, name: str) -> DataFrame:
    return long.where(F.col("metric_name") == F.lit(name))


def metrics_wide(long: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Long to wide: one row per unit-day with a column per listed metric.

    Grouped with conditional ``max`` per metric (a pivot with a fixed list of
    values), so the plan needs no pass to discover the values.
    """
    keep = long.where(F.col("metric_name").isin(*metrics))
    aggs = [F.max(F.when(F.col("metric_name") == m, F.col("value"))).alias(m) for m in metrics]
    return keep.groupBy(*ID_COLUMNS).agg(*aggs)


__all__ = [
    "METRIC_COLUMNS",
    "category_metrics",
    "daily_fact",
    "event_fact",
    "metrics_wide",
    "select_metric",
    "to_metrics",
    "union_all",
    "union_apart",
]
