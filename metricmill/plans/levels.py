"""Stretches of steady level in every metric series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .backtests import reported_metrics
from .layers import layers_for

PENALTY = 15.0  # cost of one more stretch, in squares of a series' usual step from row to row
_TIE = 1e-7     # totals this close are equally good


def cut_series(x: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Where the last stretch starts, for each series (row of ``x``) and each number of leading values.

    The cut has the least sum of squared distances from the stretches' means plus
    ``penalty`` per stretch, and of equally good cuts the fewest stretches.  A cut of
    the first values never looks at later ones, so short series may be padded.
    """
    series, length = x.shape
    zero = np.zeros((series, 1))
    sums, squares = np.hstack([zero, x.cumsum(1)]), np.hstack([zero, (x * x).cumsum(1)])
    total, stretches = np.zeros((series, length + 1)), np.zeros((series, length + 1), int)
    last = np.zeros((series, length + 1), int)
    every = np.arange(series)
    for end in range(1, length + 1):
        within = squares[:, end:end + 1] - squares[:, :end] - (sums[:, end:end + 1] - sums[:, :end]) ** 2 / np.arange(end, 0, -1)
        found = total[:, :end] + within
        least = found.min(axis=1, keepdims=True)
        start = np.where(found <= least + _TIE, stretches[:, :end], length + 1).argmin(axis=1)
        last[:, end], stretches[:, end] = start, stretches[every, start] + 1
        total[:, end] = found[every, start] + penalty
    return last


def _stretches_of_unit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["metric_name", "day"], ignore_index=True)
    deviation = rows.value - rows.value.groupby([rows.metric_name, rows.day % 7]).transform("median")
    by_metric = deviation.groupby(rows.metric_name)
    series, place = by_metric.ngroup().to_numpy(), by_metric.cumcount().to_numpy()
    lengths = np.bincount(series)
    offsets = np.concatenate([[0], lengths.cumsum()[:-1]])
    step = by_metric.diff().abs().groupby(series).mean().fillna(0).to_numpy()
    x = np.zeros((len(lengths), lengths.max()))
    # Without any step all values are equal, and 0 stands for them.
    x[series, place] = np.where(step[series] > 0, deviation / np.where(step > 0, step, 1)[series], 0)
    last = cut_series(x)
    starts = []
    for i, end in enumerate(lengths):
        while end > 0:
            end = last[i, end]
            starts.append(offsets[i] + end)
    first = np.sort(starts)
    days = np.diff(np.append(first, len(rows)))
    return pd.DataFrame({
        "unit_id": rows.unit_id[first].to_numpy(), "metric_name": rows.metric_name[first].to_numpy(),
        "start_day": rows.day[first].to_numpy(), "end_day": rows.day[first + days - 1].to_numpy(), "days": days,
        "level": np.add.reduceat(rows.value.to_numpy(), first) / days,
        "deviation": np.add.reduceat(deviation.to_numpy(), first) / days,
    })


def level_shifts(values: DataFrame) -> DataFrame:
    """Each series of ``(unit_id, date, metric_name, value)`` as stretches of steady level.

    Values are compared with the series' median on the same weekday.  The best cut
    is a recurrence over the rows in date order, so each unit's series are cut
    together by a grouped Pandas function; a unit has at most one row per day and
    metric.  Rows without a date or value are left out.
    """
    rows = values.where(F.col("date").isNotNull() & F.col("value").isNotNull()).select("unit_id", "metric_name", F.unix_date("date").alias("day"), "value")
    found = rows.groupBy("unit_id").applyInPandas(
        _stretches_of_unit, "unit_id bigint, metric_name string, start_day int, end_day int, days int, level double, deviation double")
    return found.select("unit_id", "metric_name", F.date_from_unix_date("start_day").alias("start_date"),
                        F.date_from_unix_date("end_day").alias("end_date"), "days", "level", "deviation")


def metric_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When every unit's metrics changed their level, up or down, from reported values only."""
    return level_shifts(reported_metrics(layers_for(spark, root)))


__all__ = ["cut_series", "level_shifts", "metric_level_shifts"]
