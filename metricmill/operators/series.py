"""Operators over metric series: positions, baselines, drops and trends.

A series is one ``(unit_id, metric_name)`` of the long table ordered by date.
Every window here is partitioned by the series key, and a series holds at
most one row per day, so a window partition stays small however many units
the data has; the only shuffle is the one that groups rows by series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_start

SERIES = ("unit_id", "metric_name")


def dated(long: DataFrame) -> DataFrame:
    return long.where(F.col("date").isNotNull())


def series_window(keys: Sequence[str] = SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def ordered_series(long: DataFrame, metric: str = "revenue") -> DataFrame:
    """One metric's series per unit with a 0-based position in date order."""
    one = dated(long).where(F.col("metric_name") == F.lit(metric))
    w = Window.partitionBy("unit_id").orderBy("date")
    return one.select("unit_id", "date", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))


def trailing_baseline(long: DataFrame, length: int = 9, gap: int = 1) -> DataFrame:
    """Mean of the ``length`` rows before each row, skipping the ``gap`` rows just before it.

    Rows are counted, not days.  Positions below ``length + gap`` have no full
    window and get NULL, as does a window whose values are all NULL.
    """
    w = series_window()
    first, last = -(length + gap), -(gap + 1)
    pos = F.row_number().over(w) - 1
    base = F.avg("value").over(w.rowsBetween(first, last))
    return dated(long).select(
        "unit_id", "date", "metric_name", "value",
        F.when(pos >= length + gap, base).alias("baseline"),
    )


def is_drop(ratio: float = 0.85) -> Column:
    """True where a value is strictly below ``ratio`` times its baseline; NULL where either is unknown."""
    return F.col("value") < F.lit(ratio) * F.col("baseline")


def detect_drops(baselined: DataFrame, ratio: float = 0.85) -> DataFrame:
    """Rows strictly below ``ratio`` times their baseline; rises are never flagged."""
    return baselined.where(is_drop(ratio)).withColumn("ratio_to_baseline", F.try_divide(F.col("value"), F.col("baseline")))


def day_over_day(long: DataFrame) -> DataFrame:
    """Change from the previous reported day of the same series, absolute and relative."""
    w = series_window()
    prev_date = F.lag("date").over(w)
    prev_value = F.lag("value").over(w)
    out = dated(long).select("unit_id", "date", "metric_name", "value",
                             prev_date.alias("prev_date"), prev_value.alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    pct = F.when(F.col("prev_value") != 0, F.try_divide(change, F.col("prev_value")))
    return out.withColumns({"change": change, "pct_change": pct})


def weekly_rollup(long: DataFrame) -> DataFrame:
    """Sum, mean and count of non-NULL daily values per series and ISO week (Monday start)."""
    return (
        dated(long)
        .groupBy("unit_id", "metric_name", week_start("date").alias("week_start"))
        .agg(F.count("value").alias("days"), F.sum("value").alias("sum_value"), F.avg("value").alias("mean_value"))
    )


def weekday_profile(long: DataFrame) -> DataFrame:
    """Per series and weekday: rows, mean, and the mean relative to the series' overall mean."""
    present = dated(long).where(F.col("value").isNotNull())
    per_day = present.groupBy(*SERIES, F.dayofweek("date").alias("day_of_week")).agg(
        F.count("*").alias("days"), F.sum("value").alias("_sum"), F.avg("value").alias("weekday_mean")
    )
    w = Window.partitionBy(*SERIES)
    overall = F.sum("_sum").over(w) / F.sum("days").over(w)
    factor = F.when(overall != 0, F.try_divide(F.col("weekday_mean"), overall))
    return per_day.select(*SERIES, "day_of_week", "days", "weekday_mean", factor.alias("factor"))


def day_index(d: Column | str, origin: date) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.datediff(c, F.lit(origin)).cast("double")


def _line_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.covar_pop("_x", "value").alias("_cxy"),
        F.var_pop("_x").alias("_vx"),
        F.var_pop("value").alias("_vy"),
        F.avg("_x").alias("_mx"),
        F.avg("value").alias("_my"),
    ]


def _line() -> list[Column]:
    """Slope, intercept and r2 from the aggregates of a series."""
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(ok, F.col("_my") - F.col("_cxy") / F.col("_vx") * F.col("_mx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")]


def trend_fit(long: DataFrame, origin: date = date(2025, 1, 1)) -> DataFrame:
    """Ordinary least-squares line ``value = intercept + slope * days since origin`` per series.

    Built from population covariance and variances, aggregates that Spark
    merges across partitions in a numerically stable way.  NULL when fewer
    than two rows or all x are equal; r2 NULL when all y are equal.
    """
    present = dated(long).where(F.col("value").isNotNull()).withColumn("_x", day_index("date", origin))
    return present.groupBy(*SERIES).agg(*_line_aggregates()).select(*SERIES, "n", *_line())


def _ewma_group(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["metric_name", "date"], kind="stable").reset_index(drop=True)
        # One vectorised grouped recurrence over all of the unit's series; rows
        # before a series' first value stay NaN, NULL values carry the level.
        ewm = pdf.groupby("metric_name", sort=False)["value"].ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        pdf["ewma"] = ewm.reset_index(level=0, drop=True).astype("float64")
        return pdf[["unit_id", "date", "metric_name", "value", "ewma"]]
    return run


def ewma(long: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted level per series, a recurrence over rows in date order.

    ``ewma = alpha * v + (1 - alpha) * previous``; a NULL value keeps the
    previous level; rows before the first value get NULL.  A recurrence is not
    expressible as a bounded window, so each unit's series are evaluated
    together by a grouped Pandas function (Arrow batches, vectorised within
    the group).  A unit's group holds at most one row per day and metric.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    schema = "unit_id bigint, date date, metric_name string, value double, ewma double"
    return dated(long).select("unit_id", "date", "metric_name", "value").groupBy("unit_id").applyInPandas(
        _ewma_group(alpha), schema
    )


def _with_median(rows: DataFrame, col: str, name: str) -> DataFrame:
    """Each row with the exact median of ``col`` over its series: the mean of the one or two middle values."""
    w = Window.partitionBy(*SERIES).orderBy(col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    off_middle = F.abs(2 * F.row_number().over(w) - F.count(F.lit(1)).over(whole) - 1)
    return rows.withColumn("_off", off_middle).withColumn(
        name, F.avg(F.when(F.col("_off") <= 1, F.col(col))).over(whole)).drop("_off")


def winsorize(long: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Clip each series' values to its median +/- ``sigmas`` robust standard deviations.

    The robust deviation is 1.4826 x the median absolute deviation, both
    exact per series (a series holds at most one row per day).  Junk values
    and incident spikes then no longer pull a fitted trend or weekday factor;
    a series with zero deviation is left as it is.  Both medians are windows
    over the series, so the rows are read and shuffled once.
    """
    present = dated(long).where(F.col("value").isNotNull()).select("unit_id", "date", "metric_name", "value")
    dev = _with_median(present, "value", "_med").withColumn("_ad", F.abs(F.col("value") - F.col("_med")))
    band = F.lit(sigmas * 1.4826) * F.col("_mad")
    clipped = F.when(F.col("_mad") > 0, F.least(F.greatest(F.col("value"), F.col("_med") - band),
                                                 F.col("_med") + band)).otherwise(F.col("value"))
    return _with_median(dev, "_ad", "_mad").select("unit_id", "date", "metric_name", clipped.alias("value"))


def forecast(long: DataFrame, horizon: int = 14, origin: date = date(2025, 1, 1), sigmas: float | None = 5.0,
             after: date | None = None) -> DataFrame:
    """Linear trend times weekday factor, for ``horizon`` days after ``after``, or else after each series' last date.

    forecast = (intercept + slope * x) * factor(day of week), with the line of
    :func:`trend_fit` and the factor of :func:`weekday_profile` (1 when unknown),
    both taken from one grouping of the rows.  With ``sigmas`` the series
    are first clipped by :func:`winsorize`, so outliers and incident days do not
    bend the planning baseline.  Series with fewer than two values or a single
    date fall back to their mean.
    """
    basis = winsorize(long, sigmas) if sigmas else dated(long).where(F.col("value").isNotNull())
    weekdays = range(1, 8)
    on = {d: F.when(F.col("_weekday") == d, F.col("value")) for d in weekdays}
    stats = basis.withColumns({"_x": day_index("date", origin), "_weekday": F.dayofweek("date")}).groupBy(*SERIES).agg(
        *_line_aggregates(), (F.lit(after) if after else F.max("date")).alias("last_date"),
        *[F.avg(v).alias(f"_on{d}") for d, v in on.items()])
    factors = F.array(*[F.when(F.col("_my") != 0, F.try_divide(F.col(f"_on{d}"), F.col("_my"))) for d in weekdays])
    future = (
        stats.select(*SERIES, "last_date", "_my", *_line(), factors.alias("factors"),
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        .withColumn("date", F.date_add("last_date", F.col("step")))
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope") * day_index("date", origin), F.col("_my"))
    factor = F.coalesce(F.col("factors")[F.dayofweek("date") - 1], F.lit(1.0))
    return future.select(*SERIES, "date", "step", (trend * factor).alias("forecast"), trend.alias("trend"),
                         factor.alias("weekday_factor"))


def count_forecast(counts: DataFrame, after: date, horizon: int = 14) -> DataFrame:
    """Mean daily count of each series, for ``horizon`` days after ``after``.

    For series that have a row only on days when something happened.  Other
    days count as zero, from the first day on which the unit counted anything.
    """
    per_series = dated(counts).groupBy(*SERIES).agg(F.sum("value").alias("_sum"), F.min("date").alias("_first"))
    first = F.min("_first").over(Window.partitionBy("unit_id"))
    mean = F.col("_sum") / (F.datediff(F.lit(after), first) + 1)
    return (
        per_series.withColumn("forecast", mean)
        .select(*SERIES, "forecast", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        .select(*SERIES, F.date_add(F.lit(after), F.col("step")).alias("date"), "step", "forecast",
                F.col("forecast").alias("trend"), F.lit(1.0).alias("weekday_factor"))
    )


__all__ = [
    "count_forecast",
    "day_over_day",
    "detect_drops",
    "ewma",
    "forecast",
    "is_drop",
    "ordered_series",
    "trailing_baseline",
    "trend_fit",
    "weekday_profile",
    "weekly_rollup",
    "winsorize",
]
