"""Analytical jobs over the long metric table and the daily facts.

Each job takes a session and a root and returns a DataFrame; nothing is
written.  The root is either a folder of raw tables -- then the whole path
from raw text to answer is one optimised plan -- or a warehouse written by a
full refresh, whose stored gold tables are read instead
(:func:`~metricmill.plans.layers.layers_for`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, month_start
from ..operators import series
from ..operators.reshape import metrics_wide, union_all
from ..specs import CUSTOMERS, DAILY_FEEDS, FEEDS, FIXED_METRICS, MARKETING, OPS_EVENTS, SALES, WEB_TRAFFIC
from .layers import CALENDAR_END, layers_for

DROP_RATIO = 0.85
BASELINE_ROWS = 9
BASELINE_GAP = 1


def _long(spark: SparkSession, root: str) -> DataFrame:
    return layers_for(spark, root).metric_daily()


def ordered_series(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    """One metric's daily series per unit, in date order with a 0-based position."""
    return series.ordered_series(_long(spark, root), metric)


def trailing_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every metric row with the mean of its nine earlier rows, skipping the previous one."""
    return series.trailing_baseline(_long(spark, root), BASELINE_ROWS, BASELINE_GAP)


def metric_drops(long: DataFrame, ratio: float = DROP_RATIO) -> DataFrame:
    return series.detect_drops(series.trailing_baseline(long, BASELINE_ROWS, BASELINE_GAP), ratio)


def detect_metric_drop(spark: SparkSession, root: str) -> DataFrame:
    """Unit-days where a metric fell more than 15% below its trailing baseline."""
    return metric_drops(_long(spark, root))


def multi_metric_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Unit-days with two or more metrics dropping together."""
    drops = metric_drops(_long(spark, root))
    per_day = drops.groupBy("unit_id", "date").agg(F.array_sort(F.collect_set("metric_name")).alias("metrics"))
    return per_day.select(
        "unit_id", "date", F.size("metrics").cast("int").alias("metric_count"), "metrics"
    ).where(F.col("metric_count") >= 2)


def drops_with_ops_context(spark: SparkSession, root: str, days_before: int = 2) -> DataFrame:
    """Each drop with the operations events its unit logged that day and ``days_before`` days before.

    Events are first counted per unit and day (the heavy unit becomes one row
    per day), each day's counts are added to the days that they are context of,
    and the drops meet them in an equi-join on (unit_id, date) -- no range
    join, no pairs, and no drop is repeated.
    """
    layers = layers_for(spark, root)
    drops = metric_drops(layers.metric_daily()).select("unit_id", "date", "metric_name", "ratio_to_baseline")
    ev = layers.silver(OPS_EVENTS).where(F.col("date").isNotNull())
    per_day = ev.groupBy("unit_id", F.col("date").alias("event_date")).agg(
        F.count_if(F.col("event_type") == "incident").alias("incident_events"),
        F.count_if(F.col("event_type") == "deploy").alias("deploy_events"),
        F.count("*").alias("all_events"),
    )
    counts = ("incident_events", "deploy_events", "all_events")
    context = per_day.withColumn("date", F.explode(F.sequence("event_date", F.date_add("event_date", days_before))))
    context = context.groupBy("unit_id", "date").agg(*[F.sum(c).alias(c) for c in counts])
    return drops.join(context, ["unit_id", "date"], "left").select(
        "unit_id", "date", "metric_name", "ratio_to_baseline", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive flagged days per unit, with their length and metrics."""
    drops = metric_drops(_long(spark, root))
    days = drops.groupBy("unit_id", "date").agg(F.collect_set("metric_name").alias("_m"))
    w = Window.partitionBy("unit_id").orderBy("date")
    island = F.date_sub(F.col("date"), F.row_number().over(w).cast("int"))
    grouped = days.withColumn("_island", island).groupBy("unit_id", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_m")))).alias("metrics"),
    )
    return grouped.select(
        "unit_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"), "metrics",
    )


def metric_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return series.day_over_day(_long(spark, root))


def weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return series.weekly_rollup(_long(spark, root))


def monthly_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Business-wide monthly totals per metric, split into weekdays and weekends.

    The date dimension has one row per day of its range, a size fixed by the
    calendar, so it is broadcast to the metric rows.
    """
    layers = layers_for(spark, root)
    dim = F.broadcast(layers.dim_date().select("date", "year", "month", "is_weekend"))
    rows = layers.metric_daily().where(F.col("date").isNotNull()).join(dim, "date")
    return rows.groupBy("metric_name", "year", "month", "is_weekend").agg(
        F.count("value").alias("unit_days"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("unit_id"))).alias("units"),
        F.sum("value").alias("total"),
        F.try_divide(F.sum("value"), F.count("value")).alias("mean_per_unit_day"),
    )


def _outer_by_day(frames: list[DataFrame], aggs: list) -> DataFrame:
    """Combine per-day frames keyed by (unit_id, date) with one union and one grouping.

    Equivalent to a chain of full outer joins when each frame has at most one
    row per key, but needs a single shuffle instead of one per join.
    """
    return union_all(frames).groupBy("unit_id", "date").agg(*aggs)


def kpi_ratios_daily(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order, orders per visit, net customers and spend per new customer."""
    layers = layers_for(spark, root)
    cols = ["orders", "revenue", "visits", "new_customers", "churned_customers", "spend"]
    types = {"orders": "int", "revenue": "double", "visits": "int", "new_customers": "int",
             "churned_customers": "int", "spend": "double"}

    def part(feed, present):
        df = layers.fact(feed).where(F.col("date").isNotNull())
        return df.select("unit_id", "date", *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in cols
        ])

    frames = [
        part(SALES, ("orders", "revenue")),
        part(WEB_TRAFFIC, ("visits",)),
        part(CUSTOMERS, ("new_customers", "churned_customers")),
        part(MARKETING, ("spend",)),
    ]
    wide = _outer_by_day(frames, [F.max(c).alias(c) for c in cols])

    def ratio(a, b):
        return F.when(F.col(b) != 0, F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")))

    return wide.select(
        "unit_id", "date",
        ratio("revenue", "orders").alias("revenue_per_order"),
        ratio("orders", "visits").alias("orders_per_visit"),
        F.try_subtract(F.col("new_customers"), F.col("churned_customers")).cast("int").alias("net_customers"),
        ratio("spend", "new_customers").alias("spend_per_new_customer"),
    )


def cross_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which of the five daily feeds reported each unit-day."""
    layers = layers_for(spark, root)
    names = [s.feed for s in DAILY_FEEDS]
    frames = [
        layers.silver(s).where(F.col("date").isNotNull()).select(
            "unit_id", "date", *[F.lit(n == s.feed).alias(f"has_{n}") for n in names]
        )
        for s in DAILY_FEEDS
    ]
    wide = _outer_by_day(frames, [F.max(f"has_{n}").alias(f"has_{n}") for n in names])
    count = sum(F.col(f"has_{n}").cast("int") for n in names)
    return wide.withColumn("feeds", count.cast("int"))


def metric_wide_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The nine fixed metrics back as columns, one row per unit-day."""
    long = _long(spark, root).where(F.col("date").isNotNull())
    return metrics_wide(long, list(FIXED_METRICS))


def top_units_by_revenue_monthly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` units with the highest revenue, ranked (ties to the smaller unit).

    The ``rank <= k`` filter over a row_number lets Spark keep only each
    partition's top ``k`` per month before the shuffle, so a month's window
    never holds every unit.
    """
    fact = layers_for(spark, root).fact(SALES).where(F.col("date").isNotNull() & F.col("revenue").isNotNull())
    monthly = fact.groupBy(month_start("date").alias("month"), "unit_id").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("unit_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "unit_id", "revenue")


def ewma_baseline(spark: SparkSession, root: str, alpha: float = 0.2) -> DataFrame:
    return series.ewma(_long(spark, root), alpha)


def weekday_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return series.weekday_profile(_long(spark, root))


def metric_trend_fit(spark: SparkSession, root: str, origin: date = date(2025, 1, 1)) -> DataFrame:
    return series.trend_fit(_long(spark, root), origin)


def metric_forecast(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Per series, the ``horizon`` days after the last day of the data.

    Daily measures follow their trend times a weekday factor; event counts
    their mean, days without events included.
    """
    layers = layers_for(spark, root)
    last = union_all([layers.bronze(s).select("date") for s in FEEDS]).agg(F.max("date")).first()[0] or CALENDAR_END
    *measures, events = layers.metric_frames()
    return series.forecast(union_all(measures), horizon, after=last).unionByName(
        series.count_forecast(events, last, horizon))


# Robust z-score: 0.6745 * (value - median) / MAD; |z| above 3.5 is an outlier.
ROBUST_Z_SCALE = 0.6745
ROBUST_Z_LIMIT = 3.5
MEDIAN_ACCURACY = 10_000


def metric_outliers(long: DataFrame, limit: float = ROBUST_Z_LIMIT) -> DataFrame:
    """Rows far from the cross-unit median of their metric and day, by robust z-score.

    Median and median absolute deviation per (metric_name, date) come from
    mergeable quantile sketches (``percentile_approx``), so a day with
    millions of units is summarised per task and never gathered in one place.
    The per-day statistics have one row per metric and day, a size bounded by
    the calendar, so they are broadcast and the rows are never shuffled.  A day whose deviations are all zero flags nothing.
    """
    rows = long.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    keys = ["metric_name", "date"]
    med = rows.groupBy(*keys).agg(
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median"), F.count(F.lit(1)).alias("units"))
    dev = rows.join(F.broadcast(med), keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, MEDIAN_ACCURACY).alias("mad"))
    scored = dev.join(F.broadcast(mad), keys).withColumn(
        "robust_z", F.when(F.col("mad") > 0, F.lit(ROBUST_Z_SCALE) * (F.col("value") - F.col("median")) / F.col("mad")))
    return scored.where(F.abs("robust_z") > limit).select(
        "unit_id", "date", "metric_name", "value", "median", "mad", "units", "robust_z")


def unit_metric_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Unit-days whose metric value is far from what the other units reported that day."""
    return metric_outliers(_long(spark, root))


CHANGE_TYPES = ("deploy", "config_change")


def event_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each incident episode with the unit's latest deploy or config change on or before its start.

    An as-of lookup without a range join: change events are reduced to one
    row per unit and day (so a unit that logs a large share of all events is
    bounded by the calendar), episodes and change days are put in one
    per-unit sequence, and the last change day is carried forward to each
    episode.  gap_days is start_date minus that day; NULL when the unit logged
    no change before the episode.
    """
    layers = layers_for(spark, root)
    episodes = incident_episodes(spark, root)
    ev = layers.silver(OPS_EVENTS).where(F.col("date").isNotNull() & F.col("event_type").isin(*CHANGE_TYPES))
    changes = ev.groupBy("unit_id", "date").agg(
        F.count_if(F.col("event_type") == "deploy").alias("deploys"),
        F.count_if(F.col("event_type") == "config_change").alias("config_changes"),
    )
    seq = changes.select("unit_id", "date", F.lit(0).alias("_kind"), F.struct("date", "deploys", "config_changes")
                         .alias("_change"), F.lit(None).cast(episodes.schema["metrics"].dataType).alias("metrics"),
                         F.lit(None).cast("date").alias("end_date"), F.lit(None).cast("int").alias("days")
                         ).unionByName(
        episodes.select("unit_id", F.col("start_date").alias("date"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("struct<date:date,deploys:bigint,config_changes:bigint>").alias("_change"),
                        "metrics", "end_date", "days"))
    w = Window.partitionBy("unit_id").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("_change", ignorenulls=True).over(w)
    out = seq.withColumn("_last", last).where(F.col("_kind") == 1)
    return out.select(
        "unit_id", F.col("date").alias("start_date"), "end_date", "days", "metrics",
        F.col("_last.date").alias("last_change_date"),
        F.datediff("date", F.col("_last.date")).alias("gap_days"),
        F.col("_last.deploys").alias("deploys"),
        F.col("_last.config_changes").alias("config_changes"),
    )


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The long table with year, month, quarter, weekday, day name and weekend flag per row."""
    return _long(spark, root).withColumns(calendar_columns("date"))


__all__ = [
    "calendar_attributes",
    "cross_feed_coverage",
    "detect_metric_drop",
    "drops_with_ops_context",
    "event_lead_lag",
    "ewma_baseline",
    "incident_episodes",
    "kpi_ratios_daily",
    "metric_day_over_day",
    "metric_drops",
    "metric_forecast",
    "metric_trend_fit",
    "metric_wide_pivot",
    "monthly_calendar_rollup",
    "metric_outliers",
    "multi_metric_incidents",
    "ordered_series",
    "top_units_by_revenue_monthly",
    "trailing_baseline",
    "unit_metric_outliers",
    "weekday_seasonality",
    "weekly_rollup",
]
