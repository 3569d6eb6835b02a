"""Monitoring profiles of the feeds: ranges, lateness, duplicates, gaps and freshness.

Every profile is a grouped aggregation over the typed or cleaned tables, so
its partial step runs before the shuffle and a heavy unit or a hot key is
reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.parsing import rejected, trimmed
from ..operators.reshape import union_all, union_apart
from ..operators.typed import typed_column, typed_fields
from ..sources.raw import read_landing_log, read_raw
from ..specs import DAILY_FEEDS, FEEDS, KNOWN_EVENT_TYPES, OPS_EVENTS, FeedSpec
from .layers import layers_for


def _numeric_measures(s: FeedSpec) -> list[str]:
    return [m.name for m in s.typed_measures]


def measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and measure: rows, NULLs, min, max and mean of the typed values.

    Each bronze table is scanned once: the measures are unpivoted into
    ``(measure, value)`` pairs and aggregated together.
    """
    layers = layers_for(spark, root)
    frames = []
    for s in FEEDS:
        cols = _numeric_measures(s)
        long = layers.bronze(s).select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
            [], cols, "measure", "v")
        frames.append(long.groupBy("measure").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
            F.avg("v").alias("mean_value"),
        ).select(F.lit(s.feed).alias("feed"), "measure", "row_count", "null_count",
                 "min_value", "max_value", "mean_value"))
    return union_all(frames)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and days between the day described and the day reported."""
    layers = layers_for(spark, root)
    frames = [
        layers.bronze(s).groupBy(F.datediff("ingestion_date", "date").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(s.feed).alias("feed"), "lag_days", "row_count")
        for s in FEEDS
    ]
    return union_all(frames)


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: keys sent more than once, extra rows, and extra rows identical in every column."""
    layers = layers_for(spark, root)
    frames = []
    for s in FEEDS:
        b = layers.bronze(s)
        per_key = b.groupBy(*s.key).agg(F.count(F.lit(1)).alias("_n"))
        keys = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("key_count"),
            F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        )
        distinct_rows = b.distinct().agg(F.count(F.lit(1)).alias("_distinct")).scalar()
        frames.append(keys.select(
            F.lit(s.feed).alias("feed"), "row_count", "key_count", "repeated_keys",
            (F.col("row_count") - F.col("key_count")).alias("extra_rows"),
            (F.col("row_count") - distinct_rows).alias("identical_extra_rows"),
        ))
    return union_all(frames)


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Unit-days sent with disagreeing measures (corrections), with their number of versions."""
    layers = layers_for(spark, root)
    frames = []
    for s in DAILY_FEEDS:
        b = layers.bronze(s).where(F.col("date").isNotNull())
        version = F.struct(*[F.col(c) for c in s.measure_names])
        per_key = b.groupBy("unit_id", "date").agg(
            F.count_distinct(version).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ingestion_date").alias("first_arrival"),
            F.max("ingestion_date").alias("last_arrival"),
        )
        frames.append(per_key.where(F.col("versions") >= 2).select(
            F.lit(s.feed).alias("feed"), "unit_id", "date", "versions", "rows", "first_arrival", "last_arrival"))
    return union_apart(frames)


def imputation_share(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, unit and measure: rows, filled rows and the filled share."""
    layers = layers_for(spark, root)
    frames = []
    for s in DAILY_FEEDS:
        names = [m.name for m in s.flagged]
        flags = layers.silver(s).select("unit_id", *[F.col(f"{n}_was_missing").alias(n) for n in names])
        long = flags.unpivot(["unit_id"], names, "measure", "filled_flag")
        frames.append(long.groupBy("unit_id", "measure").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("filled_flag").alias("filled"),
        ).select(F.lit(s.feed).alias("feed"), "unit_id", "measure", "rows", "filled",
                 (F.col("filled") / F.col("rows")).alias("filled_share")))
    return union_apart(frames)


def missing_unit_days(spark: SparkSession, root: str) -> DataFrame:
    """Days a unit never reported, between its first and last reported day, per daily feed.

    Each reported day is compared with the unit's next reported day; only the
    gap between them is generated, so the work grows with the missing days,
    not with units times calendar.
    """
    layers = layers_for(spark, root)
    frames = []
    w = Window.partitionBy("unit_id").orderBy("date")
    for s in DAILY_FEEDS:
        days = layers.silver(s).where(F.col("date").isNotNull()).select("unit_id", "date")
        nxt = days.withColumn("_next", F.lead("date").over(w)).where(F.datediff("_next", "date") > 1)
        gaps = nxt.select("unit_id", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))
        frames.append(gaps.select(F.lit(s.feed).alias("feed"), "unit_id", "date"))
    return union_apart(frames)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and unit: latest day described, latest arrival, latest batch and largest lag."""
    layers = layers_for(spark, root)
    frames = [
        layers.bronze(s).groupBy("unit_id").agg(
            F.max("date").alias("latest_date"),
            F.max("ingestion_date").alias("latest_arrival"),
            F.max("batch_date").alias("latest_batch"),
            F.max(F.datediff("ingestion_date", "date")).cast("int").alias("max_lag_days"),
        ).select(F.lit(s.feed).alias("feed"), "unit_id", "latest_date", "latest_arrival", "latest_batch",
                 "max_lag_days")
        for s in FEEDS
    ]
    return union_apart(frames)


def unexpected_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event type values outside the known four (compared exactly), with rows, events and units."""
    b = layers_for(spark, root).bronze(OPS_EVENTS)
    odd = b.where(F.col("event_type").isNull() | ~F.col("event_type").isin(*KNOWN_EVENT_TYPES))
    return odd.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("unit_id").alias("units"),
    )


def event_type_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, month and event type: events and their share of the unit's events that month."""
    ev = layers_for(spark, root).silver(OPS_EVENTS).where(F.col("date").isNotNull())
    counts = ev.groupBy("unit_id", month_start("date").alias("month"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("unit_id", "month")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(w))


def feed_completeness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per daily feed and day: units active, reporting, and reporting every measure unfilled.

    A unit is active on the days from its first to its last reported day.
    Active counts come from +1/-1 events at each unit's span ends summed in
    date order over a per-feed day spine, so the work grows with units plus
    days, not units times days.  coverage = reporting / active and
    complete_share = complete / active.
    """
    layers = layers_for(spark, root)
    frames = []
    for s in DAILY_FEEDS:
        rows = layers.silver(s).where(F.col("date").isNotNull())
        no_fill = F.lit(True)
        for m in s.flagged:
            no_fill = no_fill & ~F.col(f"{m.name}_was_missing")
        per_day = rows.groupBy("date").agg(
            F.count(F.lit(1)).alias("reporting_units"), F.count_if(no_fill).alias("complete_units"))
        spans = rows.groupBy("unit_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        deltas = spans.select(F.col("lo").alias("date"), F.lit(1).alias("d")).unionByName(
            spans.select(F.date_add("hi", 1).alias("date"), F.lit(-1).alias("d"))
        ).groupBy("date").agg(F.sum("d").alias("d"))
        spine = spans.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
            F.explode(F.sequence("lo", "hi")).alias("date"))
        w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
        # One row per day of the feed's span: bounded by the calendar.
        active = spine.join(deltas, "date", "left").withColumn(
            "active_units", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint")).drop("d")
        out = active.join(per_day, "date", "left").select(
            F.lit(s.feed).alias("feed"), "date", "active_units",
            F.coalesce("reporting_units", F.lit(0)).alias("reporting_units"),
            F.coalesce("complete_units", F.lit(0)).alias("complete_units"),
        )
        frames.append(out.withColumns({
            "coverage": F.col("reporting_units") / F.col("active_units"),
            "complete_share": F.col("complete_units") / F.col("active_units"),
        }))
    return union_all(frames)


def sender_quality_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each sender shard delivered late, repeated, incomplete or unreadable, by feed and month of landing.

    A row belongs to the shard that its file's latest landing names; shard_id is
    NULL for files that aren't logged.  Needs the raw tables.
    """
    log = read_landing_log(spark, root).groupBy("file_id").agg(F.max_by("shard_id", "landed_at").alias("shard_id"))
    frames = []
    for s in FEEDS:
        measures = _numeric_measures(s)
        typed = {c: typed_column(s, c) for c in s.raw_columns()}
        rows = read_raw(spark, root, s).select(
            "file_id", F.trunc("batch_date", "month").alias("month"), F.struct(*[typed[c].alias(c) for c in s.key]).alias("key"),
            (typed["ingestion_date"] > typed["date"]).alias("late"),
            sum(trimmed(c).isNull().cast("int") for c in measures).alias("missing"),
            sum(rejected(c, typed[c]).cast("int") for c in typed_fields(s)).alias("rejected"))
        # Rows are added up by file and key first, so one often repeated key doesn't burden one task.
        per_key = rows.groupBy("file_id", "month", "key").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"), F.sum("missing").alias("missing"), F.sum("rejected").alias("rejected"))
        per_key = per_key.join(log, "file_id", "left").groupBy("shard_id", "month", "key").agg(*[F.sum(c).alias(c) for c in ("n", "late", "missing", "rejected")])
        frames.append(per_key.groupBy("shard_id", "month").agg(
            F.sum("n").alias("row_count"), (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"), F.sum("late").alias("late_rows"),
            F.sum("missing").alias("missing_values"), F.sum("rejected").alias("rejected_values")).select(
            F.lit(s.feed).alias("feed"), "shard_id", "month", "row_count", "extra_rows", "late_rows", "missing_values", "rejected_values"))
    return union_all(frames)


__all__ = [
    "conflicting_duplicates",
    "feed_completeness_daily",
    "duplicate_profile",
    "event_type_mix_monthly",
    "feed_freshness",
    "imputation_share",
    "late_arrival_profile",
    "measure_profile",
    "missing_unit_days",
    "sender_quality_monthly",
    "unexpected_event_types",
]
