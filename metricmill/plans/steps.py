"""Single pipeline steps as jobs over the given tables.

The medallion jobs chain these steps; here each one runs on its own over the
whole raw tables, so a step can be inspected, tested or reused in another
pipeline: typed CSV scans, the survivor rules, each flag and fill, the
reshaping into the long table, the date spine and its coverage check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import drop_missing as drop_missing_rows
from ..operators.cleaning import (
    fill_group_mean,
    fill_label as fill_label_rows,
    fill_zero as fill_zero_rows,
    flag_missing as flag_missing_rows,
    keep_latest,
    survivor_order,
)
from ..operators.reshape import category_metrics, event_fact, select_metric, to_metrics, union_all
from ..operators.typed import bronze_schema, type_feed
from ..sources.landing import land_batches, read_landed
from ..sources.raw import table_path
from ..sources.tables import files_per_partition, fresh_path, write_and_read
from ..specs import DAILY_FEEDS, FILL_MEAN, OPS_EVENTS, SALES
from .layers import Layers, date_spine as spine_between, dim_date as dim_date_between


def scan_csv_typed(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales landed as CSV batch folders and read back typed with the declared schema."""
    landing_root = fresh_path(spark, "landing")
    land_batches(Layers(spark, root).raw(SALES), landing_root, SALES, files_per_partition(spark, table_path(root, SALES.raw_table)))
    return type_feed(read_landed(spark, landing_root, SALES), SALES)


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales written by arrival date and read back by partition discovery alone."""
    path = fresh_path(spark, "bronze_sales")
    write_and_read(Layers(spark, root).bronze(SALES), path, ["ingestion_date"], files_per_partition(spark, table_path(root, SALES.raw_table)))
    cols = [c.strip().split(" ")[0] for c in bronze_schema(SALES).split(",")]
    return spark.read.parquet(path).select(*cols)


def _sales_survivors(spark: SparkSession, root: str) -> DataFrame:
    kept = keep_latest(Layers(spark, root).bronze(SALES), SALES.key, survivor_order(SALES))
    return kept.select("unit_id", "date", *SALES.measure_names)


def dedup_by_date(spark: SparkSession, root: str) -> DataFrame:
    """One sales row per unit and day: latest arrival, then latest batch, then larger values."""
    return _sales_survivors(spark, root)


def dedup_by_event_id(spark: SparkSession, root: str) -> DataFrame:
    """One event row per event id, re-sends removed, values as sent."""
    kept = keep_latest(Layers(spark, root).bronze(OPS_EVENTS), OPS_EVENTS.key, survivor_order(OPS_EVENTS))
    return kept.select("event_id", "unit_id", "date", "event_type", "event_count")


def flag_missing(spark: SparkSession, root: str) -> DataFrame:
    """Sales survivors with orders_was_missing and revenue_was_missing, nothing filled."""
    return flag_missing_rows(_sales_survivors(spark, root), SALES.measure_names)


def fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Sales survivors with missing orders set to 0; revenue untouched."""
    return fill_zero_rows(_sales_survivors(spark, root), ["orders"])


def fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sales survivors with missing revenue set to the unit's mean revenue; orders untouched."""
    return fill_group_mean(_sales_survivors(spark, root), ["revenue"])


def fill_label(spark: SparkSession, root: str) -> DataFrame:
    """Event survivors with a missing event_type labelled 'unknown'; counts untouched."""
    return fill_label_rows(dedup_by_event_id(spark, root), "event_type", "unknown")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales rows carrying both measures."""
    return drop_missing_rows(Layers(spark, root).bronze(SALES), SALES.measure_names)


def drop_arrival_column(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales rows without the arrival date column."""
    return Layers(spark, root).bronze(SALES).drop("ingestion_date")


def column_means(spark: SparkSession, root: str) -> DataFrame:
    """The fill values: per daily feed, unit and mean-filled measure, the mean over kept rows.

    ``mean_value`` is NULL for a unit with no value, which then stays unfilled.
    """
    layers = Layers(spark, root)
    frames = []
    for s in DAILY_FEEDS:
        names = [m.name for m in s.measures if m.fill == FILL_MEAN]
        if not names:
            continue
        kept = keep_latest(layers.bronze(s), s.key, survivor_order(s))
        long = kept.select("unit_id", *names).unpivot(["unit_id"], names, "measure", "v")
        frames.append(long.groupBy("unit_id", "measure").agg(
            F.count("v").alias("present"), F.avg("v").alias("mean_value"))
            .select(F.lit(s.feed).alias("feed"), "unit_id", "measure", "present", "mean_value"))
    return union_all(frames)


def project_measures(spark: SparkSession, root: str) -> DataFrame:
    """Key and measures of cleaned sales, flags left out."""
    return Layers(spark, root).fact(SALES)


def sum_by_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Sum of event counts per unit, day and event type over the cleaned events."""
    return event_fact(Layers(spark, root).silver(OPS_EVENTS))


def measures_to_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The five daily facts as long rows under their metric names, NULL values kept."""
    layers = Layers(spark, root)
    return union_all([to_metrics(layers.fact(s), s.metrics) for s in DAILY_FEEDS])


def categories_to_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The event fact as long rows, one metric per event type."""
    fact = Layers(spark, root).fact(OPS_EVENTS)
    return category_metrics(fact, OPS_EVENTS.category, OPS_EVENTS.category_value, OPS_EVENTS.metric_prefix)


def union_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All long frames in one table (the long metric table, not written)."""
    return Layers(spark, root).metric_daily()


def filter_metric(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    """Rows of one metric from the long table, NULL dates included."""
    return select_metric(Layers(spark, root).metric_daily(), metric)


def _described_range(spark: SparkSession, root: str) -> tuple:
    """First and last day the daily feeds describe (bounds of the calendar to build)."""
    layers = Layers(spark, root)
    days = union_all([layers.bronze(s).select("date") for s in DAILY_FEEDS])
    return days.agg(F.min("date"), F.max("date")).first()


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every date from the first to the last day the feeds describe, both included."""
    lo, hi = _described_range(spark, root)
    return spine_between(spark, lo, hi)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension over the days the feeds describe, written unpartitioned."""
    lo, hi = _described_range(spark, root)
    return write_and_read(dim_date_between(spark, lo, hi), fresh_path(spark, "dim_date"))


def check_calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension has exactly one row per day of its range."""
    dim = dim_date(spark, root)
    s = dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return s.select("first_date", "last_date", "row_count", "distinct_dates", expected.alias("expected_days"),
                    ((F.col("row_count") == expected) & (F.col("distinct_dates") == expected)).alias("passed"))


__all__ = [
    "categories_to_metrics",
    "check_calendar_coverage",
    "column_means",
    "date_spine",
    "dedup_by_date",
    "dedup_by_event_id",
    "dim_date",
    "drop_arrival_column",
    "drop_missing",
    "fill_label",
    "fill_mean",
    "fill_zero",
    "filter_metric",
    "flag_missing",
    "measures_to_metrics",
    "project_measures",
    "scan_csv_typed",
    "scan_parquet",
    "sum_by_day_and_type",
    "union_metrics",
]
