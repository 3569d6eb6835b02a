"""Bronze, silver and gold table jobs.

Each job takes a session and a raw root, builds its layer from the raw feeds,
replaces its table under the shared work folder and returns the table as
stored.  Bronze tables are partitioned by arrival date, silver tables by the
day the rows describe (so late rows are filed under their own day), gold
tables are unpartitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.typed import parse_rejects
from ..operators.reshape import union_all
from ..sources.raw import table_path
from ..sources.tables import files_per_partition, fresh_path, write_and_read
from ..specs import APP_PERFORMANCE, CUSTOMERS, FEEDS, MARKETING, OPS_EVENTS, SALES, WEB_TRAFFIC, FeedSpec
from .layers import Layers

BRONZE_PARTITION = ("ingestion_date",)
SILVER_PARTITION = ("date",)


def bronze_job(spark: SparkSession, root: str, feed: FeedSpec, out: str | None = None) -> DataFrame:
    """Type every raw row of a feed and replace its bronze table."""
    df = Layers(spark, root).bronze(feed)
    k = files_per_partition(spark, table_path(root, feed.raw_table))
    return write_and_read(df, out or fresh_path(spark, feed.bronze_table), BRONZE_PARTITION, k)


def silver_job(spark: SparkSession, root: str, feed: FeedSpec, out: str | None = None) -> DataFrame:
    """Clean a feed and replace its silver table, partitioned by event date."""
    df = Layers(spark, root).silver(feed)
    k = files_per_partition(spark, table_path(root, feed.raw_table))
    return write_and_read(df, out or fresh_path(spark, feed.silver_table), SILVER_PARTITION, k)


def fact_job(spark: SparkSession, root: str, feed: FeedSpec, out: str | None = None) -> DataFrame:
    """Build a feed's daily fact and replace its table."""
    df = Layers(spark, root).fact(feed)
    return write_and_read(df, out or fresh_path(spark, feed.fact))


def bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, SALES)


def bronze_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, WEB_TRAFFIC)


def bronze_app_performance(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, APP_PERFORMANCE)


def bronze_marketing(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, MARKETING)


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, CUSTOMERS)


def bronze_ops_events(spark: SparkSession, root: str) -> DataFrame:
    return bronze_job(spark, root, OPS_EVENTS)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, SALES)


def silver_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, WEB_TRAFFIC)


def silver_app_performance(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, APP_PERFORMANCE)


def silver_marketing(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, MARKETING)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, CUSTOMERS)


def silver_ops_events(spark: SparkSession, root: str) -> DataFrame:
    return silver_job(spark, root, OPS_EVENTS)


def fact_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, SALES)


def fact_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, WEB_TRAFFIC)


def fact_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, APP_PERFORMANCE)


def fact_marketing_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, MARKETING)


def fact_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, CUSTOMERS)


def fact_ops_events_daily(spark: SparkSession, root: str) -> DataFrame:
    return fact_job(spark, root, OPS_EVENTS)


def fact_metric_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The long metric table over all six feeds, written unpartitioned."""
    df = Layers(spark, root).metric_daily()
    return write_and_read(df, out or fresh_path(spark, "fact_metric_daily"))


def raw_parse_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine table of raw fields that are present but fail their typing rule."""
    layers = Layers(spark, root)
    df = union_all([parse_rejects(layers.raw(s), s) for s in FEEDS])
    return write_and_read(df, out or fresh_path(spark, "raw_parse_rejects"))


__all__ = [
    "bronze_app_performance",
    "bronze_customers",
    "bronze_job",
    "bronze_marketing",
    "bronze_ops_events",
    "bronze_sales",
    "bronze_web_traffic",
    "fact_customers_daily",
    "fact_job",
    "fact_marketing_daily",
    "fact_metric_daily",
    "fact_ops_events_daily",
    "fact_performance_daily",
    "fact_sales_daily",
    "fact_traffic_daily",
    "raw_parse_rejects",
    "silver_app_performance",
    "silver_customers",
    "silver_job",
    "silver_marketing",
    "silver_ops_events",
    "silver_sales",
    "silver_web_traffic",
]
