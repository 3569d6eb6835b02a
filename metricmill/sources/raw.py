"""Raw feed tables as landed.

A raw root is a folder holding one Parquet table per feed (``raw_sales``,
``raw_web_traffic``, ...) plus ``landing_log``.  Every body field is text as
the sender wrote it; ``unit_id``, ``batch_date`` and ``file_id`` come from the
landing envelope.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import FeedSpec, spec

LANDING_LOG = "landing_log"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(
    spark: SparkSession,
    root: str,
    feed: FeedSpec | str,
    batch_upto: date | str | None = None,
) -> DataFrame:
    """One feed's raw rows, columns bound by position to the feed's declared order.

    ``batch_upto`` keeps batches landed on or before that date; the filter
    reaches the Parquet scan.
    """
    s = feed if isinstance(feed, FeedSpec) else spec(feed)
    df = spark.read.parquet(table_path(root, s.raw_table))
    df = df.toDF(*s.raw_columns())
    if batch_upto is not None:
        df = df.where(F.col("batch_date") <= F.lit(batch_upto).cast("date"))
    return df


def read_landing_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, LANDING_LOG))


__all__ = ["LANDING_LOG", "read_landing_log", "read_raw", "table_path"]
