"""Landing, batch-by-batch bronze, silver restatement, full refresh and restatement diff."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from metricmill.operators.cleaning import clean
from metricmill.operators.typed import type_feed
from metricmill.plans.medallion_sql import BRONZE_SQL, FACT_METRIC_DAILY_SQL, SILVER_SQL
from metricmill.plans.layers import StoredLayers
from metricmill.sources.raw import read_raw
from metricmill.sources.tables import rename
from metricmill.specs import FEEDS, SALES

from .conftest import  duck, rows_of_spark


@pytest.fixture(scope="module")
def con(small_root):
    return duck(small_root)


@pytest.fixture
def few_units(spark, small_root, tmp_path):
    """A copy of the raw tables with one unit's first week, which a test may add to."""
    root = str(tmp_path / "raw")
    unit = read_raw(spark, small_root, SALES).agg(F.min("unit_id")).first()[0]
    for s in FEEDS:
        rows = spark.read.parquet(f"{small_root}/{s.raw_table}.parquet").where((F.col("unit_id") == unit) & (F.col("batch_date") <= "2025-01-08"))
        rows.coalesce(1).write.parquet(f"{root}/{s.raw_table}.parquet")
    return root


def _long(spark, paths):
    return rows_of_spark(spark.read.parquet(paths["fact_metric_daily"]))


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_are_dealt_once_for_repeats_and_means(spark, small_root):
    assert _shuffles(clean(type_feed(read_raw(spark, small_root, SALES), SALES), SALES)) == 1


def _tables(spark, out):
    return {name: rows_of_spark(df) for name, df in StoredLayers(spark, out).tables().items()}
