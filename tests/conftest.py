"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "raw_sales",
    "raw_web_traffic",
    "raw_app_performance",
    "raw_marketing",
    "raw_customers",
    "raw_ops_events",
    "landing_log",
)


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="metricmill-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("metricmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    return tuple(_plain(x) for x in v) if isinstance(v, (list, tuple)) else v


def _order(row: tuple):
    """Rows sort by everything exact first, so that numbers which differ in their last bits don't change the order."""
    return repr([v for v in row if not isinstance(v, float)]), [v if v == v else math.inf for v in row if isinstance(v, float)]


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0**-digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((_plain(tuple(r)) for r in df.collect()), key=_order)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((_plain(r) for r in con.execute(sql).fetchall()), key=_order)


def assert_close(got: list[tuple], want: list[tuple], digits: int = 6):
    """The same rows, with numbers within a relative 1e-9 or ``digits`` decimals."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, digits), f"first difference: {g} vs {w}"


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    assert_close(rows_of_spark(spark_df), rows_of_duck(con, sql), digits)
