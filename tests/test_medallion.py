"""Bronze, silver and gold jobs against the reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from metricmill.plans import medallion
from metricmill.plans.medallion_sql import BRONZE_SQL, FACT_METRIC_DAILY_SQL, FACT_SQL, RAW_PARSE_REJECTS_SQL, SILVER_SQL
from metricmill.specs import FEEDS

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("feed", [s.feed for s in FEEDS])
def test_bronze_matches_sql(spark, root, con, feed):
    df = getattr(medallion, f"bronze_{feed}")(spark, root)
    assert_same_rows(df, con, BRONZE_SQL[f"bronze_{feed}"])


@pytest.mark.parametrize("feed", [s.feed for s in FEEDS])
def test_silver_matches_sql(spark, root, con, feed):
    df = getattr(medallion, f"silver_{feed}")(spark, root)
    assert "ingestion_date" not in df.columns
    assert_same_rows(df, con, SILVER_SQL[f"silver_{feed}"])


@pytest.mark.parametrize("spec", FEEDS, ids=[s.feed for s in FEEDS])
def test_fact_matches_sql(spark, root, con, spec):
    name = spec.fact
    df = getattr(medallion, name)(spark, root)
    assert_same_rows(df, con, FACT_SQL[name])


def test_fact_metric_daily_matches_sql(spark, root, con):
    df = medallion.fact_metric_daily(spark, root)
    assert df.columns == ["unit_id", "date", "metric_name", "value"]
    assert_same_rows(df, con, FACT_METRIC_DAILY_SQL)


def test_raw_parse_rejects_matches_sql(spark, root, con):
    df = medallion.raw_parse_rejects(spark, root)
    assert_same_rows(df, con, RAW_PARSE_REJECTS_SQL)
