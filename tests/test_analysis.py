"""Analytical jobs against the reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from metricmill.plans import analysis, analysis_sql

from .conftest import assert_same_rows, duck

CASES = [
    ("ordered_series", "ORDERED_SERIES_SQL"),
    ("trailing_baseline", "TRAILING_BASELINE_SQL"),
    ("detect_metric_drop", "DETECT_METRIC_DROP_SQL"),
    ("multi_metric_incidents", "MULTI_METRIC_INCIDENTS_SQL"),
    ("drops_with_ops_context", "DROPS_WITH_OPS_CONTEXT_SQL"),
    ("incident_episodes", "INCIDENT_EPISODES_SQL"),
    ("metric_day_over_day", "METRIC_DAY_OVER_DAY_SQL"),
    ("weekly_rollup", "WEEKLY_ROLLUP_SQL"),
    ("monthly_calendar_rollup", "MONTHLY_CALENDAR_ROLLUP_SQL"),
    ("kpi_ratios_daily", "KPI_RATIOS_DAILY_SQL"),
    ("cross_feed_coverage", "CROSS_FEED_COVERAGE_SQL"),
    ("metric_wide_pivot", "METRIC_WIDE_PIVOT_SQL"),
    ("top_units_by_revenue_monthly", "TOP_UNITS_BY_REVENUE_MONTHLY_SQL"),
    ("weekday_seasonality", "WEEKDAY_SEASONALITY_SQL"),
    ("metric_trend_fit", "METRIC_TREND_FIT_SQL"),
    ("calendar_attributes", "CALENDAR_ATTRIBUTES_SQL"),
    ("ewma_baseline", "EWMA_BASELINE_SQL"),
    ("event_lead_lag", "EVENT_LEAD_LAG_SQL"),
]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    df = getattr(analysis, name)(spark, root)
    assert_same_rows(df, con, getattr(analysis_sql, sql), digits=5)
