"""Single pipeline steps against the reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from metricmill.plans import steps, steps_sql

from .conftest import assert_same_rows, duck

NAMES = ["scan_csv_typed", "scan_parquet", "dedup_by_date", "dedup_by_event_id", "flag_missing", "fill_zero",
         "fill_mean", "fill_label", "drop_missing", "drop_arrival_column", "column_means", "project_measures",
         "sum_by_day_and_type", "measures_to_metrics", "categories_to_metrics", "union_metrics", "filter_metric",
         "date_spine", "dim_date", "check_calendar_coverage"]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_step_matches_sql(spark, root, con, name):
    assert_same_rows(getattr(steps, name)(spark, root), con, getattr(steps_sql, f"{name.upper()}_SQL"), digits=5)
