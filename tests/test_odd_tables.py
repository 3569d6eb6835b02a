"""The odd table set (NULLs, repeated rows, repeated keys) against the reference SQL."""

from __future__ import annotations

import os

import pytest

from metricmill.plans import analysis, analysis_sql, checks, checks_sql, medallion_sql, profiles
from metricmill.plans.layers import Layers
from metricmill.specs import FEEDS

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("spec", FEEDS, ids=[s.feed for s in FEEDS])
def test_silver_on_odd_rows(spark, odd_root, con, spec):
    assert_same_rows(Layers(spark, odd_root).silver(spec), con, medallion_sql.SILVER_SQL[spec.silver_table])


CASES = [
    (analysis.detect_metric_drop, analysis_sql.DETECT_METRIC_DROP_SQL),
    (analysis.incident_episodes, analysis_sql.INCIDENT_EPISODES_SQL),
    (analysis.kpi_ratios_daily, analysis_sql.KPI_RATIOS_DAILY_SQL),
    (checks.check_unique_key, checks_sql.CHECK_UNIQUE_KEY_SQL),
    (checks.landing_reconciliation, checks_sql.LANDING_RECONCILIATION_SQL),
    (profiles.duplicate_profile, checks_sql.DUPLICATE_PROFILE_SQL),
    (profiles.conflicting_duplicates, checks_sql.CONFLICTING_DUPLICATES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd_root, con, fn, sql):
    assert_same_rows(fn(spark, odd_root), con, sql, digits=5)
