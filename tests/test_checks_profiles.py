"""Quality checks, profiles, fault injection and sketches against the reference SQL."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from metricmill.operators.reshape import union_apart
from metricmill.plans import checks, profiles, sketches

from .conftest import duck, rows_of_duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_check_non_empty_covers_twenty_tables(spark, root):
    rows = checks.check_non_empty(spark, root).collect()
    assert len(rows) == 20
    assert all(r.passed and r.row_count > 0 for r in rows)


def test_check_schema_passes_on_produced_tables(spark, root):
    rows = checks.check_schema(spark, root).collect()
    failed = [r for r in rows if not r.passed]
    assert not failed, failed
    assert sum(1 for r in rows if r.expected_type == "absent") == 6


def test_quantiles_within_rank_bound(spark, root, con):
    from metricmill.plans.medallion_sql import METRIC_LAYERS_SQL

    got = {r.metric_name: r for r in sketches.approx_metric_quantiles(spark, root).collect()}
    values = rows_of_duck(con, METRIC_LAYERS_SQL + "SELECT metric_name, list_sort(list(value)) FROM fact_metric_daily "
                          "WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY metric_name")
    assert set(got) == {m for m, _ in values}
    for metric, vals in values:
        row, n = got[metric], len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            # Filled means may differ in their last bits between the two engines.
            below, upto = bisect_left(vals, v - 1e-9 * abs(v)), bisect_right(vals, v + 1e-9 * abs(v))
            assert below - 0.01 * n - 1 <= q * n <= upto + 1 + 0.01 * n, (metric, q, v)


def test_distinct_events_within_five_percent(spark, root, con):
    from metricmill.plans.medallion_sql import with_layers
    from metricmill.specs import OPS_EVENTS

    exact = dict(rows_of_duck(con, with_layers((OPS_EVENTS,)) + "SELECT date, count(DISTINCT event_id) FROM bronze_ops_events "
                 "WHERE date IS NOT NULL AND event_id IS NOT NULL GROUP BY date"))
    got = sketches.approx_distinct_events_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.distinct_events - exact[r.date]) <= 0.05 * exact[r.date]


def test_inputs_of_a_union_keep_their_own_tasks(spark):
    frames = [spark.range(100).repartition(4, "id").selectExpr("id", "id + 1 AS next") for _ in range(3)]
    both = union_apart(frames)
    assert both.rdd.getNumPartitions() == 12 and both.count() == 300


@pytest.mark.parametrize("job", [profiles.conflicting_duplicates, profiles.missing_unit_days], ids=lambda j: j.__name__)
def test_feeds_are_profiled_in_separate_tasks(spark, small_root, job):
    plan = job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Coalesce ") == 5
