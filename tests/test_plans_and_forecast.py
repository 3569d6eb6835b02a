"""Plan shape checks over the jobs, and the forecast against a brute-force computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from metricmill.operators import series
from metricmill.operators.reshape import category_metrics
from metricmill.plans import analysis, checks


def test_top_units_limit_runs_before_the_shuffle(spark, small_root):
    plan = analysis.top_units_by_revenue_monthly(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_forecast_matches_brute_force(spark):
    # A made-up series: a linear trend with a weekly pattern and one gap.
    start = dt.date(2025, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(60) if i != 17]
    weekly = {1: 0.8, 2: 1.0, 3: 1.1, 4: 1.05, 5: 1.0, 6: 0.95, 7: 0.9}
    rows = [(7, d, "m", (50.0 + 1.5 * (d - start).days) * weekly[(d.isoweekday() % 7) + 1]) for d in days]
    long = spark.createDataFrame(rows, "unit_id bigint, date date, metric_name string, value double")
    got = {r.date: r.forecast for r in series.forecast(long, horizon=14, origin=start).collect()}

    pdf = pd.DataFrame(rows, columns=["unit_id", "date", "metric_name", "value"])
    x = np.array([(d - start).days for d in pdf.date], dtype=float)
    slope, intercept = np.polyfit(x, pdf.value.to_numpy(), 1)
    pdf["dow"] = [(d.isoweekday() % 7) + 1 for d in pdf.date]
    factor = pdf.groupby("dow").value.mean() / pdf.value.mean()
    last = max(days)
    assert len(got) == 14
    for step in range(1, 15):
        d = last + dt.timedelta(days=step)
        want = (intercept + slope * (d - start).days) * factor[(d.isoweekday() % 7) + 1]
        assert got[d] == pytest.approx(want, rel=1e-9)


def test_outliers_flag_only_units_far_from_the_day_median(spark):
    # Made-up values: 41 units near 100 each day, one unit at 1000 on one day.
    rows = [(u, dt.date(2025, 3, d), "m", 100.0 + (u % 5) - 2) for u in range(41) for d in (1, 2)]
    rows.append((99, dt.date(2025, 3, 2), "m", 1000.0))
    rows.append((98, dt.date(2025, 3, 1), "m", None))
    long = spark.createDataFrame(rows, "unit_id bigint, date date, metric_name string, value double")
    got = analysis.metric_outliers(long).collect()
    assert [(r.unit_id, r.date) for r in got] == [(99, dt.date(2025, 3, 2))]
    r = got[0]
    assert r.median == 100.0 and r.units == 42
    assert r.robust_z == pytest.approx(0.6745 * (1000.0 - r.median) / r.mad)


def test_outliers_are_consistent_with_their_statistics(spark, small_root):
    out = analysis.unit_metric_outliers(spark, small_root).collect()
    assert out, "the tables carry units far from their peers"
    for r in out:
        assert r.mad > 0 and abs(0.6745 * (r.value - r.median) / r.mad) > 3.5


def test_forecast_beats_recent_mean_on_held_out_days(spark, root):
    from pyspark.sql import functions as F

    from metricmill.plans.layers import Layers

    long = Layers(spark, root).metric_daily().where(
        F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.col("metric_name").startswith("ops_events_"))
    cut = dt.date(2025, 10, 1)
    train = long.where(F.col("date") <= F.lit(cut))
    held = long.where((F.col("date") > F.lit(cut)) & (F.col("date") <= F.lit(cut + dt.timedelta(days=14))))
    keys = ["unit_id", "metric_name"]
    fc = series.forecast(train, horizon=14).select(*keys, "date", "forecast")
    recent = train.where(F.col("date") > F.lit(cut - dt.timedelta(days=28))).groupBy(*keys).agg(
        F.avg("value").alias("recent_mean"))
    j = held.join(fc, [*keys, "date"]).join(recent, keys)
    err = j.agg(F.sum(F.abs(F.col("forecast") - F.col("value"))).alias("f"),
                F.sum(F.abs(F.col("recent_mean") - F.col("value"))).alias("m")).first()
    assert err.f < err.m


def test_event_forecast_beats_recent_mean_on_held_out_days(spark, root):
    from pyspark.sql import functions as F

    from metricmill.plans.layers import Layers
    from metricmill.specs import OPS_EVENTS

    counts = category_metrics(Layers(spark, root).fact(OPS_EVENTS), OPS_EVENTS.category, OPS_EVENTS.category_value,
                              OPS_EVENTS.metric_prefix).where("date is not null").cache()
    cut = dt.date(2025, 10, 1)
    keys = ["unit_id", "metric_name"]
    train = counts.where(F.col("date") <= F.lit(cut))
    recent = train.where(F.col("date") > F.lit(cut - dt.timedelta(days=28))).groupBy(*keys).agg(
        (F.sum("value") / 28).alias("recent"))
    j = (series.count_forecast(train, cut).join(recent, keys, "left")
         .join(counts.select(*keys, "date", "value"), [*keys, "date"], "left").fillna(0.0, ["value", "recent"]))
    err = j.agg(F.sum(F.pow(F.col("forecast") - F.col("value"), 2)).alias("f"),
                F.sum(F.pow(F.col("recent") - F.col("value"), 2)).alias("m")).first()
    assert err.f < err.m


def test_forecast_starts_after_the_data(spark, small_root):
    out = analysis.metric_forecast(spark, small_root).select("metric_name", "date").distinct().collect()
    assert min(r["date"] for r in out) == dt.date(2026, 1, 1)
    assert any(r["metric_name"].startswith("ops_events_") for r in out)


def test_forecast_reads_each_feed_once(spark, small_root):
    plan = analysis.metric_forecast(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6 and "Join" not in plan


def test_clipping_uses_exact_medians_of_even_and_odd_series(spark):
    # Made-up series: medians 2.5 and 3, median deviations 1 and 1, one spike in each.
    values = {1: [1.0, 2.0, 3.0, 900.0], 2: [1.0, 2.0, 3.0, 4.0, -900.0, 3.0, 5.0]}
    rows = [(u, dt.date(2025, 1, 1 + i), "m", v) for u, vs in values.items() for i, v in enumerate(vs)]
    long = spark.createDataFrame(rows, "unit_id bigint, date date, metric_name string, value double")
    got = {(r.unit_id, r.date): r.value for r in series.winsorize(long, 5.0).collect()}
    for unit, vs in values.items():
        med = np.median(vs)
        band = 5 * 1.4826 * np.median(np.abs(np.array(vs) - med))
        for i, v in enumerate(vs):
            assert got[unit, dt.date(2025, 1, 1 + i)] == pytest.approx(min(max(v, med - band), med + band), rel=1e-12)


def test_outliers_do_not_shuffle_the_metrics(spark, small_root):
    plan = analysis.unit_metric_outliers(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_drops_are_not_repeated_for_their_context_days(spark, small_root):
    plan = analysis.drops_with_ops_context(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "ratio_to_baseline" in line]
