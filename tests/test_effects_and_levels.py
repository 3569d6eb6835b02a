"""Event effects, the incident drill, nowcast totals and level shifts: reference SQL, and small made-up rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from metricmill.plans import  history, levels

from .conftest import  rows_of_spark
DAY = dt.date(2025, 12, 1)


def test_late_values_are_expected_to_come(spark):
    today, batches = dt.date(2025, 12, 31), []
    for age in range(35):  # half of each day's orders arrives at once, half a day later
        d = today - dt.timedelta(days=age)
        batches += [(1, d, "orders", 10.0, d, None), (2, d, "orders", 10.0, d + dt.timedelta(days=1), None)]
    versions = spark.createDataFrame(batches, "unit_id bigint, date date, metric_name string, value double, valid_from date, valid_to date")
    got = rows_of_spark(history.nowcast(versions, ["orders", "none"], today).where("age_days < 2").orderBy("age_days"))
    assert ("orders", today, 0, 10.0, 0.5, 20.0, 20.0) in got
    assert ("orders", today - dt.timedelta(days=1), 1, 20.0, 1.0, 20.0, 20.0) in got
    assert ("none", today, 0, 0.0, None, None, 0.0) in got


def _least(x: np.ndarray, penalty: float) -> tuple[float, int]:
    """Total and number of stretches of the best of all cuts."""
    found = []
    for k in range(len(x)):
        for inner in combinations(range(1, len(x)), k):
            parts = np.split(x, inner)
            found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 6), len(parts)))
    return min(found)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (40, 9)).astype(float)
    for penalty in (0.5, 2.0):
        last = levels.cut_series(x, penalty)
        for row, starts in zip(x, last):
            for length in (1, 6, 9):  # shorter series are the leading values
                bounds = [length]
                while bounds[-1] > 0:
                    bounds.append(int(starts[bounds[-1]]))
                parts = [row[a:b] for b, a in zip(bounds, bounds[1:])]
                total = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
                assert (round(total, 6), len(parts)) == _least(row[:length], penalty)


def test_an_incident_is_a_stretch_of_its_own(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(70)]
    weekend = lambda d: 20.0 if d.weekday() > 4 else 0.0
    wave = lambda i: float(i % 2)
    rows = [(1, d, "orders", 100 + weekend(d) + wave(i) - (60 if 30 <= i < 33 else 0)) for i, d in enumerate(days)]
    rows += [(1, d, "visits", 5.0) for d in days[:40]] + [(2, DAY, "orders", 7.0), (2, None, "orders", 1.0), (2, days[1], "orders", None)]
    values = spark.createDataFrame(rows, "unit_id bigint, date date, metric_name string, value double")
    got = {(r.unit_id, r.metric_name, r.start_date): r for r in levels.level_shifts(values).collect()}
    assert [(k[2], r.days) for k, r in sorted(got.items()) if k[:2] == (1, "orders")] == [(days[0], 30), (days[30], 3), (days[33], 37)]
    assert got[1, "orders", days[30]].end_date == days[32] and got[1, "orders", days[30]].deviation < -55
    assert (got[1, "visits", DAY].days, got[1, "visits", DAY].level, got[1, "visits", DAY].deviation) == (40, 5.0, 0.0)
    assert (got[2, "orders", DAY].days, got[2, "orders", DAY].level) == (1, 7.0)
    assert levels.level_shifts(values.limit(0)).isEmpty()
