"""Value history, drivers, incident impact and backtests: reference SQL, and small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from metricmill.plans import  history
from metricmill.specs import SALES


def _day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def test_history_of_a_corrected_day(spark):
    rows = [  # unit, date, orders, revenue, arrival, batch, file
        (1, _day(1), 5, None, _day(1), _day(1), 10),
        (1, _day(1), 5, 2.0, _day(2), _day(2), 11),  # revenue becomes known
        (1, _day(1), 9, 9.0, _day(1), _day(3), 12),  # an older arrival landed later doesn't count
        (1, _day(1), 6, 2.0, _day(4), _day(4), 14), (1, _day(1), 6, 2.0, _day(4), _day(4), 13),
        (1, None, 1, 1.0, _day(1), _day(1), 10),
    ]
    bronze = spark.createDataFrame(rows, "unit_id bigint, date date, orders int, revenue double, ingestion_date date, batch_date date, file_id bigint")
    got = {(r.metric_name, r.version, r.value, r.valid_from, r.valid_to, r.file_id) for r in history.value_versions(bronze, SALES).collect()}
    assert got == {("orders", 1, 5.0, _day(1), _day(4), 10), ("orders", 2, 6.0, _day(4), None, 13),
                   ("revenue", 1, None, _day(1), _day(2), 10), ("revenue", 2, 2.0, _day(2), None, 11)}
