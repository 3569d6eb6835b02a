"""Operators on small hand-built rows with worked-out answers, odd rows included.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from metricmill.functions.calendar import calendar_columns
from metricmill.functions.parsing import parse_date, parse_double, parse_int
from metricmill.operators import series
from metricmill.operators.cleaning import clean, keep_latest
from metricmill.operators.typed import type_feed
from metricmill.plans import checks, medallion
from metricmill.plans.layers import Layers, date_spine
from metricmill.specs import OPS_EVENTS, SALES

D = dt.date


def _raw_root(spark, tmp_path, tables: dict[str, tuple[list[tuple], str]]) -> str:
    """Write made-up raw tables as Parquet under a fresh root and return it."""
    root = str(tmp_path / "raw")
    empty = {
        "raw_sales": "unit_id bigint, date string, orders string, revenue string, ingestion_date string, "
                     "batch_date date, file_id bigint",
        "raw_web_traffic": "unit_id bigint, date string, visits string, unique_visitors string, "
                           "ingestion_date string, batch_date date, file_id bigint",
        "raw_app_performance": "unit_id bigint, date string, avg_response_time_ms string, error_rate_pct string, "
                               "ingestion_date string, batch_date date, file_id bigint",
        "raw_marketing": "unit_id bigint, date string, spend string, ingestion_date string, batch_date date, "
                         "file_id bigint",
        "raw_customers": "unit_id bigint, date string, new_customers string, churned_customers string, "
                         "ingestion_date string, batch_date date, file_id bigint",
        "raw_ops_events": "event_id string, unit_id bigint, date string, event_type string, event_count string, "
                          "ingestion_date string, batch_date date, file_id bigint",
    }
    for name, ddl in empty.items():
        rows, _ = tables.get(name, ([], ddl))
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


SALES_ROWS = [
    (1, "2025-01-01", "10.0", "100.0", "2025-01-01", D(2025, 1, 1), 1),
    (1, "2025-01-02", "", "400.0", "2025-01-02", D(2025, 1, 2), 2),
    (1, "2025-01-02", "", "400.0", "2025-01-05", D(2025, 1, 5), 5),
    (1, "2025-01-03", "30", None, "2025-01-03", D(2025, 1, 3), 3),
    (1, "2025-01-04", "40", "100.0", "2025-01-06", D(2025, 1, 6), 6),
]
EVENT_ROWS = [
    ("evt-000001", 1, "2025-01-01", "deploy", "1.0", "2025-01-01", D(2025, 1, 1), 1),
    ("evt-000002", 1, "2025-01-01", "deploy", "1", "2025-01-01", D(2025, 1, 1), 1),
    ("evt-000002", 1, "2025-01-01", "deploy", "1", "2025-01-04", D(2025, 1, 4), 4),
    ("evt-000003", 1, "2025-01-02", "", "1", "2025-01-02", D(2025, 1, 2), 2),
    ("evt-000004", 1, "2025-01-04", "incident", "", "2025-01-04", D(2025, 1, 4), 4),
]


@pytest.fixture()
def fixture_root(spark, tmp_path):
    return _raw_root(spark, tmp_path, {"raw_sales": (SALES_ROWS, None), "raw_ops_events": (EVENT_ROWS, None)})


def test_typing_rules(spark):
    # Made-up raw field values covering each typing rule.
    values = [" 42 ", "512.0", "7.5", "1e2", "3000000000", "٣", "+5", "abc", "", "\t7\t", "NaN", "inf",
              "1,234.50", "1e999", "-0.5", "2025-02-30", "2025-3-4", "2025/03/04", "04.03.2025", "2025-12-31",
              " 42", "512.", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: (r.i, r.d, r.dt) for r in df.select("s", parse_int("s").alias("i"), parse_double("s").alias("d"),
                                                    parse_date("s").alias("dt")).collect()}
    assert got[" 42 "] == (42, 42.0, None)
    assert got["512.0"] == (512, 512.0, None)
    assert got["7.5"] == (None, 7.5, None)
    assert got["1e2"] == (None, 100.0, None)
    assert got["3000000000"] == (None, 3e9, None)
    assert got["٣"] == (None, None, None)
    assert got["+5"] == (5, 5.0, None)
    assert got["abc"] == (None, None, None)
    assert got[""] == (None, None, None)
    assert got["\t7\t"] == (7, 7.0, None)
    for junk in ("NaN", "inf", "1,234.50", "1e999", " 42"):
        assert got[junk][:2] == (None, None), junk
    assert got["-0.5"] == (None, -0.5, None)
    for bad_date in ("2025-02-30", "2025-3-4", "2025/03/04", "04.03.2025"):
        assert got[bad_date][2] is None, bad_date
    assert got["2025-12-31"][2] == D(2025, 12, 31)
    assert got["512."] == (512, 512.0, None)
    assert got[None] == (None, None, None)


def test_line_break_is_no_padding(spark):
    df = spark.createDataFrame([("42\n",), ("4.5\n",), ("2025-01-01\n",)], "s string")
    assert [tuple(r) for r in df.select(parse_int("s"), parse_double("s"), parse_date("s")).collect()] == [(None,) * 3] * 3


def test_sales_fixture_silver(spark, fixture_root):
    rows = {r.date: r for r in Layers(spark, fixture_root).silver(SALES).collect()}
    assert len(rows) == 4
    assert (rows[D(2025, 1, 1)].orders, rows[D(2025, 1, 1)].orders_was_missing) == (10, False)
    assert (rows[D(2025, 1, 2)].orders, rows[D(2025, 1, 2)].orders_was_missing) == (0, True)
    # Mean over deduplicated rows: (100 + 400 + 100) / 3, not 250 from the duplicate.
    assert rows[D(2025, 1, 3)].revenue == pytest.approx(200.0)
    assert rows[D(2025, 1, 3)].revenue_was_missing is True
    assert rows[D(2025, 1, 4)].revenue == 100.0


def test_sales_fixture_bronze_keeps_rows_and_files_late_rows(spark, fixture_root):
    bronze = medallion.bronze_sales(spark, fixture_root)
    assert bronze.count() == 5
    assert bronze.select("ingestion_date").distinct().count() == 5
    silver = medallion.silver_sales(spark, fixture_root)
    assert {r.date for r in silver.collect()} == {D(2025, 1, d) for d in (1, 2, 3, 4)}


def test_event_fixture_silver_and_fact(spark, fixture_root):
    layers = Layers(spark, fixture_root)
    assert layers.silver(OPS_EVENTS).count() == 4
    fact = {(r.date, r.event_type): r.event_count for r in layers.fact(OPS_EVENTS).collect()}
    assert fact == {(D(2025, 1, 1), "deploy"): 2, (D(2025, 1, 2), "unknown"): 1, (D(2025, 1, 4), "incident"): 0}
    long = layers.metric_daily()
    assert long.count() == 11
    assert long.select("metric_name").distinct().count() == 5


def test_latest_arrival_wins_and_nulls_sort_last(spark):
    df = spark.createDataFrame(
        [(1, D(2025, 1, 1), D(2025, 1, 1), 5), (1, D(2025, 1, 1), D(2025, 1, 3), 7),
         (1, D(2025, 1, 1), None, 9), (2, None, None, 1), (2, None, D(2025, 1, 2), None)],
        "unit_id bigint, date date, ingestion_date date, orders int")
    got = {(r.unit_id, r.date): r.orders for r in keep_latest(df, ["unit_id", "date"], ["ingestion_date", "orders"]).collect()}
    assert got == {(1, D(2025, 1, 1)): 7, (2, None): None}


def test_all_missing_mean_column_stays_null_and_flagged(spark, tmp_path):
    rows = [(3, "2025-01-01", "1", "NaN", "2025-01-01", D(2025, 1, 1), 1),
            (3, "2025-01-02", "2", "", "2025-01-02", D(2025, 1, 2), 1)]
    root = _raw_root(spark, tmp_path, {"raw_sales": (rows, None)})
    out = Layers(spark, root).silver(SALES).collect()
    assert all(r.revenue is None and r.revenue_was_missing for r in out)
    nulls = {r.column_name: r.null_count for r in checks.check_not_null(spark, root).collect()
             if r.table_name == "silver_sales"}
    assert nulls["revenue"] == 2


def test_empty_feed_gives_empty_tables_and_failing_check(spark, tmp_path):
    root = _raw_root(spark, tmp_path, {})
    layers = Layers(spark, root)
    assert layers.silver(SALES).count() == 0
    report = {r.table_name: r for r in checks.check_non_empty(spark, root).collect()}
    assert report["silver_sales"].passed is False
    assert report["dim_date"].passed is True


def _series(spark, values):
    rows = [(1, D(2025, 1, 1) + dt.timedelta(days=i), "m", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unit_id bigint, date date, metric_name string, value double")


def test_baseline_skips_previous_row_and_drop_is_strict(spark):
    long = _series(spark, [100.0] * 9 + [1000.0, 84.0])
    base = series.trailing_baseline(long).orderBy("date").collect()
    assert [r.baseline for r in base[:10]] == [None] * 10
    assert base[10].baseline == pytest.approx(100.0)
    drops = series.detect_drops(series.trailing_baseline(long)).collect()
    assert [(r.value, r.ratio_to_baseline) for r in drops] == [(84.0, pytest.approx(0.84))]
    assert series.detect_drops(series.trailing_baseline(_series(spark, [100.0] * 9 + [1000.0, 85.0]))).count() == 0


def test_baseline_brute_force_on_gappy_series(spark):
    values = [float(v) if v % 7 else None for v in range(1, 40)]
    got = [r.baseline for r in series.trailing_baseline(_series(spark, values)).orderBy("date").collect()]
    for p, b in enumerate(got):
        window = [v for v in values[max(p - 10, 0): max(p - 1, 0)] if v is not None] if p >= 10 else []
        want = sum(window) / len(window) if window else None
        assert (b is None and want is None) or b == pytest.approx(want)


def test_ewma_recurrence(spark):
    values = [None, 10.0, None, 20.0, 30.0]
    got = [r.ewma for r in series.ewma(_series(spark, values), 0.2).orderBy("date").collect()]
    assert got[0] is None
    assert got[1] == 10.0 and got[2] == 10.0
    assert got[3] == pytest.approx(0.2 * 20 + 0.8 * 10)
    assert got[4] == pytest.approx(0.2 * 30 + 0.8 * (0.2 * 20 + 0.8 * 10))


def test_typing_tests_each_pattern_once(spark):
    rows = spark.createDataFrame([("\t 7.0 ",), ("8",), (" \t",), ("1e999",)], "t string")
    typed = rows.select(parse_int("t").alias("i"), parse_double("t").alias("d"))
    assert [tuple(r) for r in typed.collect()] == [(7, 7.0), (8, 8.0), (None, None), (None, None)]
    plan = typed._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 2 and "regexp_extract" not in plan


def test_calendar_and_spine(spark):
    row = spark.createDataFrame([(D(2025, 1, 5),)], "date date").withColumns(calendar_columns()).first()
    assert (row.year, row.month, row.quarter, row.day_of_week, row.day_name, row.is_weekend) == (
        2025, 1, 1, 1, "Sunday", True)
    assert date_spine(spark, "2025-01-01", "2025-12-31").count() == 365
    assert date_spine(spark, "2024-01-01", "2024-12-31").count() == 366
    with pytest.raises(ValueError):
        date_spine(spark, "2025-02-01", "2025-01-01")


def test_typed_rows_keep_repeats(spark):
    raw = spark.createDataFrame(SALES_ROWS + SALES_ROWS[:1], "unit_id bigint, date string, orders string, revenue string, "
                                "ingestion_date string, batch_date date, file_id bigint")
    assert type_feed(raw, SALES).count() == 6
    assert clean(type_feed(raw, SALES), SALES).count() == 4


def test_results_do_not_depend_on_partitioning(spark, root):
    from .conftest import rows_of_spark

    base = rows_of_spark(Layers(spark, root).silver(SALES))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of_spark(Layers(spark, root).silver(SALES)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_plans_stay_in_the_jvm(spark, root):
    plan = Layers(spark, root).metric_daily()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    scans = plan.count("FileScan parquet")
    assert scans == 6, plan
