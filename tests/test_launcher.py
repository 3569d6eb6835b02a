"""Jobs started by name, and large batches written as several files."""

from __future__ import annotations

import pytest

from metricmill import __main__ as launcher
from metricmill.plans import analysis
from metricmill.specs import FEEDS

from .conftest import assert_close, rows_of_spark


@pytest.fixture
def first_days(spark, small_root, tmp_path):
    root = str(tmp_path / "raw")
    for s in FEEDS:
        spark.read.parquet(f"{small_root}/{s.raw_table}.parquet").where("batch_date <= '2025-01-20'").coalesce(1).write.parquet(f"{root}/{s.raw_table}.parquet")
    return root


def test_jobs_run_by_name(spark, first_days, tmp_path):
    warehouse, out = str(tmp_path / "warehouse"), str(tmp_path / "drops")
    launcher.main(["refresh", first_days, warehouse])
    launcher.main(["withdraw", warehouse, "2025-01-10"])
    launcher.main(["ingest", first_days, warehouse, "2025-01-10"])
    launcher.main(["run", "detect_metric_drop", warehouse, out])
    assert_close(rows_of_spark(spark.read.parquet(out)), rows_of_spark(analysis.detect_metric_drop(spark, first_days)))
    assert {"silver_sales", "check_landing", "metric_value_history"} <= set(launcher.jobs())
    with pytest.raises(SystemExit):
        launcher.main(["run", "no_such_job", warehouse, out])
