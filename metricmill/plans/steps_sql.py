"""Reference SQL for the single-step jobs, in DuckDB's dialect."""

from __future__ import annotations

from ..specs import DAILY_FEEDS, FILL_MEAN, OPS_EVENTS, SALES
from .medallion_sql import BRONZE_SQL, FACT_METRIC_DAILY_SQL, FACT_SQL, METRIC_LAYERS_SQL, with_layers

_SALES = with_layers((SALES,))
_EVENTS = with_layers((OPS_EVENTS,))

_SALES_KEPT = _SALES + """
, kept AS (SELECT unit_id, date, orders, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, date ORDER BY ingestion_date DESC NULLS LAST,
           batch_date DESC NULLS LAST, orders DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
    FROM bronze_sales) WHERE rn = 1)
"""

SCAN_CSV_TYPED_SQL = BRONZE_SQL["bronze_sales"]
SCAN_PARQUET_SQL = BRONZE_SQL["bronze_sales"]
DEDUP_BY_DATE_SQL = _SALES_KEPT + "SELECT * FROM kept"
FLAG_MISSING_SQL = _SALES_KEPT + ("SELECT *, orders IS NULL AS orders_was_missing, "
                                  "revenue IS NULL AS revenue_was_missing FROM kept")
FILL_ZERO_SQL = _SALES_KEPT + "SELECT unit_id, date, coalesce(orders, 0) AS orders, revenue FROM kept"
FILL_MEAN_SQL = _SALES_KEPT + ("SELECT unit_id, date, orders, coalesce(revenue, avg(revenue) OVER (PARTITION BY unit_id)) "
                               "AS revenue FROM kept")

DEDUP_BY_EVENT_ID_SQL = _EVENTS + """
SELECT event_id, unit_id, date, event_type, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_date DESC NULLS LAST,
         batch_date DESC NULLS LAST, unit_id DESC NULLS LAST, date DESC NULLS LAST, event_type DESC NULLS LAST,
         event_count DESC NULLS LAST) AS rn
  FROM bronze_ops_events) WHERE rn = 1
"""
FILL_LABEL_SQL = DEDUP_BY_EVENT_ID_SQL.replace(
    "SELECT event_id, unit_id, date, event_type, event_count FROM (",
    "SELECT event_id, unit_id, date, coalesce(event_type, 'unknown') AS event_type, event_count FROM (", 1)

DROP_MISSING_SQL = _SALES + "SELECT * FROM bronze_sales WHERE orders IS NOT NULL AND revenue IS NOT NULL"
DROP_ARRIVAL_COLUMN_SQL = _SALES + "SELECT * EXCLUDE (ingestion_date) FROM bronze_sales"

_MEAN_FEEDS = tuple(s for s in DAILY_FEEDS if any(m.fill == FILL_MEAN for m in s.measures))
COLUMN_MEANS_SQL = with_layers(_MEAN_FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, unit_id, '{m.name}' AS measure, count({m.name}) AS present, "
    f"avg({m.name}) AS mean_value FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, date "
    f"ORDER BY ingestion_date DESC NULLS LAST, batch_date DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in s.measure_names)
    + f") AS rn FROM {s.bronze_table}) WHERE rn = 1) GROUP BY unit_id"
    for s in _MEAN_FEEDS for m in s.measures if m.fill == FILL_MEAN
)

PROJECT_MEASURES_SQL = FACT_SQL["fact_sales_daily"]
SUM_BY_DAY_AND_TYPE_SQL = FACT_SQL["fact_ops_events_daily"]
UNION_METRICS_SQL = FACT_METRIC_DAILY_SQL
MEASURES_TO_METRICS_SQL = METRIC_LAYERS_SQL + "SELECT * FROM fact_metric_daily WHERE metric_name NOT LIKE 'ops\\_events\\_%' ESCAPE '\\'"
CATEGORIES_TO_METRICS_SQL = with_layers((OPS_EVENTS,), gold=True) + (
    "SELECT unit_id, date, 'ops_events_' || event_type AS metric_name, CAST(event_count AS DOUBLE) AS value "
    "FROM fact_ops_events_daily")
FILTER_METRIC_SQL = METRIC_LAYERS_SQL + "SELECT * FROM fact_metric_daily WHERE metric_name = 'revenue'"

_RANGE = with_layers(DAILY_FEEDS) + ", bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM (" + " UNION ALL ".join(
    f"SELECT date FROM {s.silver_table}" for s in DAILY_FEEDS) + "))\n"

DATE_SPINE_SQL = _RANGE + ("SELECT CAST(r AS DATE) AS date FROM bounds, "
                           "LATERAL range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(r)")
DIM_DATE_SQL = _RANGE + """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM bounds, LATERAL range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""
CHECK_CALENDAR_COVERAGE_SQL = _RANGE + """
SELECT lo AS first_date, hi AS last_date, CAST(hi - lo + 1 AS BIGINT) AS row_count,
       CAST(hi - lo + 1 AS BIGINT) AS distinct_dates, CAST(hi - lo + 1 AS BIGINT) AS expected_days, true AS passed
FROM bounds
"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
