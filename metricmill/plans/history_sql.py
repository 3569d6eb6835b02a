"""Reference SQL for the history of known values, in DuckDB's dialect."""

from __future__ import annotations

from ..specs import ADDITIVE_METRICS, APP_PERFORMANCE, DAILY_FEEDS
from .medallion_sql import with_layers

_KNOWN = ", ".join(
    f"""known_{s.feed} AS (
  SELECT * FROM (
    SELECT b.unit_id, b.date, b.landed, r.file_id, {', '.join(f'r.{c}' for c in s.measure_names)},
           row_number() OVER (PARTITION BY b.unit_id, b.date, b.landed ORDER BY r.ingestion_date DESC NULLS LAST, r.batch_date DESC,
                              {', '.join(f'r.{c} DESC NULLS LAST' for c in s.measure_names)}, r.file_id) AS place
    FROM (SELECT DISTINCT unit_id, date, batch_date AS landed FROM {s.bronze_table} WHERE date IS NOT NULL) b
    JOIN {s.bronze_table} r ON r.unit_id = b.unit_id AND r.date = b.date AND r.batch_date <= b.landed)
  WHERE place = 1)""" for s in DAILY_FEEDS)
_VALUES = " UNION ALL ".join(
    f"SELECT unit_id, date, '{metric}' AS metric_name, landed, CAST({c} AS DOUBLE) AS value, file_id FROM known_{s.feed}"
    for s in DAILY_FEEDS for c, metric in s.metrics.items())

METRIC_VALUE_HISTORY_SQL = with_layers(DAILY_FEEDS).rstrip() + f""",
{_KNOWN},
changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS changed
    FROM ({_VALUES}) WINDOW w AS (PARTITION BY unit_id, date, metric_name ORDER BY landed))
  WHERE changed)
SELECT unit_id, date, metric_name, CAST(row_number() OVER w AS INTEGER) AS version, value,
       landed AS valid_from, lead(landed) OVER w AS valid_to, file_id
FROM changes WINDOW w AS (PARTITION BY unit_id, date, metric_name ORDER BY landed)
"""

_ADDING_UP = [s for s in DAILY_FEEDS if s is not APP_PERFORMANCE]
_AS_OF = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric_name, date, as_of, CAST({c} AS DOUBLE) AS value FROM (
  SELECT a.date, a.as_of, r.{c}, row_number() OVER (PARTITION BY r.unit_id, a.date, a.as_of ORDER BY r.ingestion_date DESC NULLS LAST, r.batch_date DESC,
         {', '.join(f'r.{m} DESC NULLS LAST' for m in s.measure_names)}) AS place
  FROM asked a JOIN {s.bronze_table} r ON r.date = a.date AND r.batch_date <= a.as_of) WHERE place = 1"""
    for s in _ADDING_UP for c, metric in s.metrics.items())

RECENT_TOTALS_NOWCAST_SQL = with_layers(tuple(_ADDING_UP)).rstrip() + f""",
days AS (SELECT CAST(unnest(range(DATE '2025-11-27', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS date),
asked AS (SELECT date, date + CAST(unnest(range(7)) AS INTEGER) AS as_of FROM days
          UNION SELECT date, DATE '2025-12-31' FROM days UNION SELECT date, DATE '9999-12-31' FROM days),
metrics AS (SELECT unnest({list(ADDITIVE_METRICS)}) AS metric_name),
found AS (SELECT metric_name, date, as_of, sum(value) AS total FROM ({_AS_OF}) GROUP BY ALL),
totals AS (SELECT m.metric_name, a.date, a.as_of, coalesce(f.total, 0) AS total
           FROM metrics m CROSS JOIN asked a LEFT JOIN found f ON f.metric_name = m.metric_name AND f.date = a.date AND f.as_of = a.as_of),
shares AS (SELECT e.metric_name, CAST(e.as_of - e.date AS INTEGER) AS age_days, sum(e.total) / nullif(sum(k.total), 0) AS arrived_share
           FROM totals e JOIN totals k ON k.metric_name = e.metric_name AND k.date = e.date AND k.as_of = DATE '2025-12-31'
           WHERE e.date < DATE '2025-12-25' AND e.as_of - e.date < 7 GROUP BY ALL)
SELECT k.metric_name, k.date, s.age_days, k.total AS known_total, s.arrived_share, k.total / nullif(s.arrived_share, 0) AS estimate, f.total AS final_total
FROM totals k JOIN totals f ON f.metric_name = k.metric_name AND f.date = k.date AND f.as_of = DATE '9999-12-31'
JOIN shares s ON s.metric_name = k.metric_name AND s.age_days = DATE '2025-12-31' - k.date
WHERE k.as_of = DATE '2025-12-31' AND k.date >= DATE '2025-12-25'
"""

__all__ = ["METRIC_VALUE_HISTORY_SQL", "RECENT_TOTALS_NOWCAST_SQL"]
