"""Reference SQL for drop drivers and the impact of an incident, in DuckDB's dialect."""

from __future__ import annotations

from ..specs import DAILY_FEEDS, FIXED_METRICS
from .medallion_sql import METRIC_LAYERS_SQL

_LAYERS = METRIC_LAYERS_SQL.rstrip() + ",\n"

BUSINESS_DROP_DRIVERS_SQL = _LAYERS + """
parts AS (SELECT * FROM fact_metric_daily WHERE date IS NOT NULL AND value IS NOT NULL
          AND metric_name NOT IN ('avg_response_time_ms', 'error_rate_pct')),
total AS (SELECT metric_name, date, sum(value) AS value, row_number() OVER (PARTITION BY metric_name ORDER BY date) AS place
          FROM parts GROUP BY metric_name, date),
based AS (SELECT t.metric_name, t.date, t.place, t.value, avg(b.value) AS baseline
          FROM total t JOIN total b ON b.metric_name = t.metric_name AND b.place BETWEEN t.place - 10 AND t.place - 2
          WHERE t.place > 10 GROUP BY ALL),
flagged AS (SELECT * FROM based WHERE value < 0.85 * baseline)
SELECT f.date, f.metric_name, p.unit_id,
       sum(CASE WHEN d.place = f.place THEN p.value ELSE 0 END) AS unit_value,
       sum(CASE WHEN d.place < f.place THEN p.value ELSE 0 END) / 9 AS unit_baseline,
       f.value AS business_value, f.baseline AS business_baseline
FROM flagged f
JOIN total d ON d.metric_name = f.metric_name AND (d.place = f.place OR d.place BETWEEN f.place - 10 AND f.place - 2)
JOIN parts p ON p.metric_name = d.metric_name AND p.date = d.date
GROUP BY f.date, f.metric_name, p.unit_id, f.value, f.baseline
"""

INCIDENT_IMPACT_SQL = _LAYERS + f"""
found AS (SELECT * FROM fact_metric_daily WHERE value IS NOT NULL AND metric_name IN {FIXED_METRICS}),
days AS (SELECT a.unit_id, a.metric_name, a.value AS actual, avg(n.value) AS expected
         FROM found a JOIN found n ON n.unit_id = a.unit_id AND n.metric_name = a.metric_name
          AND n.date < DATE '2025-07-20' AND a.date - n.date IN (7, 14, 21, 28)
         WHERE a.date BETWEEN DATE '2025-07-20' AND DATE '2025-07-22' GROUP BY a.unit_id, a.metric_name, a.date, a.value)
SELECT unit_id, metric_name, CAST(count(*) AS INTEGER) AS days_counted, avg(actual) AS actual, avg(expected) AS expected
FROM days GROUP BY unit_id, metric_name
"""

_REPORTED = " UNION ALL ".join(
    f"SELECT unit_id, date, '{metric}' AS metric_name, CAST({c} AS DOUBLE) AS value FROM {s.silver_table} WHERE date IS NOT NULL AND NOT {c}_was_missing"
    for s in DAILY_FEEDS for c, metric in s.metrics.items())

EVENT_EFFECTS_SQL = _LAYERS + f"""
relative AS (SELECT unit_id, date, metric_name, value / avg(value) OVER w AS x FROM ({_REPORTED})
             WINDOW w AS (PARTITION BY unit_id, metric_name, dayofweek(date)) QUALIFY avg(value) OVER w != 0),
logged AS (SELECT DISTINCT unit_id, date, event_type, true AS here FROM silver_ops_events WHERE date IS NOT NULL),
span AS (SELECT min(date) AS first, max(date) AS last FROM logged),
lags AS (SELECT CAST(unnest(range(-3, 8)) AS INTEGER) AS lag_days),
paired AS (SELECT t.event_type, r.metric_name, l.lag_days, r.x, e.here IS NOT NULL AS hit
           FROM relative r CROSS JOIN lags l CROSS JOIN (SELECT DISTINCT event_type FROM logged) t
           JOIN span ON r.date - l.lag_days BETWEEN span.first AND span.last
           LEFT JOIN logged e ON e.unit_id = r.unit_id AND e.event_type = t.event_type AND e.date = r.date - l.lag_days)
SELECT event_type, metric_name, lag_days, count(*) FILTER (hit) AS rows_with, avg(x) FILTER (hit) AS mean_with,
       count(*) FILTER (NOT hit) AS rows_without, avg(x) FILTER (NOT hit) AS mean_without,
       sqrt(var_samp(x) FILTER (hit) / count(*) FILTER (hit) + var_samp(x) FILTER (NOT hit) / count(*) FILTER (NOT hit)) AS std_error
FROM paired GROUP BY event_type, metric_name, lag_days HAVING count(*) FILTER (hit) > 0
"""

__all__ = ["BUSINESS_DROP_DRIVERS_SQL", "EVENT_EFFECTS_SQL", "INCIDENT_IMPACT_SQL"]
