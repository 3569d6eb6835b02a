"""Reference SQL for the backtest of alert thresholds, in DuckDB's dialect."""

from __future__ import annotations

from .analysis_sql import TRAILING_BASELINE_SQL

ALERT_THRESHOLD_BACKTEST_SQL = TRAILING_BASELINE_SQL.removesuffix("SELECT * FROM baselined").rstrip() + """,
tested AS (SELECT * FROM baselined WHERE value IS NOT NULL AND baseline IS NOT NULL),
levels AS (SELECT CAST(unnest(range(50, 100, 5)) AS INTEGER) AS threshold_pct),
logged AS (SELECT DISTINCT unit_id, date FROM silver_ops_events WHERE event_type = 'incident' AND date IS NOT NULL),
alerts AS (SELECT t.metric_name, t.unit_id, t.date, l.threshold_pct FROM tested t JOIN levels l ON t.value < l.threshold_pct / 100 * t.baseline),
matches AS (SELECT a.*, i.date AS incident FROM alerts a JOIN logged i ON i.unit_id = a.unit_id AND a.date - i.date BETWEEN 0 AND 2)
SELECT m.metric_name, l.threshold_pct,
       (SELECT count(*) FROM alerts a WHERE a.metric_name = m.metric_name AND a.threshold_pct = l.threshold_pct) AS alerts,
       (SELECT count(DISTINCT (x.unit_id, x.date)) FROM matches x WHERE x.metric_name = m.metric_name AND x.threshold_pct = l.threshold_pct) AS matched_alerts,
       (SELECT count(*) FROM logged) AS incidents,
       (SELECT count(DISTINCT (x.unit_id, x.incident)) FROM matches x WHERE x.metric_name = m.metric_name AND x.threshold_pct = l.threshold_pct) AS caught_incidents
FROM (SELECT DISTINCT metric_name FROM tested) m CROSS JOIN levels l
"""

__all__ = ["ALERT_THRESHOLD_BACKTEST_SQL"]
