"""Reference SQL for the analytical jobs, in DuckDB's dialect.

Built on the layer CTEs of :mod:`metricmill.plans.medallion_sql`; each
constant is one self-contained query over the raw tables.
"""

from __future__ import annotations

from ..specs import DAILY_FEEDS, FEEDS, FIXED_METRICS
from .medallion_sql import METRIC_LAYERS_SQL, with_layers

_DATED = "(SELECT * FROM fact_metric_daily WHERE date IS NOT NULL)"

ORDERED_SERIES_SQL = METRIC_LAYERS_SQL + """
SELECT unit_id, date, value, CAST(row_number() OVER (PARTITION BY unit_id ORDER BY date) - 1 AS INTEGER) AS position
FROM fact_metric_daily WHERE metric_name = 'revenue' AND date IS NOT NULL
"""

_BASELINE = f"""
baselined AS (
  SELECT unit_id, date, metric_name, value,
         CASE WHEN row_number() OVER w - 1 >= 10
              THEN avg(value) OVER (w ROWS BETWEEN 10 PRECEDING AND 2 PRECEDING) END AS baseline
  FROM {_DATED}
  WINDOW w AS (PARTITION BY unit_id, metric_name ORDER BY date)
),
drops AS (
  SELECT *, value / baseline AS ratio_to_baseline FROM baselined
  WHERE value IS NOT NULL AND baseline IS NOT NULL AND value < 0.85 * baseline
)
"""

_WITH_DROPS = METRIC_LAYERS_SQL.rstrip() + ",\n" + _BASELINE

TRAILING_BASELINE_SQL = _WITH_DROPS + "SELECT * FROM baselined"
DETECT_METRIC_DROP_SQL = _WITH_DROPS + "SELECT * FROM drops"

MULTI_METRIC_INCIDENTS_SQL = _WITH_DROPS + """
SELECT unit_id, date, CAST(count(DISTINCT metric_name) AS INTEGER) AS metric_count,
       list_sort(list(DISTINCT metric_name)) AS metrics
FROM drops GROUP BY unit_id, date HAVING count(DISTINCT metric_name) >= 2
"""

DROPS_WITH_OPS_CONTEXT_SQL = _WITH_DROPS + """
SELECT d.unit_id, d.date, d.metric_name, d.ratio_to_baseline,
       CAST(count(e.unit_id) FILTER (WHERE e.event_type = 'incident') AS BIGINT) AS incident_events,
       CAST(count(e.unit_id) FILTER (WHERE e.event_type = 'deploy') AS BIGINT) AS deploy_events,
       CAST(count(e.unit_id) AS BIGINT) AS all_events
FROM drops d LEFT JOIN silver_ops_events e
  ON e.unit_id = d.unit_id AND e.date BETWEEN d.date - 2 AND d.date
GROUP BY ALL
"""

INCIDENT_EPISODES_SQL = _WITH_DROPS + """
, days AS (SELECT DISTINCT unit_id, date FROM drops),
islands AS (SELECT unit_id, date, date - CAST(row_number() OVER (PARTITION BY unit_id ORDER BY date) AS INTEGER) AS g FROM days)
SELECT i.unit_id, min(i.date) AS start_date, max(i.date) AS end_date,
       CAST(max(i.date) - min(i.date) + 1 AS INTEGER) AS days,
       (SELECT list_sort(list(DISTINCT metric_name)) FROM drops d
         WHERE d.unit_id = i.unit_id AND d.date BETWEEN min(i.date) AND max(i.date)) AS metrics
FROM islands i GROUP BY i.unit_id, i.g
"""

EVENT_LEAD_LAG_SQL = INCIDENT_EPISODES_SQL.replace(
    "\nSELECT i.unit_id, min(i.date) AS start_date", "\n, episodes AS (SELECT i.unit_id, min(i.date) AS start_date", 1
).rstrip() + """)
, changes AS (SELECT unit_id, date, count(*) FILTER (WHERE event_type = 'deploy') AS deploys,
                     count(*) FILTER (WHERE event_type = 'config_change') AS config_changes
              FROM silver_ops_events WHERE date IS NOT NULL AND event_type IN ('deploy', 'config_change')
              GROUP BY unit_id, date)
SELECT e.unit_id, e.start_date, e.end_date, e.days, e.metrics, c.date AS last_change_date,
       CAST(e.start_date - c.date AS INTEGER) AS gap_days, c.deploys, c.config_changes
FROM episodes e ASOF LEFT JOIN changes c ON e.unit_id = c.unit_id AND e.start_date >= c.date
"""

METRIC_DAY_OVER_DAY_SQL = METRIC_LAYERS_SQL + f"""
SELECT unit_id, date, metric_name, value,
       lag(date) OVER w AS prev_date, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS change,
       CASE WHEN lag(value) OVER w <> 0 THEN (value - lag(value) OVER w) / lag(value) OVER w END AS pct_change
FROM {_DATED}
WINDOW w AS (PARTITION BY unit_id, metric_name ORDER BY date)
"""

WEEKLY_ROLLUP_SQL = METRIC_LAYERS_SQL + f"""
SELECT unit_id, metric_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
       count(value) AS days, sum(value) AS sum_value, avg(value) AS mean_value
FROM {_DATED} GROUP BY ALL
"""

_DIM_DATE = """
dim_date AS (
  SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
         dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
"""

MONTHLY_CALENDAR_ROLLUP_SQL = METRIC_LAYERS_SQL.rstrip() + ",\n" + _DIM_DATE + """
SELECT f.metric_name, d.year, d.month, d.is_weekend, count(f.value) AS unit_days,
       count(DISTINCT f.unit_id) FILTER (WHERE f.value IS NOT NULL) AS units,
       sum(f.value) AS total, sum(f.value) / nullif(count(f.value), 0) AS mean_per_unit_day
FROM fact_metric_daily f JOIN dim_date d ON f.date = d.date
GROUP BY ALL
"""

_KPI_FEEDS = tuple(s for s in DAILY_FEEDS if s.feed in ("sales", "web_traffic", "marketing", "customers"))

KPI_RATIOS_DAILY_SQL = with_layers(_KPI_FEEDS, gold=True) + """
, keys AS (
  SELECT unit_id, date FROM fact_sales_daily WHERE date IS NOT NULL
  UNION SELECT unit_id, date FROM fact_traffic_daily WHERE date IS NOT NULL
  UNION SELECT unit_id, date FROM fact_marketing_daily WHERE date IS NOT NULL
  UNION SELECT unit_id, date FROM fact_customers_daily WHERE date IS NOT NULL
)
SELECT k.unit_id, k.date,
       CASE WHEN s.orders <> 0 THEN s.revenue / s.orders END AS revenue_per_order,
       CASE WHEN t.visits <> 0 THEN CAST(s.orders AS DOUBLE) / t.visits END AS orders_per_visit,
       CAST(c.new_customers - c.churned_customers AS INTEGER) AS net_customers,
       CASE WHEN c.new_customers <> 0 THEN m.spend / c.new_customers END AS spend_per_new_customer
FROM keys k
LEFT JOIN fact_sales_daily s ON s.unit_id = k.unit_id AND s.date = k.date
LEFT JOIN fact_traffic_daily t ON t.unit_id = k.unit_id AND t.date = k.date
LEFT JOIN fact_marketing_daily m ON m.unit_id = k.unit_id AND m.date = k.date
LEFT JOIN fact_customers_daily c ON c.unit_id = k.unit_id AND c.date = k.date
"""

CROSS_FEED_COVERAGE_SQL = with_layers(DAILY_FEEDS) + ", keys AS (" + " UNION ".join(
    f"SELECT unit_id, date FROM {s.silver_table} WHERE date IS NOT NULL" for s in DAILY_FEEDS
) + ")\nSELECT k.unit_id, k.date, " + ", ".join(
    f"EXISTS (SELECT 1 FROM {s.silver_table} x WHERE x.unit_id = k.unit_id AND x.date = k.date) AS has_{s.feed}"
    for s in DAILY_FEEDS
) + ", CAST(" + " + ".join(
    f"(EXISTS (SELECT 1 FROM {s.silver_table} x WHERE x.unit_id = k.unit_id AND x.date = k.date))::INTEGER"
    for s in DAILY_FEEDS
) + " AS INTEGER) AS feeds FROM keys k"

METRIC_WIDE_PIVOT_SQL = METRIC_LAYERS_SQL + "SELECT unit_id, date, " + ", ".join(
    f"max(value) FILTER (WHERE metric_name = '{m}') AS {m}" for m in FIXED_METRICS
) + " FROM fact_metric_daily WHERE date IS NOT NULL AND metric_name IN (" + ", ".join(
    f"'{m}'" for m in FIXED_METRICS
) + ") GROUP BY unit_id, date"

TOP_UNITS_BY_REVENUE_MONTHLY_SQL = with_layers(tuple(s for s in FEEDS if s.feed == "sales"), gold=True) + """
, monthly AS (
  SELECT date_trunc('month', date)::DATE AS month, unit_id, sum(revenue) AS revenue
  FROM fact_sales_daily WHERE date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT month, rank, unit_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, unit_id ASC) AS INTEGER) AS rank
  FROM monthly) WHERE rank <= 10
"""

WEEKDAY_SEASONALITY_SQL = METRIC_LAYERS_SQL + """
, per_day AS (
  SELECT unit_id, metric_name, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         count(*) AS days, avg(value) AS weekday_mean
  FROM fact_metric_daily WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), overall AS (
  SELECT unit_id, metric_name, avg(value) AS m
  FROM fact_metric_daily WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT p.unit_id, p.metric_name, p.day_of_week, p.days, p.weekday_mean,
       CASE WHEN o.m <> 0 THEN p.weekday_mean / o.m END AS factor
FROM per_day p JOIN overall o USING (unit_id, metric_name)
"""

METRIC_TREND_FIT_SQL = METRIC_LAYERS_SQL + """
, pts AS (
  SELECT unit_id, metric_name, CAST(date - DATE '2025-01-01' AS DOUBLE) AS x, value AS y
  FROM fact_metric_daily WHERE date IS NOT NULL AND value IS NOT NULL
), agg AS (
  SELECT unit_id, metric_name, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
         avg(x) AS mx, avg(y) AS my
  FROM pts GROUP BY ALL
)
SELECT unit_id, metric_name, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM agg
"""

CALENDAR_ATTRIBUTES_SQL = METRIC_LAYERS_SQL + """
SELECT unit_id, date, metric_name, value,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       dayname(date) AS day_name, dayofweek(date) IN (0, 6) AS is_weekend
FROM fact_metric_daily
"""

EWMA_BASELINE_SQL = METRIC_LAYERS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, s AS (
  SELECT unit_id, date, metric_name, value,
         row_number() OVER (PARTITION BY unit_id, metric_name ORDER BY date) AS rn
  FROM fact_metric_daily WHERE date IS NOT NULL
), r AS (
  SELECT unit_id, metric_name, rn, date, value, value AS ewma FROM s WHERE rn = 1
  UNION ALL
  SELECT s.unit_id, s.metric_name, s.rn, s.date, s.value,
         CASE WHEN s.value IS NULL THEN r.ewma WHEN r.ewma IS NULL THEN s.value
              ELSE 0.2 * s.value + 0.8 * r.ewma END
  FROM r JOIN s ON s.unit_id = r.unit_id AND s.metric_name = r.metric_name AND s.rn = r.rn + 1
)
SELECT unit_id, date, metric_name, value, ewma FROM r
"""

__all__ = [
    "CALENDAR_ATTRIBUTES_SQL",
    "CROSS_FEED_COVERAGE_SQL",
    "DETECT_METRIC_DROP_SQL",
    "DROPS_WITH_OPS_CONTEXT_SQL",
    "EVENT_LEAD_LAG_SQL",
    "EWMA_BASELINE_SQL",
    "INCIDENT_EPISODES_SQL",
    "KPI_RATIOS_DAILY_SQL",
    "METRIC_DAY_OVER_DAY_SQL",
    "METRIC_TREND_FIT_SQL",
    "METRIC_WIDE_PIVOT_SQL",
    "MONTHLY_CALENDAR_ROLLUP_SQL",
    "MULTI_METRIC_INCIDENTS_SQL",
    "ORDERED_SERIES_SQL",
    "TOP_UNITS_BY_REVENUE_MONTHLY_SQL",
    "TRAILING_BASELINE_SQL",
    "WEEKDAY_SEASONALITY_SQL",
    "WEEKLY_ROLLUP_SQL",
]
