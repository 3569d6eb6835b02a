"""Reference SQL for the check, profile and fault jobs, in DuckDB's dialect."""

from __future__ import annotations

from ..specs import DAILY_FEEDS, FEEDS, KNOWN_EVENT_TYPES, OPS_EVENTS, SALES
from .medallion_sql import METRIC_LAYERS_SQL, RAW_PARSE_REJECTS_SQL, _trimmed, with_layers


def _required(s) -> list[str]:
    if s.is_event_log:
        return ["unit_id", "event_type", "event_count"]
    return ["unit_id", *s.measure_names, *[f"{m.name}_was_missing" for m in s.flagged]]


_ALL = with_layers(FEEDS)

CHECK_NOT_NULL_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{s.silver_table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {s.silver_table}"
    for s in FEEDS for c in _required(s)
)

_TWENTY = ([s.bronze_table for s in FEEDS] + [s.silver_table for s in FEEDS] + [s.fact for s in FEEDS]
           + ["dim_date", "fact_metric_daily"])

CHECK_NON_EMPTY_SQL = with_layers(FEEDS, metrics=True).rstrip() + """,
dim_date AS (SELECT * FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {t}" for t in _TWENTY
)

CHECK_UNIQUE_KEY_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{s.silver_table}' AS table_name, [{', '.join(repr(k) for k in s.key)}] AS key_columns, "
    f"CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
    f"sum(n) = count(*) AS passed FROM (SELECT {', '.join(s.key)}, count(*) AS n FROM {s.silver_table} GROUP BY ALL)"
    for s in FEEDS
)

CHECK_RECONCILIATION_SQL = with_layers((OPS_EVENTS,)) + """
, b AS (SELECT event_id, count(*) AS nb FROM bronze_ops_events GROUP BY ALL),
a AS (SELECT event_id, count(*) AS na FROM silver_ops_events GROUP BY ALL),
j AS (SELECT * FROM b FULL OUTER JOIN a ON b.event_id IS NOT DISTINCT FROM a.event_id),
s AS (
  SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS bronze_rows, count(nb) AS bronze_ids,
         CAST(coalesce(sum(na), 0) AS BIGINT) AS silver_rows, count(na) AS silver_ids,
         count(*) FILTER (WHERE nb IS NOT NULL AND na IS NULL) AS missing_ids,
         count(*) FILTER (WHERE na IS NOT NULL AND nb IS NULL) AS extra_ids,
         count(*) FILTER (WHERE na > 1) AS repeated_ids
  FROM j)
SELECT *, missing_ids = 0 AND extra_ids = 0 AND repeated_ids = 0 AND silver_rows = bronze_ids
          AND silver_rows < bronze_rows AS passed FROM s
"""

CHECK_METRIC_CARDINALITY_SQL = METRIC_LAYERS_SQL + """
SELECT count(*) AS distinct_metrics, 10 AS minimum, true AS exact_columns, count(*) >= 10 AS passed
FROM (SELECT DISTINCT metric_name FROM fact_metric_daily)
"""

STAGE_ROW_COUNTS_SQL = with_layers(FEEDS, gold=True) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, '{stage}' AS stage, count(*) AS row_count FROM {table}"
    for s in FEEDS
    for stage, table in (("raw", s.raw_table), ("bronze", s.bronze_table), ("silver", s.silver_table), ("gold", s.fact))
)

DISTINCT_COUNT_SQL = with_layers(FEEDS) + "\nUNION ALL\n".join(
    (f"SELECT '{s.raw_table}' AS table_name, count(*) AS row_count, "
     f"(SELECT count(*) FROM (SELECT DISTINCT event_id FROM {s.raw_table})) AS distinct_keys FROM {s.raw_table}")
    if s.is_event_log else
    (f"SELECT '{s.raw_table}' AS table_name, count(*) AS row_count, "
     f"(SELECT count(*) FROM (SELECT DISTINCT unit_id, date FROM {s.bronze_table})) AS distinct_keys FROM {s.raw_table}")
    for s in FEEDS
)

CHECK_LANDING_SQL = """
WITH expected AS (SELECT DISTINCT shard_id, feed FROM landing_log),
days AS (SELECT CAST(d AS DATE) AS batch_date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
counts AS (SELECT shard_id, feed, batch_date, count(*) AS n FROM landing_log GROUP BY ALL),
grid AS (
  SELECT e.shard_id, e.feed, d.batch_date, c.n IS NOT NULL AS present, CAST(coalesce(c.n, 0) AS BIGINT) AS landings
  FROM expected e CROSS JOIN days d
  LEFT JOIN counts c ON c.shard_id = e.shard_id AND c.feed = e.feed AND c.batch_date = d.batch_date)
SELECT *, bool_and(present) OVER () AS passed FROM grid
"""

LANDING_RECONCILIATION_SQL = """
WITH log AS (SELECT file_id, count(*) AS landings, min(feed) AS feed FROM landing_log GROUP BY ALL),
raw AS (""" + " UNION ALL ".join(f"SELECT file_id, '{s.feed}' AS feed FROM {s.raw_table}" for s in FEEDS) + """),
cited AS (SELECT file_id, count(*) AS raw_rows, min(feed) AS feed FROM raw GROUP BY ALL)
SELECT coalesce(l.file_id, c.file_id) AS file_id, coalesce(l.feed, c.feed) AS feed,
       CAST(coalesce(l.landings, 0) AS BIGINT) AS landings, CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows,
       CASE WHEN coalesce(l.landings, 0) = 0 THEN 'unlogged' WHEN coalesce(c.raw_rows, 0) = 0 THEN 'empty'
            WHEN l.landings > 1 THEN 'relanded' ELSE 'ok' END AS status
FROM log l FULL OUTER JOIN cited c ON l.file_id = c.file_id
"""

MEASURE_PROFILE_SQL = with_layers(FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, '{m.name}' AS measure, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {m.name} IS NULL) AS null_count, CAST(min({m.name}) AS DOUBLE) AS min_value, "
    f"CAST(max({m.name}) AS DOUBLE) AS max_value, avg({m.name}) AS mean_value FROM {s.bronze_table}"
    for s in FEEDS for m in s.typed_measures
)

LATE_ARRIVAL_PROFILE_SQL = with_layers(FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, CAST(ingestion_date - date AS INTEGER) AS lag_days, count(*) AS row_count "
    f"FROM {s.bronze_table} GROUP BY ALL"
    for s in FEEDS
)

DUPLICATE_PROFILE_SQL = with_layers(FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS key_count, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, "
    f"CAST(sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.bronze_table})) AS BIGINT) AS identical_extra_rows "
    f"FROM (SELECT {', '.join(s.key)}, count(*) AS n FROM {s.bronze_table} GROUP BY ALL)"
    for s in FEEDS
)

CONFLICTING_DUPLICATES_SQL = with_layers(DAILY_FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, unit_id, date, count(DISTINCT ({', '.join(s.measure_names)}, 0)) AS versions, "
    f"count(*) AS rows, min(ingestion_date) AS first_arrival, max(ingestion_date) AS last_arrival "
    f"FROM {s.bronze_table} WHERE date IS NOT NULL GROUP BY unit_id, date "
    f"HAVING count(DISTINCT ({', '.join(s.measure_names)}, 0)) >= 2"
    for s in DAILY_FEEDS
)

SENDER_QUALITY_MONTHLY_SQL = with_layers(FEEDS).rstrip() + f""",
rejects AS (SELECT feed, file_id, count(*) AS n FROM ({RAW_PARSE_REJECTS_SQL}) GROUP BY feed, file_id),
shards AS (SELECT file_id, arg_max(shard_id, landed_at) AS shard_id FROM landing_log GROUP BY file_id),
typed AS ({" UNION ALL ".join(
    f"SELECT '{s.feed}' AS feed, file_id, batch_date, ({', '.join(s.key)}, 0) AS key, ingestion_date > date AS late FROM {s.bronze_table}" for s in DAILY_FEEDS)}),
typed_events AS (SELECT 'ops_events' AS feed, file_id, batch_date, (event_id, 0) AS key, ingestion_date > date AS late FROM bronze_ops_events),
missing AS ({" UNION ALL ".join(
    f"SELECT '{s.feed}' AS feed, file_id, sum({' + '.join(f'({_trimmed(m.name)} IS NULL)::INT' for m in s.typed_measures)}) AS n "
    f"FROM {s.raw_table} GROUP BY file_id" for s in FEEDS)}),
counted AS (
  SELECT feed, shard_id, date_trunc('month', batch_date)::DATE AS month, count(*) AS row_count, count(*) - count(DISTINCT key) AS extra_rows, count(*) FILTER (WHERE late) AS late_rows
  FROM typed LEFT JOIN shards USING (file_id) GROUP BY ALL
  UNION ALL
  SELECT feed, shard_id, date_trunc('month', batch_date)::DATE AS month, count(*) AS row_count, count(*) - count(DISTINCT key) AS extra_rows, count(*) FILTER (WHERE late) AS late_rows
  FROM typed_events LEFT JOIN shards USING (file_id) GROUP BY ALL),
files AS (SELECT DISTINCT feed, file_id, date_trunc('month', batch_date)::DATE AS month FROM (SELECT feed, file_id, batch_date FROM typed UNION ALL SELECT feed, file_id, batch_date FROM typed_events)),
per_shard AS (SELECT f.feed, s.shard_id, f.month, sum(m.n) AS missing_values, coalesce(sum(r.n), 0) AS rejected_values
  FROM files f LEFT JOIN shards s USING (file_id) LEFT JOIN missing m USING (feed, file_id) LEFT JOIN rejects r USING (feed, file_id) GROUP BY ALL)
SELECT c.*, CAST(p.missing_values AS BIGINT) AS missing_values, CAST(p.rejected_values AS BIGINT) AS rejected_values
FROM counted c JOIN per_shard p ON p.feed = c.feed AND p.month = c.month AND p.shard_id IS NOT DISTINCT FROM c.shard_id
"""

IMPUTATION_SHARE_SQL = with_layers(DAILY_FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, unit_id, '{m.name}' AS measure, count(*) AS rows, "
    f"count(*) FILTER (WHERE {m.name}_was_missing) AS filled, "
    f"count(*) FILTER (WHERE {m.name}_was_missing) / count(*) AS filled_share FROM {s.silver_table} GROUP BY unit_id"
    for s in DAILY_FEEDS for m in s.flagged
)

MISSING_UNIT_DAYS_SQL = with_layers(DAILY_FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, r.unit_id, CAST(d.d AS DATE) AS date FROM "
    f"(SELECT unit_id, min(date) AS lo, max(date) AS hi FROM {s.silver_table} WHERE date IS NOT NULL GROUP BY unit_id) r, "
    f"LATERAL (SELECT * FROM range(r.lo, r.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)) d "
    f"WHERE NOT EXISTS (SELECT 1 FROM {s.silver_table} x WHERE x.unit_id = r.unit_id AND x.date = CAST(d.d AS DATE))"
    for s in DAILY_FEEDS
)

FEED_COMPLETENESS_DAILY_SQL = with_layers(DAILY_FEEDS) + "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH sp AS (SELECT unit_id, min(date) AS lo, max(date) AS hi FROM {s.silver_table} WHERE date IS NOT NULL GROUP BY unit_id),
  days AS (SELECT CAST(r AS DATE) AS date FROM (SELECT min(lo) AS lo, max(hi) AS hi FROM sp) b,
           LATERAL range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(r)),
  act AS (SELECT d.date, count(sp.unit_id) AS active_units FROM days d JOIN sp ON d.date BETWEEN sp.lo AND sp.hi
          GROUP BY d.date),
  rep AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE NOT ({' OR '.join(f'{m.name}_was_missing' for m in s.flagged)})) AS c
          FROM {s.silver_table} WHERE date IS NOT NULL GROUP BY date)
  SELECT '{s.feed}' AS feed, act.date, act.active_units, CAST(coalesce(rep.n, 0) AS BIGINT) AS reporting_units,
         CAST(coalesce(rep.c, 0) AS BIGINT) AS complete_units, coalesce(rep.n, 0) / act.active_units AS coverage,
         coalesce(rep.c, 0) / act.active_units AS complete_share
  FROM act LEFT JOIN rep ON rep.date = act.date)"""
    for s in DAILY_FEEDS
)

FEED_FRESHNESS_SQL = with_layers(FEEDS) + "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, unit_id, max(date) AS latest_date, max(ingestion_date) AS latest_arrival, "
    f"max(batch_date) AS latest_batch, CAST(max(ingestion_date - date) AS INTEGER) AS max_lag_days "
    f"FROM {s.bronze_table} GROUP BY unit_id"
    for s in FEEDS
)

UNEXPECTED_EVENT_TYPES_SQL = with_layers((OPS_EVENTS,)) + f"""
SELECT event_type, count(*) AS rows, count(DISTINCT event_id) AS events, count(DISTINCT unit_id) AS units
FROM bronze_ops_events
WHERE event_type IS NULL OR event_type NOT IN ({', '.join(repr(t) for t in KNOWN_EVENT_TYPES)})
GROUP BY event_type
"""

EVENT_TYPE_MIX_MONTHLY_SQL = with_layers((OPS_EVENTS,)) + """
, c AS (SELECT unit_id, CAST(date_trunc('month', date) AS DATE) AS month, event_type, count(*) AS events
        FROM silver_ops_events WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, events / sum(events) OVER (PARTITION BY unit_id, month) AS share FROM c
"""

_U = "(('0x' || substr(md5({salt} || '|' || {key}), 1, 8))::BIGINT / 4294967296.0)"


def unit_draw_sql(salt: str, key: str) -> str:
    return _U.format(salt=salt, key=key)


_KEY = "(CAST(unit_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'))"
_SALES_FACT = with_layers((SALES,), gold=True)

INJECT_NULLS_SQL = _SALES_FACT + f"""
SELECT unit_id, date,
       CASE WHEN {unit_draw_sql("'null:orders'", _KEY)} >= 0.01 THEN orders END AS orders,
       CASE WHEN {unit_draw_sql("'null:revenue'", _KEY)} >= 0.01 THEN revenue END AS revenue
FROM fact_sales_daily WHERE date IS NOT NULL
"""

INJECT_DUPLICATES_SQL = (
    INJECT_NULLS_SQL.rstrip().replace("\nSELECT unit_id, date,\n", "\n, nulled AS (SELECT unit_id, date,\n", 1)
    + f""")
, drawn AS (SELECT *, {unit_draw_sql("'dup'", _KEY)} AS u, {_KEY} AS k FROM nulled)
, pick AS (SELECT * FROM drawn WHERE u < 0.005
           UNION ALL
           SELECT * FROM (SELECT * FROM drawn ORDER BY u, k LIMIT 1) WHERE NOT EXISTS (SELECT 1 FROM drawn WHERE u < 0.005))
SELECT unit_id, date, orders, revenue, 0 AS copy FROM nulled
UNION ALL
SELECT unit_id, date, orders, revenue, 1 AS copy FROM pick
"""
)

_K2 = f"({_KEY} || '|' || CAST(copy AS VARCHAR))"

INJECT_LATE_ARRIVALS_SQL = (
    INJECT_DUPLICATES_SQL.rstrip().replace("\nSELECT unit_id, date, orders, revenue, 0 AS copy FROM nulled",
                                           "\n, duped AS (SELECT unit_id, date, orders, revenue, 0 AS copy FROM nulled", 1)
    + f""")
SELECT *, CASE WHEN {unit_draw_sql("'late'", _K2)} < 0.02
               THEN CAST(date + CAST(1 + floor(5 * {unit_draw_sql("'delay'", _K2)}) AS INTEGER) AS DATE) ELSE date END AS ingestion_date
FROM duped
"""
)

INJECT_INCIDENT_SQL = _SALES_FACT + """
SELECT unit_id, date,
       CASE WHEN date >= DATE '2025-07-20' AND date < DATE '2025-07-23'
            THEN CAST(round_even(orders * 0.75, 0) AS INTEGER) ELSE orders END AS orders,
       CASE WHEN date >= DATE '2025-07-20' AND date < DATE '2025-07-23' THEN revenue * 0.70 ELSE revenue END AS revenue
FROM fact_sales_daily
"""

ASSIGN_EVENT_IDS_SQL = with_layers((OPS_EVENTS,)) + """
SELECT 'evt-' || lpad(CAST(n AS VARCHAR), CAST(greatest(6, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS event_id,
       source_event_id, unit_id, date, event_type, event_count
FROM (SELECT row_number() OVER (ORDER BY date, unit_id, event_id NULLS LAST) AS n, event_id AS source_event_id,
             unit_id, date, event_type, event_count FROM silver_ops_events WHERE date IS NOT NULL)
"""

_ROW_KEY = ("concat_ws('|', coalesce(CAST(unit_id AS VARCHAR), ''), coalesce(date, ''), coalesce(orders, ''), "
            "coalesce(revenue, ''), coalesce(ingestion_date, ''), coalesce(strftime(batch_date, '%Y-%m-%d'), ''), "
            "coalesce(CAST(file_id AS VARCHAR), ''))")

AUDIT_SAMPLE_SQL = f"SELECT * FROM raw_sales WHERE {unit_draw_sql(chr(39) + 'audit' + chr(39), _ROW_KEY)} < 0.001"

COMPLETE_ROWS_SQL = with_layers((SALES,)) + "SELECT * FROM bronze_sales WHERE orders IS NOT NULL AND revenue IS NOT NULL"

APPROX_TOP_EVENT_UNITS_SQL = with_layers((OPS_EVENTS,)) + """
SELECT unit_id, count(*) AS events FROM silver_ops_events GROUP BY unit_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_ops_events)
"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
