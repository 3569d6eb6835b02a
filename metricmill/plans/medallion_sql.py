"""Reference SQL for the medallion tables, in DuckDB's dialect.

Each constant is a self-contained query over the raw tables registered as
views under their own names (``raw_sales``, ...).  It states what a job must
return in plain SQL -- window ``row_number`` for the survivor, window ``avg``
for the unit mean -- independently of the Spark plan, and the tests compare
the two.  Fragments are generated from the feed specs so that both sides
follow the same declared feeds.
"""

from __future__ import annotations

import re

from ..specs import DAILY_FEEDS, DOUBLE, FEEDS, FILL_LABEL, FILL_MEAN, FILL_ZERO, INT, OPS_EVENTS, FeedSpec

_PAD = "' ' || chr(9)"


def _trimmed(c: str) -> str:
    return f"nullif(trim({c}, {_PAD}), '')"


def _date(c: str) -> str:
    t = _trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END"


def _int(c: str) -> str:
    t = _trimmed(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN try_cast(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END")


def _double(c: str) -> str:
    t = _trimmed(c)
    d = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN try_cast({t} AS DOUBLE) END")
    return f"CASE WHEN isfinite({d}) THEN {d} END"


def typed_select(s: FeedSpec) -> str:
    """SELECT list typing one raw table into bronze columns."""
    parts = []
    kinds = {m.name: m.kind for m in s.measures}
    for c in s.raw_columns():
        if c in ("date", "ingestion_date"):
            parts.append(f"{_date(c)} AS {c}")
        elif kinds.get(c) == INT:
            parts.append(f"{_int(c)} AS {c}")
        elif kinds.get(c) == DOUBLE:
            parts.append(f"{_double(c)} AS {c}")
        elif c in ("event_id", "event_type"):
            parts.append(f"nullif({c}, '') AS {c}")
        else:
            parts.append(c)
    return ", ".join(parts)


def bronze_cte(s: FeedSpec, batch_upto: str | None = None) -> str:
    src = s.raw_table
    if batch_upto is not None:
        src = f"(SELECT * FROM {s.raw_table} WHERE batch_date <= DATE '{batch_upto}') AS {s.raw_table}"
    return f"{s.bronze_table} AS (SELECT {typed_select(s)} FROM {src})"


def _survivor_order(s: FeedSpec) -> str:
    if s.is_event_log:
        cols = ["ingestion_date", "batch_date", "unit_id", "date", "event_type", "event_count"]
    else:
        cols = ["ingestion_date", "batch_date", *s.measure_names]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def silver_cte(s: FeedSpec) -> str:
    keys = ", ".join(s.key)
    kept = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_survivor_order(s)}) AS rn "
            f"FROM {s.bronze_table}) WHERE rn = 1")
    cols = []
    if s.is_event_log:
        cols.append("k.event_id")
    cols += ["k.unit_id", "k.date"]
    for m in s.measures:
        c = f"k.{m.name}"
        if m.fill == FILL_ZERO:
            cols.append(f"coalesce({c}, 0) AS {m.name}")
        elif m.fill == FILL_MEAN:
            cols.append(f"coalesce({c}, avg({c}) OVER (PARTITION BY k.unit_id)) AS {m.name}")
        elif m.fill == FILL_LABEL:
            cols.append(f"coalesce({c}, '{m.label}') AS {m.name}")
        else:
            cols.append(c)
    cols += [f"k.{m.name} IS NULL AS {m.name}_was_missing" for m in s.flagged]
    return f"{s.silver_table} AS (SELECT {', '.join(cols)} FROM ({kept}) AS k)"


def fact_cte(s: FeedSpec) -> str:
    if s.is_event_log:
        return (f"{s.fact} AS (SELECT unit_id, date, event_type, CAST(sum(event_count) AS BIGINT) AS event_count "
                f"FROM {s.silver_table} GROUP BY ALL)")
    return f"{s.fact} AS (SELECT unit_id, date, {', '.join(s.measure_names)} FROM {s.silver_table})"


def metric_cte() -> str:
    parts = []
    for s in DAILY_FEEDS:
        for col, metric in s.metrics.items():
            parts.append(f"SELECT unit_id, date, '{metric}' AS metric_name, CAST({col} AS DOUBLE) AS value FROM {s.fact}")
    parts.append(f"SELECT unit_id, date, '{OPS_EVENTS.metric_prefix}' || event_type AS metric_name, "
                 f"CAST(event_count AS DOUBLE) AS value FROM {OPS_EVENTS.fact}")
    return "fact_metric_daily AS (" + " UNION ALL ".join(parts) + ")"


def with_layers(feeds: tuple[FeedSpec, ...], gold: bool = False, metrics: bool = False,
                batch_upto: str | None = None) -> str:
    """WITH clause defining bronze, silver and optionally gold CTEs for the given feeds."""
    ctes = [bronze_cte(s, batch_upto) for s in feeds] + [silver_cte(s) for s in feeds]
    if gold or metrics:
        ctes += [fact_cte(s) for s in feeds]
    if metrics:
        ctes.append(metric_cte())
    return "WITH " + ",\n".join(ctes) + "\n"


def _select_bronze(s: FeedSpec) -> str:
    return with_layers((s,)) + f"SELECT * FROM {s.bronze_table}"


def _select_silver(s: FeedSpec) -> str:
    return with_layers((s,)) + f"SELECT * FROM {s.silver_table}"


def _select_fact(s: FeedSpec) -> str:
    return with_layers((s,), gold=True) + f"SELECT * FROM {s.fact}"


BRONZE_SQL: dict[str, str] = {s.bronze_table: _select_bronze(s) for s in FEEDS}
SILVER_SQL: dict[str, str] = {s.silver_table: _select_silver(s) for s in FEEDS}
FACT_SQL: dict[str, str] = {s.fact: _select_fact(s) for s in FEEDS}
METRIC_LAYERS_SQL = with_layers(FEEDS, metrics=True)
FACT_METRIC_DAILY_SQL = METRIC_LAYERS_SQL + "SELECT * FROM fact_metric_daily"

RESTATEMENT_DIFF_SQL = f"""
WITH old AS ({with_layers(FEEDS, metrics=True, batch_upto='2025-12-31')} SELECT * FROM fact_metric_daily),
new AS ({METRIC_LAYERS_SQL} SELECT * FROM fact_metric_daily)
SELECT coalesce(o.unit_id, n.unit_id) AS unit_id, coalesce(o.date, n.date) AS date,
       coalesce(o.metric_name, n.metric_name) AS metric_name, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.metric_name IS NULL THEN 'added' WHEN n.metric_name IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n
  ON o.unit_id = n.unit_id AND o.date IS NOT DISTINCT FROM n.date AND o.metric_name = n.metric_name
WHERE o.metric_name IS NULL OR n.metric_name IS NULL
   OR (o.value IS NULL) <> (n.value IS NULL)
   OR abs(o.value - n.value) > 1e-9 * greatest(abs(o.value), abs(n.value))
"""

# Each raw table without the rows of one batch, then the long table over what is left.
WITHDRAW_BATCH_SQL = "WITH " + ", ".join(
    f"{s.raw_table}_left AS (SELECT * FROM {s.raw_table} WHERE batch_date <> DATE '2025-07-20')" for s in FEEDS
) + ",\n" + re.sub(r"FROM (raw_\w+)", r"FROM \1_left", METRIC_LAYERS_SQL).removeprefix("WITH ") + "SELECT * FROM fact_metric_daily"

LAND_RAW_BATCH_SQL = ("SELECT unit_id, nullif(date, '') AS date, nullif(orders, '') AS orders, "
                      "nullif(revenue, '') AS revenue, nullif(ingestion_date, '') AS ingestion_date, batch_date, file_id "
                      "FROM raw_sales")

RAW_PARSE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.feed}' AS feed, file_id, unit_id, '{c}' AS column_name, {c} AS raw_value FROM {s.raw_table} "
    f"WHERE {_trimmed(c)} IS NOT NULL AND "
    f"({_date(c) if c in ('date', 'ingestion_date') else (_int(c) if k == INT else _double(c))}) IS NULL"
    for s in FEEDS
    for c, k in [(c, next((m.kind for m in s.measures if m.name == c), None)) for c in s.raw_columns()]
    if c in ("date", "ingestion_date") or k in (INT, DOUBLE)
)

__all__ = [
    "BRONZE_SQL",
    "FACT_METRIC_DAILY_SQL",
    "FACT_SQL",
    "LAND_RAW_BATCH_SQL",
    "RESTATEMENT_DIFF_SQL",
    "METRIC_LAYERS_SQL",
    "RAW_PARSE_REJECTS_SQL",
    "SILVER_SQL",
    "WITHDRAW_BATCH_SQL",
    "with_layers",
]
