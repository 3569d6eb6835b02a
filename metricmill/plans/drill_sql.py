"""Reference SQL for the rehearsal of an incident, in DuckDB's dialect.

Repeats and late arrivals carry the same values as their originals, so the
pipeline has to undo them completely and they don't occur here.
"""

from __future__ import annotations

from ..specs import DAILY_FEEDS, FILL_ZERO, INT, Measure
from .checks_sql import unit_draw_sql
from .drill import FACTORS, TRUNCATED
from .medallion_sql import with_layers

_HIT = "date BETWEEN DATE '2025-07-20' AND DATE '2025-07-22'"


def _scaled(m: Measure) -> str:
    if m.name not in FACTORS:
        return m.name
    exact = f"{m.name} * CAST({FACTORS[m.name]} AS DOUBLE)"
    if m.kind == INT:
        exact = f"trunc({exact})" if m.name in TRUNCATED else f"round_even({exact}, 0)"
    return f"CASE WHEN {_HIT} THEN {exact} ELSE {m.name} END"


_PLANTED = " UNION ALL ".join(
    f"""SELECT unit_id, date, '{m.metric}' AS metric_name, CAST({_scaled(m)} AS DOUBLE) AS planted_value, {m.fill == FILL_ZERO} AS counted,
       {m.name} IS NOT NULL AND {unit_draw_sql(f"'null:{m.name}'", "unit_id || '|' || strftime(date, '%Y-%m-%d')")} < 0.01 AS blanked
FROM {s.fact} WHERE date IS NOT NULL""" for s in DAILY_FEEDS for m in s.measures)

INCIDENT_DRILL_SQL = with_layers(DAILY_FEEDS, gold=True).rstrip() + f""",
planted AS ({_PLANTED}),
filled AS (SELECT *, CASE WHEN NOT blanked THEN planted_value WHEN counted THEN 0
                     ELSE avg(planted_value) FILTER (NOT blanked) OVER (PARTITION BY unit_id, metric_name) END AS final_value FROM planted),
based AS (SELECT *, CASE WHEN row_number() OVER w > 10 THEN avg(final_value) OVER (w ROWS BETWEEN 10 PRECEDING AND 2 PRECEDING) END AS baseline
          FROM filled WINDOW w AS (PARTITION BY unit_id, metric_name ORDER BY date))
SELECT unit_id, date, metric_name, planted_value, blanked, final_value, baseline, coalesce(final_value < 0.85 * baseline, false) AS detected
FROM based WHERE {_HIT}
"""

__all__ = ["INCIDENT_DRILL_SQL"]
