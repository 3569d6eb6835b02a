"""Declarative description of the six feeds.

Every job in the package is driven by a :class:`FeedSpec`: which text columns
the landed file carries, how each is typed, which key identifies a business
row, how missing values are filled and what each measure is called in the long
metric table.  Adding a feed means adding a spec, not a job.
"""

from __future__ import annotations

from dataclasses import dataclass

# How a measure is typed and filled.
INT = "int"
DOUBLE = "double"
TEXT = "text"

FILL_ZERO = "zero"      # counts: missing becomes 0
FILL_MEAN = "mean"      # amounts and rates: missing becomes the unit's mean
FILL_LABEL = "label"    # categories: missing becomes a fixed label
FILL_NONE = None


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str                      # INT, DOUBLE or TEXT
    fill: str | None = FILL_NONE
    flag: bool = True              # add <name>_was_missing before filling
    metric: str | None = None      # name in the long table, None if not a metric
    label: str | None = None       # fill value for FILL_LABEL


@dataclass(frozen=True)
class FeedSpec:
    feed: str                      # short name: sales, web_traffic, ...
    measures: tuple[Measure, ...]
    key: tuple[str, ...] = ("unit_id", "date")
    # Columns of the landed CSV file, in file order (envelope columns excluded).
    file_columns: tuple[str, ...] = ()
    fact: str = ""
    is_event_log: bool = False
    category: str | None = None    # event logs: column that becomes a metric name
    category_value: str | None = None
    metric_prefix: str = ""

    @property
    def raw_table(self) -> str:
        return f"raw_{self.feed}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.feed}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.feed}"

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    @property
    def typed_measures(self) -> list[Measure]:
        """Measures that go through a typing rule (integer or double)."""
        return [m for m in self.measures if m.kind in (INT, DOUBLE)]

    @property
    def flagged(self) -> list[Measure]:
        return [m for m in self.measures if m.flag]

    @property
    def metrics(self) -> dict[str, str]:
        return {m.name: m.metric for m in self.measures if m.metric}

    def raw_columns(self) -> list[str]:
        """Columns of the raw table, in table order: file columns, then the envelope."""
        return [*self.file_columns, "batch_date", "file_id"]


def _daily(feed: str, fact: str, *measures: Measure) -> FeedSpec:
    cols = ("unit_id", "date", *[m.name for m in measures], "ingestion_date")
    return FeedSpec(feed=feed, measures=tuple(measures), file_columns=cols, fact=fact)


SALES = _daily(
    "sales",
    "fact_sales_daily",
    Measure("orders", INT, FILL_ZERO, metric="orders"),
    Measure("revenue", DOUBLE, FILL_MEAN, metric="revenue"),
)
WEB_TRAFFIC = _daily(
    "web_traffic",
    "fact_traffic_daily",
    Measure("visits", INT, FILL_ZERO, metric="traffic_visits"),
    Measure("unique_visitors", INT, FILL_ZERO, metric="traffic_unique_visitors"),
)
APP_PERFORMANCE = _daily(
    "app_performance",
    "fact_performance_daily",
    Measure("avg_response_time_ms", DOUBLE, FILL_MEAN, metric="avg_response_time_ms"),
    Measure("error_rate_pct", DOUBLE, FILL_MEAN, metric="error_rate_pct"),
)
MARKETING = _daily(
    "marketing",
    "fact_marketing_daily",
    Measure("spend", DOUBLE, FILL_MEAN, metric="marketing_spend"),
)
CUSTOMERS = _daily(
    "customers",
    "fact_customers_daily",
    Measure("new_customers", INT, FILL_ZERO, metric="new_customers"),
    Measure("churned_customers", INT, FILL_ZERO, metric="churned_customers"),
)
OPS_EVENTS = FeedSpec(
    feed="ops_events",
    measures=(
        Measure("event_type", TEXT, FILL_LABEL, flag=False, label="unknown"),
        Measure("event_count", INT, FILL_ZERO, flag=False),
    ),
    key=("event_id",),
    file_columns=("event_id", "unit_id", "date", "event_type", "event_count", "ingestion_date"),
    fact="fact_ops_events_daily",
    is_event_log=True,
    category="event_type",
    category_value="event_count",
    metric_prefix="ops_events_",
)

DAILY_FEEDS: tuple[FeedSpec, ...] = (SALES, WEB_TRAFFIC, APP_PERFORMANCE, MARKETING, CUSTOMERS)
FEEDS: tuple[FeedSpec, ...] = (*DAILY_FEEDS, OPS_EVENTS)
BY_NAME: dict[str, FeedSpec] = {s.feed: s for s in FEEDS}

# The nine fixed metrics of the long table, in feed order.
FIXED_METRICS: tuple[str, ...] = tuple(m for s in DAILY_FEEDS for m in s.metrics.values())
# Those that add up across units; response times and error rates don't.
ADDITIVE_METRICS: tuple[str, ...] = tuple(m for m in FIXED_METRICS if m not in APP_PERFORMANCE.metrics.values())

# Event types the operations log is expected to carry.
KNOWN_EVENT_TYPES: tuple[str, ...] = ("deploy", "incident", "config_change", "scheduled_maintenance")


def spec(feed: str) -> FeedSpec:
    """Look a feed up by short name (``sales``) or raw table name (``raw_sales``)."""
    name = feed[4:] if feed.startswith("raw_") else feed
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(BY_NAME)}") from None


__all__ = [
    "ADDITIVE_METRICS",
    "APP_PERFORMANCE",
    "CUSTOMERS",
    "DAILY_FEEDS",
    "DOUBLE",
    "FEEDS",
    "FILL_LABEL",
    "FILL_MEAN",
    "FILL_ZERO",
    "FIXED_METRICS",
    "INT",
    "KNOWN_EVENT_TYPES",
    "MARKETING",
    "OPS_EVENTS",
    "SALES",
    "TEXT",
    "WEB_TRAFFIC",
    "FeedSpec",
    "Measure",
    "spec",
]
