"""Every layer of the metrics pipeline as lazily built DataFrames.

``Layers(spark, root)`` describes raw -> bronze -> silver -> gold over the raw
tables in ``root`` without running anything: each accessor returns a
DataFrame whose plan reaches back to the Parquet scans, so Catalyst prunes
columns and pushes filters all the way down, and a query that needs only one
feed reads only that feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..operators.cleaning import clean
from ..operators.reshape import category_metrics, daily_fact, event_fact, to_metrics, union_all
from ..operators.typed import bronze_schema, type_feed
from ..sources.raw import read_raw
from ..sources.tables import child_names
from ..sources.warehouse import Warehouse
from ..specs import DAILY_FEEDS, FEEDS, OPS_EVENTS, FeedSpec, spec

# The calendar year the feeds describe; the date dimension covers it by default.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2025, 12, 31)

METRIC_SCHEMA = "unit_id bigint, date date, metric_name string, value double"
SILVER_TYPES = {"int": "int", "double": "double", "text": "string"}


def date_spine(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """Every date from ``start`` to ``end``, both included, one row each."""
    s, e = date.fromisoformat(str(start)), date.fromisoformat(str(end))
    if s > e:
        raise ValueError(f"date range is empty: {s} is after {e}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))).alias("date")
    )


def dim_date(spark: SparkSession, start: date | str = CALENDAR_START, end: date | str = CALENDAR_END) -> DataFrame:
    """The date dimension: one row per day with its calendar attributes."""
    return date_spine(spark, start, end).withColumns(calendar_columns("date"))


class Layers:
    """Raw, bronze, silver and gold DataFrames over one raw root.

    ``batch_upto`` restricts every layer to batches landed on or before that
    date, which is how the pipeline looked at that point in time.
    """

    def __init__(self, spark: SparkSession, root: str, batch_upto: date | str | None = None):
        self.spark = spark
        self.root = root
        self.batch_upto = batch_upto
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _get(self, layer: str, feed: str, build) -> DataFrame:
        key = (layer, feed)
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def raw(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("raw", s.feed, lambda: read_raw(self.spark, self.root, s, self.batch_upto))

    def bronze(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("bronze", s.feed, lambda: type_feed(self.raw(s), s))

    def silver(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("silver", s.feed, lambda: clean(self.bronze(s), s))

    def fact(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        if s.is_event_log:
            return self._get("fact", s.feed, lambda: event_fact(self.silver(s), s.category, s.category_value))
        return self._get("fact", s.feed, lambda: daily_fact(self.silver(s), s.measure_names))

    def metric_frames(self) -> list[DataFrame]:
        return [*[to_metrics(self.fact(s), s.metrics) for s in DAILY_FEEDS], self.event_metrics()]

    def event_metrics(self) -> DataFrame:
        """The part of the long table that comes from operations events."""
        return category_metrics(self.fact(OPS_EVENTS), OPS_EVENTS.category, OPS_EVENTS.category_value, OPS_EVENTS.metric_prefix)

    def metric_daily(self) -> DataFrame:
        """The long table ``(unit_id, date, metric_name, value)`` over all six feeds."""
        return self._get("gold", "metric_daily", lambda: union_all(self.metric_frames()))

    def dim_date(self, start: date | str = CALENDAR_START, end: date | str = CALENDAR_END) -> DataFrame:
        return dim_date(self.spark, start, end)

    def tables(self) -> dict[str, DataFrame]:
        """The twenty tables of a full run, by name, in layer order."""
        out: dict[str, DataFrame] = {}
        for s in FEEDS:
            out[s.bronze_table] = self.bronze(s)
        for s in FEEDS:
            out[s.silver_table] = self.silver(s)
        for s in FEEDS:
            out[s.fact] = self.fact(s)
        out["dim_date"] = self.dim_date()
        out["fact_metric_daily"] = self.metric_daily()
        return out

    def written_tables(self) -> dict[str, DataFrame]:
        """The twenty tables with the columns and types that they really have."""
        return self.tables()


class BronzeLayers(Layers):
    """The same layers over bronze rows that are given, by feed name."""

    def __init__(self, spark: SparkSession, bronze: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._memo.update({("bronze", feed): rows for feed, rows in bronze.items()})


class StoredLayers(Layers):
    """The same layers read from a warehouse written by a full refresh.

    Analyses over stored gold tables read only the columns and days they
    need instead of recomputing typing, de-duplication and fills from raw
    text every time.  All tables come from the state that is current when the
    object is made.  Raw rows are not part of a warehouse.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.warehouse = Warehouse(spark, warehouse)
        self.state = self.warehouse.current()

    def _stored(self, name: str, schema: str | None = None) -> DataFrame:
        return self.warehouse.read(self.state, name, schema)

    def raw(self, feed: FeedSpec | str) -> DataFrame:
        raise ValueError("a warehouse holds bronze and later layers; read raw rows from the raw root")

    def bronze(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("bronze", s.feed, lambda: self._stored(s.bronze_table, bronze_schema(s)))

    def silver(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("silver", s.feed, lambda: self._stored(s.silver_table, _ddl(silver_columns(s))))

    def fact(self, feed: FeedSpec | str) -> DataFrame:
        s = feed if isinstance(feed, FeedSpec) else spec(feed)
        return self._get("fact", s.feed, lambda: self._stored(s.fact, _ddl(fact_columns(s))))

    def metric_daily(self) -> DataFrame:
        return self._get("gold", "metric_daily", lambda: self._stored("fact_metric_daily", METRIC_SCHEMA))

    def dim_date(self) -> DataFrame:
        return self._stored("dim_date")

    def written_tables(self) -> dict[str, DataFrame]:
        return {name: self._stored(name) for name in self.tables()}


def silver_columns(s: FeedSpec) -> list[tuple[str, str]]:
    """Columns and Spark type names of a feed's silver table."""
    cols = [("event_id", "string")] if s.is_event_log else []
    cols += [("unit_id", "bigint"), ("date", "date")]
    cols += [(m.name, SILVER_TYPES[m.kind]) for m in s.measures]
    return cols + [(f"{m.name}_was_missing", "boolean") for m in s.flagged]


def fact_columns(s: FeedSpec) -> list[tuple[str, str]]:
    """Columns and Spark type names of a feed's daily fact table."""
    if s.is_event_log:
        return [("unit_id", "bigint"), ("date", "date"), ("event_type", "string"), ("event_count", "bigint")]
    return [c for c in silver_columns(s) if not c[0].endswith("_was_missing")]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns)


def layers_for(spark: SparkSession, root: str) -> Layers:
    """Layers over ``root``: a warehouse when a refresh has finished there, otherwise a folder of raw tables."""
    return StoredLayers(spark, root) if child_names(spark, f"{root.rstrip('/')}/_commits") else Layers(spark, root)


__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "METRIC_SCHEMA",
    "BronzeLayers",
    "Layers",
    "StoredLayers",
    "date_spine",
    "dim_date",
    "fact_columns",
    "layers_for",
    "silver_columns",
]
