"""Quality-check jobs over a full run of the pipeline, and landing checks.

The checks read the tables of a run as :class:`Layers` builds them from the
raw root; each returns a report with a ``passed`` column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.reshape import union_all
from ..operators.typed import bronze_schema
from ..sources.raw import read_landing_log
from ..sources.tables import fresh_path
from ..specs import FEEDS, OPS_EVENTS, FeedSpec
from .incremental import refresh_all
from .layers import CALENDAR_END, CALENDAR_START, StoredLayers, fact_columns, layers_for, silver_columns


def _ddl_pairs(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


DIM_DATE_COLUMNS = [("date", "date"), ("year", "int"), ("month", "int"), ("quarter", "int"),
                    ("day_of_week", "int"), ("day_name", "string"), ("is_weekend", "boolean")]
METRIC_DAILY_COLUMNS = [("unit_id", "bigint"), ("date", "date"), ("metric_name", "string"), ("value", "double")]


def table_schemas() -> dict[str, list[tuple[str, str]]]:
    """Expected columns and Spark type names of the twenty tables of a run, in layer order."""
    out: dict[str, list[tuple[str, str]]] = {}
    for s in FEEDS:
        out[s.bronze_table] = _ddl_pairs(bronze_schema(s))
    for s in FEEDS:
        out[s.silver_table] = silver_columns(s)
    for s in FEEDS:
        out[s.fact] = fact_columns(s)
    out["dim_date"] = DIM_DATE_COLUMNS
    out["fact_metric_daily"] = METRIC_DAILY_COLUMNS
    return out


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the twenty tables of a run; passed when above zero."""
    return quality.check_non_empty(layers_for(spark, root).tables())


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each stored table's columns and types against its declared schema; silver must not carry ingestion_date.

    Over raw tables the job first runs a full refresh, and then looks at what that wrote.
    """
    layers = layers_for(spark, root)
    if not isinstance(layers, StoredLayers):
        out = fresh_path(spark, "refresh")
        refresh_all(spark, root, out)
        layers = StoredLayers(spark, out)
    tables = layers.written_tables()
    absent = {s.silver_table: ["ingestion_date"] for s in FEEDS}
    return quality.check_schema(spark, tables, table_schemas(), absent)


def required_columns(s: FeedSpec) -> list[str]:
    if s.is_event_log:
        return ["unit_id", "event_type", "event_count"]
    return ["unit_id", *s.measure_names, *[f"{m.name}_was_missing" for m in s.flagged]]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in the columns every silver table must fill."""
    layers = layers_for(spark, root)
    return union_all([quality.check_not_null(layers.silver(s), required_columns(s), s.silver_table) for s in FEEDS])


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per business key in every silver table."""
    layers = layers_for(spark, root)
    return union_all([quality.check_unique_key(layers.silver(s), list(s.key), s.silver_table) for s in FEEDS])


def check_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning the event log kept exactly one row per event id and removed only re-sends."""
    layers = layers_for(spark, root)
    return quality.check_reconciliation(layers.bronze(OPS_EVENTS), layers.silver(OPS_EVENTS), "event_id")


def check_metric_cardinality(spark: SparkSession, root: str, minimum: int = 10) -> DataFrame:
    """The long table carries at least ``minimum`` metrics and exactly its four columns."""
    long = layers_for(spark, root).written_tables()["fact_metric_daily"]
    return quality.check_min_distinct(long, "metric_name", minimum, [c for c, _ in METRIC_DAILY_COLUMNS])


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed at each layer: raw, bronze, silver and gold."""
    layers = layers_for(spark, root)
    frames = []
    for s in FEEDS:
        for stage, df in (("raw", layers.raw(s)), ("bronze", layers.bronze(s)),
                          ("silver", layers.silver(s)), ("gold", layers.fact(s))):
            frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(s.feed).alias("feed"), F.lit(stage).alias("stage"), "row_count"))
    return union_all(frames)


def distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and exact distinct business keys as sent in each raw table (NULL is a value)."""
    layers = layers_for(spark, root)
    frames = []
    for s in FEEDS:
        keyed = layers.raw(s).select("event_id") if s.is_event_log else layers.bronze(s).select("unit_id", "date")
        frames.append(quality.distinct_count(keyed, keyed.columns).select(
            F.lit(s.raw_table).alias("table_name"), "row_count", "distinct_keys"))
    return union_all(frames)


def presence_from_counts(
    counts: DataFrame, start: date | str = CALENDAR_START, end: date | str = CALENDAR_END
) -> DataFrame:
    """Per shard, expected feed and batch date in the range: present, landings and passed.

    ``counts`` holds landings per (shard_id, feed, batch_date).  A shard's
    expected feeds are those it ever landed.  Each (shard, feed) row is
    expanded over the calendar range by a generator, not a cross join, and
    meets the counts in an equi-join.
    """
    s, e = date.fromisoformat(str(start)), date.fromisoformat(str(end))
    expected = counts.select("shard_id", "feed").distinct()
    grid = expected.select("shard_id", "feed",
                           F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))).alias("batch_date"))
    joined = grid.join(counts, ["shard_id", "feed", "batch_date"], "left").select(
        "shard_id", "feed", "batch_date",
        (F.coalesce(F.col("landings"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("landings"), F.lit(0)).cast("bigint").alias("landings"),
    )
    # One flag for the whole report: a scalar subquery (partial min per task),
    # not a window over all rows.
    every_present = joined.agg(F.min(F.col("present").cast("int"))).scalar()
    return joined.withColumn("passed", F.coalesce(every_present == 1, F.lit(True)))


def landing_presence(
    log: DataFrame, start: date | str = CALENDAR_START, end: date | str = CALENDAR_END
) -> DataFrame:
    """Presence report straight from landing-log rows."""
    counts = log.groupBy("shard_id", "feed", "batch_date").agg(F.count(F.lit(1)).alias("landings"))
    return presence_from_counts(counts, start, end)


def check_landing(spark: SparkSession, root: str) -> DataFrame:
    """For every shard and 2025 batch date, whether each feed the shard sends has landed."""
    return landing_presence(read_landing_log(spark, root))


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each file of the landing log or cited by raw rows: ok, relanded, empty or unlogged."""
    layers = layers_for(spark, root)
    log = read_landing_log(spark, root).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landings"), F.min("feed").alias("log_feed"))
    raw = union_all([layers.raw(s).select("file_id", F.lit(s.feed).alias("raw_feed")) for s in FEEDS])
    cited = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("raw_rows"), F.min("raw_feed").alias("raw_feed"))
    j = log.join(cited, "file_id", "full_outer")
    landings = F.coalesce(F.col("landings"), F.lit(0)).cast("bigint")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    status = (F.when(landings == 0, "unlogged").when(raw_rows == 0, "empty")
              .when(landings > 1, "relanded").otherwise("ok"))
    return j.select("file_id", F.coalesce("log_feed", "raw_feed").alias("feed"),
                    landings.alias("landings"), raw_rows.alias("raw_rows"), status.alias("status"))


__all__ = [
    "check_landing",
    "check_metric_cardinality",
    "check_non_empty",
    "check_not_null",
    "check_reconciliation",
    "check_schema",
    "check_unique_key",
    "distinct_count",
    "landing_presence",
    "presence_from_counts",
    "landing_reconciliation",
    "stage_row_counts",
    "table_schemas",
]
