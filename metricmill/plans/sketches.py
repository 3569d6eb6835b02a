"""Approximate monitoring aggregates: quantiles, distinct counts and heavy producers.

These use Spark's mergeable sketches (quantile summaries, HyperLogLog++), so
each task builds a small sketch of its rows and only sketches cross the
network; no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import OPS_EVENTS
from .layers import layers_for

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ target relative standard deviation.
DISTINCT_RSD = 0.01


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: exact count and approximate p50, p90 and p99 (values that occur in the data)."""
    long = layers_for(spark, root).metric_daily().where(F.col("date").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = long.groupBy("metric_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("metric_name", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def approx_distinct_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows sent and an estimate of distinct event ids (re-sends counted once)."""
    b = layers_for(spark, root).bronze(OPS_EVENTS).where(F.col("date").isNotNull() & F.col("event_id").isNotNull())
    return b.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_id", DISTINCT_RSD).alias("distinct_events"),
    )


def top_producers(events: DataFrame, key: str = "unit_id", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting per key is a partial aggregate, so a key holding a large share of
    the rows is summed on the map side; the total is a scalar subquery.  The
    counts are exact, which meets any approximation bound.
    """
    per_key = events.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    total = events.agg(F.count(F.lit(1))).scalar()
    return per_key.where(F.col("events") >= F.lit(share) * total)


def approx_top_event_units(spark: SparkSession, root: str) -> DataFrame:
    """Units emitting at least 1% of all cleaned events, with their event counts."""
    return top_producers(layers_for(spark, root).silver(OPS_EVENTS), "unit_id", 0.01)


__all__ = ["approx_distinct_events_daily", "approx_metric_quantiles", "approx_top_event_units", "top_producers"]
