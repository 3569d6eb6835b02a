"""What was known about each day, and from which landed batch on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import survivor_order
from ..operators.reshape import union_all, union_apart
from ..specs import ADDITIVE_METRICS, DAILY_FEEDS, FeedSpec
from .layers import layers_for


def known_rows(bronze: DataFrame, s: FeedSpec) -> DataFrame:
    """For each unit, day and batch that has rows for them: the row that counts once that batch has landed.

    It is the survivor among all batches so far.  Each batch is first reduced to
    its own best row, so a day sent over and over in one batch stays one row.
    """
    # The greatest struct is the row that the survivor order puts first; of equal rows the smallest file is named.
    best = F.struct(*survivor_order(s), (-F.col("file_id")).alias("file"))
    of_batch = bronze.where(F.col("date").isNotNull()).groupBy(*s.key, F.col("batch_date").alias("landed")).agg(F.max(best).alias("best"))
    so_far = Window.partitionBy(*s.key).orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)
    return of_batch.select(*s.key, "landed", F.max("best").over(so_far).alias("best"))


def value_versions(bronze: DataFrame, s: FeedSpec) -> DataFrame:
    """One row per unit, day, metric and stretch of batches over which its value stayed the same."""
    pairs = F.array(*[F.struct(F.lit(metric).alias("metric_name"), F.col(f"best.{c}").cast("double").alias("value")) for c, metric in s.metrics.items()])
    values = known_rows(bronze, s).select(*s.key, "landed", (-F.col("best.file")).alias("file_id"), F.inline(pairs))
    series = Window.partitionBy(*s.key, "metric_name").orderBy("landed")
    changed = (F.row_number().over(series) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(series))
    starts = values.withColumn("changed", changed).where("changed")
    return starts.select(*s.key, "metric_name", F.row_number().over(series).cast("int").alias("version"), "value",
                         F.col("landed").alias("valid_from"), F.lead("landed").over(series).alias("valid_to"), "file_id")


def metric_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value ever known for each unit, day and measure, with the batches between which it held and its file.

    Values are as reported: a value known to be missing is NULL, not filled.
    """
    layers = layers_for(spark, root)
    return union_apart([value_versions(layers.bronze(s), s) for s in DAILY_FEEDS])


TODAY = date(2025, 12, 31)
RECENT_DAYS = 7    # days whose totals are estimated, today included
LEARNED_DAYS = 28  # days before them, from which the usual share of arrived values is taken


def nowcast(versions: DataFrame, metrics: Sequence[str], today: date = TODAY) -> DataFrame:
    """Totals of the latest days as known ``today``, divided by the share that had usually arrived at their age.

    ``versions`` are the values known of each unit and day with the batches between
    which they held (:func:`value_versions`), so one pass gives every day's total as
    of any batch.  Only the totals, a row per metric and day, are compared further.
    """
    def total(as_of: Column) -> Column:
        held = (F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
        return F.coalesce(F.sum(F.when(held, F.col("value"))), F.lit(0.0))

    ages, recent = range(RECENT_DAYS), today - timedelta(days=RECENT_DAYS - 1)
    first = recent - timedelta(days=LEARNED_DAYS)
    final = F.coalesce(F.sum(F.when(F.col("valid_to").isNull(), F.col("value"))), F.lit(0.0))
    by_day = versions.where(F.col("date").between(F.lit(first), F.lit(today)) & F.col("metric_name").isin(*metrics)).groupBy("metric_name", "date").agg(
        total(F.lit(today)).alias("known_total"), final.alias("final_total"), *[total(F.date_add("date", a)).alias(f"at_{a}") for a in ages])
    share = F.array(*[F.struct(F.lit(a).alias("age_days"), F.try_divide(F.sum(f"at_{a}"), F.sum("known_total")).alias("arrived_share")) for a in ages])
    shares = by_day.where(F.col("date") < F.lit(recent)).groupBy("metric_name").agg(share.alias("s")).select("metric_name", F.inline("s"))
    wanted = versions.sparkSession.createDataFrame(
        [(m, today - timedelta(days=a), a) for m in metrics for a in ages], "metric_name string, date date, age_days int")
    found = wanted.join(by_day.select("metric_name", "date", "known_total", "final_total"), ["metric_name", "date"], "left")
    known = F.coalesce("known_total", F.lit(0.0))
    return found.join(shares, ["metric_name", "age_days"], "left").select(
        "metric_name", "date", "age_days", known.alias("known_total"), "arrived_share",
        F.try_divide(known, F.col("arrived_share")).alias("estimate"), F.coalesce("final_total", F.lit(0.0)).alias("final_total"))


def recent_totals_nowcast(spark: SparkSession, root: str, today: date = TODAY) -> DataFrame:
    """What the business totals of the latest days will be once late rows have arrived, beside what they came to."""
    layers = layers_for(spark, root)
    described = F.col("date").between(F.lit(today - timedelta(days=RECENT_DAYS + LEARNED_DAYS - 1)), F.lit(today))
    feeds = [s for s in DAILY_FEEDS if set(s.metrics.values()) & set(ADDITIVE_METRICS)]
    return nowcast(union_all([value_versions(layers.bronze(s).where(described), s) for s in feeds]), ADDITIVE_METRICS, today)


__all__ = ["known_rows", "metric_value_history", "nowcast", "recent_totals_nowcast", "value_versions"]
