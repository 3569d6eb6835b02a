"""Cleaning operators: survivor deduplication, missing flags and fills.

Order matters: deduplicate first, then flag, then fill, so that a mean is
taken over one row per key and flags describe the kept row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..specs import FILL_LABEL, FILL_MEAN, FILL_ZERO, FeedSpec

_SURVIVOR = "_survivor"


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per key: the row greatest in ``order``, compared left to right,
    each column descending with NULL last.

    A ``row_number() == 1`` filter over a window partitioned by the key.
    Spark turns the filter into a group limit that also runs before the
    shuffle, so each task keeps only its best row per key and a key sent
    thousands of times never lands whole in one task.  NULL keys form one
    group.  Rows that tie on every ``order`` column may differ only in
    columns outside ``keys`` and ``order``.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn(_SURVIVOR, F.row_number().over(w)).where(F.col(_SURVIVOR) == 1).drop(_SURVIVOR)


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def flag_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<c>_was_missing`` (NULL or NaN) for each column, before any fill."""
    return df.withColumns({f"{c}_was_missing": _is_missing(df, c) for c in cols})


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing counts become 0 of the column's own type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def fill_group_mean(df: DataFrame, cols: Sequence[str], group: Sequence[str] = ("unit_id",)) -> DataFrame:
    """Missing amounts become the mean of the group's present values, unrounded.

    A group with no present value keeps NULL.  The mean is a window aggregate
    over the group, so the rows are shuffled once by the group key and no side
    table is joined back; a group holds one row per day, so its size is bounded
    by the calendar however large the data grows.  Values are added up in date
    order, so the mean is the same to the last bit however the rows are dealt.
    """
    w = Window.partitionBy(*group)
    if "date" in df.columns:
        w = w.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fills = {}
    for c in cols:
        present = F.when(~_is_missing(df, c), F.col(c))
        fills[c] = F.when(_is_missing(df, c), F.avg(present).over(w)).otherwise(F.col(c))
    return df.withColumns(fills)


def fill_label(df: DataFrame, col: str, label: str = "unknown") -> DataFrame:
    """A NULL category becomes ``label``; other values are kept exactly."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that carry every listed column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~_is_missing(df, c)
    return df.where(cond)


def survivor_order(spec: FeedSpec) -> list[str]:
    """Tie-break order of a feed's duplicates: latest arrival, latest batch, then values."""
    if spec.is_event_log:
        return ["ingestion_date", "batch_date", "unit_id", "date", "event_type", "event_count"]
    return ["ingestion_date", "batch_date", *spec.measure_names]


def has_means(spec: FeedSpec) -> bool:
    """Whether missing values of a feed are filled with means."""
    return any(m.fill == FILL_MEAN for m in spec.measures)


def clean(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver rows of a feed from its bronze rows.

    One row per business key (latest arrival kept), ``<measure>_was_missing``
    flags, counts filled with 0, amounts with the unit's mean, categories with
    a label.  Arrival and landing columns are not carried.

    For a feed with means the rows are dealt by unit once, which serves both the
    choice among repeats and the mean; dealt by key first, they would be
    shuffled again for the mean.
    """
    if has_means(spec):
        bronze = bronze.repartition("unit_id")
    return finish(keep_latest(bronze, spec.key, survivor_order(spec)), spec)


def finish(kept: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver rows of a feed from the one row kept per business key: flags, then fills."""
    out_cols = [*spec.key, *[c for c in ("unit_id", "date") if c not in spec.key], *spec.measure_names]
    kept = kept.select(*out_cols)
    kept = flag_missing(kept, [m.name for m in spec.flagged])
    zero = [m.name for m in spec.measures if m.fill == FILL_ZERO]
    mean = [m.name for m in spec.measures if m.fill == FILL_MEAN]
    if mean:
        kept = fill_group_mean(kept, mean)
    if zero:
        kept = fill_zero(kept, zero)
    for m in spec.measures:
        if m.fill == FILL_LABEL:
            kept = fill_label(kept, m.name, m.label or "unknown")
    return kept.select(*out_cols, *[f"{m.name}_was_missing" for m in spec.flagged])


__all__ = [
    "clean",
    "drop_missing",
    "fill_group_mean",
    "fill_label",
    "fill_zero",
    "finish",
    "flag_missing",
    "has_means",
    "keep_latest",
    "survivor_order",
]
