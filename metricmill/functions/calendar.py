"""Calendar attributes of a date, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def calendar_columns(date: Column | str = "date") -> dict[str, Column]:
    """year, month, quarter, day_of_week (Sunday 1 .. Saturday 7), day_name, is_weekend.

    A NULL date gives NULL attributes.
    """
    d = F.col(date) if isinstance(date, str) else date
    dow = F.dayofweek(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": dow,
        "day_name": F.elt(dow, *[F.lit(name) for name in DAY_NAMES]),
        "is_weekend": dow.isin(1, 7),
    }


def month_start(date: Column | str = "date") -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")


def week_start(date: Column | str = "date") -> Column:
    """The Monday on or before the date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("week", d).cast("date")


__all__ = ["calendar_columns", "month_start", "week_start"]
