"""Typing raw feed rows into bronze rows.

Bronze keeps every raw row, repeats included; a field that fails its typing
rule becomes NULL and the row survives.  The same expressions drive the reject
quarantine, so a field is rejected exactly when bronze turns it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import non_empty, parse_date, parse_double, parse_int, rejected, trimmed
from ..specs import DOUBLE, INT, FeedSpec

DATE_FIELDS = ("date", "ingestion_date")


def typed_column(spec: FeedSpec, name: str, pre_trimmed: bool = False) -> Column:
    """Typed expression for one raw column of a feed."""
    if name in DATE_FIELDS:
        return parse_date(name, pre_trimmed)
    for m in spec.measures:
        if m.name == name:
            if m.kind == INT:
                return parse_int(name, pre_trimmed)
            if m.kind == DOUBLE:
                return parse_double(name, pre_trimmed)
            return non_empty(name)
    if name == "event_id":
        return non_empty(name)
    return F.col(name)


def bronze_columns(spec: FeedSpec) -> list[str]:
    return spec.raw_columns()


def type_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed bronze rows of a feed: one per raw row, nothing dropped.

    Fields are trimmed in one projection and parsed in the next, so each
    field is trimmed once rather than once per test in its typing rule.
    """
    typed = set(typed_fields(spec))
    pre = raw.select(*[(trimmed(c) if c in typed else F.col(c)).alias(c) for c in bronze_columns(spec)])
    return pre.select(*[typed_column(spec, c, pre_trimmed=True).alias(c) for c in bronze_columns(spec)])


def bronze_schema(spec: FeedSpec) -> str:
    """DDL schema of a feed's bronze table."""
    types = {"unit_id": "bigint", "batch_date": "date", "file_id": "bigint",
             "date": "date", "ingestion_date": "date", "event_id": "string"}
    for m in spec.measures:
        types[m.name] = {INT: "int", DOUBLE: "double"}.get(m.kind, "string")
    return ", ".join(f"{c} {types[c]}" for c in bronze_columns(spec))


def typed_fields(spec: FeedSpec) -> list[str]:
    """Raw fields that go through a typing rule and can therefore be rejected."""
    return [c for c in spec.raw_columns()
            if c in DATE_FIELDS or any(m.name == c and m.kind in (INT, DOUBLE) for m in spec.measures)]


def parse_rejects(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per raw field present but untypeable: feed, file_id, unit_id, column_name, raw_value.

    Built as one ``stack`` over the typed fields, so each raw row is read once.
    """
    fields = typed_fields(spec)
    pairs = []
    for c in fields:
        pairs += [F.lit(c), F.when(rejected(c, typed_column(spec, c)), F.col(c))]
    exploded = raw.select(
        F.lit(spec.feed).alias("feed"),
        "file_id",
        "unit_id",
        F.inline(F.array(*[F.struct(pairs[i].alias("column_name"), pairs[i + 1].alias("raw_value"))
                           for i in range(0, len(pairs), 2)])),
    )
    return exploded.where(F.col("raw_value").isNotNull())


__all__ = ["bronze_columns", "bronze_schema", "parse_rejects", "type_feed", "typed_column", "typed_fields"]
