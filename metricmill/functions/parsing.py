"""Strict typing of text fields, as Column expressions.

Landed feeds carry every field as text.  These rules decide what counts as a
value; anything else becomes NULL and the row survives:

* spaces and tabs around a field are removed; an empty result is NULL;
* a date is a real calendar day written exactly ``YYYY-MM-DD`` in ASCII digits;
* an integer is ASCII digits with an optional sign, optionally followed by a
  point and zeros only (``512.0``), within the 32-bit range;
* a double is a finite decimal with optional sign, fraction and exponent.

Everything is a built-in expression, so typing runs inside whole-stage codegen
with no Python in the loop.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of well-formed values (ASCII digits only).  They end with \\z, as $ would let a final line break pass.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Only spaces and tabs count as padding; a no-break space is content.
_PAD = " \t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing spaces and tabs; empty becomes NULL.

    Trimming a given set of characters costs more than all of a field's other
    rules, so only padded fields go through it.
    """
    c = _col(c)
    padded = reduce(or_, [test(F.lit(pad)) for pad in _PAD for test in (c.startswith, c.endswith)])
    t = F.btrim(c, F.lit(_PAD))
    return F.when(padded, F.when(t != "", t)).when(c != "", c)


def non_empty(c: Column | str) -> Column:
    """Text kept exactly as given, except that an empty string becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def parse_date(c: Column | str, pre_trimmed: bool = False) -> Column:
    """A calendar date written exactly YYYY-MM-DD, else NULL (2025-02-30 is NULL).

    ``pre_trimmed`` says the input already went through :func:`trimmed`.
    """
    t = _col(c) if pre_trimmed else trimmed(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_int(c: Column | str, pre_trimmed: bool = False) -> Column:
    """A whole number within 32 bits; ``512.0`` is 512, ``7.5`` and ``1e2`` are NULL."""
    t = _col(c) if pre_trimmed else trimmed(c)
    return F.when(t.rlike(INT_PATTERN), F.substring_index(t, ".", 1).try_cast("int"))


def parse_double(c: Column | str, pre_trimmed: bool = False) -> Column:
    """A finite decimal; NaN, inf, ``1,234.50`` and words are NULL."""
    t = _col(c) if pre_trimmed else trimmed(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DOUBLE_PATTERN) & (F.abs(d) != F.lit(float("inf"))), d)


def rejected(raw: Column | str, typed: Column) -> Column:
    """True when a field is present after trimming but its typed value is NULL."""
    return trimmed(raw).isNotNull() & typed.isNull()


__all__ = [
    "DATE_PATTERN",
    "DOUBLE_PATTERN",
    "INT_PATTERN",
    "non_empty",
    "parse_date",
    "parse_double",
    "parse_int",
    "rejected",
    "trimmed",
]
