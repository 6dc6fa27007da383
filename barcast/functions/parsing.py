"""Parsing of raw bar cells: strict times and finite decimal numbers.

Both functions return Spark column expressions, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of a bar start time as delivered by the feed.
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
# Anything else (NaN, Infinity, type suffixes such as "1d", junk text) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly; any other layout, empty or null gives null."""
    # The parser also takes signed years of more digits, which are longer.
    text = _col(c)
    return F.when(F.length(text) == len(BAR_TIME_FORMAT), F.try_to_timestamp(text, F.lit(BAR_TIME_FORMAT)))


def trim_cell(c: str | Column) -> Column:
    """Strip spaces and tabs from both ends of a text cell."""
    return F.trim(_col(c), F.lit(" \t"))


def number_text(c: str | Column) -> Column:
    """First step of :func:`parse_number`: the decimal value of a trimmed cell, or null.

    Text that is not a plain decimal (NaN, Infinity, suffixes, junk) gives null, so
    the result is finite except where an exponent overflows to infinity.
    """
    text = trim_cell(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(c: str | Column) -> Column:
    """Second step of :func:`parse_number`: null for infinities (and NaN), else the value."""
    value = _col(c)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_number(c: str | Column) -> Column:
    """Read a text cell as a finite double.

    The cell is trimmed of spaces and tabs; empty, null, unparseable text, NaN and
    infinity all give null.  Overflowing exponents are rejected as well.

    On wide tables prefer :func:`number_columns`, which runs the two steps as two
    projections so the pattern match and the cast run once per cell.
    """
    return finite(number_text(c))


def number_columns(df: DataFrame, cells: dict[str, str | Column], keep: list[str | Column]) -> DataFrame:
    """Select ``keep`` plus each ``name`` of ``cells`` parsed by :func:`parse_number`.

    The match-and-cast step is one projection and the finite check a second one.
    The optimizer keeps them apart (the parsed value is read twice by the check),
    so each cell is matched and cast once instead of once per reference.
    """
    names = [n for n in cells]
    first = df.select(*keep, *[number_text(c).alias(n) for n, c in cells.items()])
    kept = [c for c in first.columns if c not in names]
    return first.select(*kept, *[finite(n).alias(n) for n in names])
