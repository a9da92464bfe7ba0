"""Splitting export lines and reading their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit integer as the export writes it: optional sign, ASCII digits,
# leading zeros allowed, nothing else (no spaces, no decimal point).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split a line at every comma, with no quoting and no trimming.

    Trailing empty fields are dropped (so they read as NULL, being absent),
    while empty fields inside the line stay ''. A line of commas only gives a
    single empty field.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, NULL when the line is shorter."""
    return F.get(fields, position)


def strict_int(text: Column) -> Column:
    """Text as a 32-bit int: NULL unless it is a signed decimal integer in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def present(value: Column) -> Column:
    """True when a string is neither NULL nor '' (no trimming: ' ' is present)."""
    return value.isNotNull() & (value != F.lit(""))
