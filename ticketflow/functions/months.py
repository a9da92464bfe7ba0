"""Month numbers to English names and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.schemas import MONTH_NAMES


def month_name(month: Column) -> Column:
    """The full English name of a month 1-12 (January ... December), else NULL."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.get(names, month - 1))


def month_position(name: Column) -> Column:
    """1-12 for a full English month name in any case, 0 for anything else."""
    names = F.array(*[F.lit(n.lower()) for n in MONTH_NAMES])
    return F.coalesce(F.array_position(names, F.lower(name)).cast("int"), F.lit(0))
