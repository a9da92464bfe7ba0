"""The nine ticket reports, answered from compacted summary tables.

Each report is a sort (with a limit for top-k, which Spark runs as a
distributed take-ordered) or, for the peak times, a semi join against the
single-row maximum. Ties are broken by the keys, ascending, so every report
has one deterministic order. Strings order by code point, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions import month_position

DEFAULT_YEAR = 2015
DEFAULT_K = 5


def monthly_order() -> list[Column]:
    return [month_position(F.col("month")), F.col("month")]


def monthly_counts(months: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of one year whose month is a full English month name in any case.

    Month text stays as stored and differently cased names are not re-summed;
    unknown names (Sept) are dropped. Rows come in calendar order.
    """
    return (
        months.where((F.col("year") == F.lit(year)) & (month_position(F.col("month")) > 0))
        .orderBy(*monthly_order())
        .select("year", "month", "count")
    )


def peak_order() -> list[Column]:
    return [F.col("hour"), F.col("minute")]


def peak_times(times: DataFrame) -> DataFrame:
    """Every (year, hour, minute) row whose count equals the largest count.

    Years are not summed, so an hour and minute can appear once per year that
    reaches the peak. No rows in, no rows out. The maximum is one row, so the
    semi join broadcasts a side of proven size.
    """
    peak = times.agg(F.max("count").alias("count"))
    return (
        times.join(F.broadcast(peak), "count", "left_semi")
        .select("hour", "minute", F.col("count").alias("violations"))
        .orderBy(*peak_order())
    )


def _by_count(*keys: str) -> list[Column]:
    return [F.col("count").desc()] + [F.col(k).asc() for k in keys]


def ranked(table: DataFrame, *keys: str) -> DataFrame:
    """A whole table ranked by count descending, then by its keys ascending."""
    return table.select(*keys, "count").orderBy(*_by_count(*keys))


def ranked_location_reasons(location_reasons: DataFrame) -> DataFrame:
    """All location and reason pairs by count; one ranking of the whole table."""
    return ranked(location_reasons, "location", "reason")


def ranked_precinct_squads(precinct_squads: DataFrame) -> DataFrame:
    """All issuing precinct and squad pairs by count."""
    return ranked(precinct_squads, "precinct", "squad")


def top_k(table: DataFrame, key: str, k: int = DEFAULT_K) -> DataFrame:
    """The k rows with the largest count, ties by key ascending."""
    return table.select(key, "count").orderBy(*_by_count(key)).limit(k)


def top_reasons(reasons: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most common violation descriptions (from the reason table)."""
    return top_k(reasons, "description", k)


def top_colors(colors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most common canonical vehicle colors."""
    return top_k(colors, "car_color", k)


def top_makes(makes: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most common vehicle makes."""
    return top_k(makes, "car_make", k)


def top_states(states: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k registration states with the most tickets, summed over all years."""
    totals = states.groupBy("state").agg(F.sum("count").cast("bigint").alias("count"))
    return top_k(totals, "state", k)


def top_locations(locations: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k violation locations with the most tickets, summed over all years."""
    totals = locations.groupBy("location").agg(F.sum("count").cast("bigint").alias("count"))
    return top_k(totals, "location", k)
