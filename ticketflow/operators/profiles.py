"""Profiles of violation locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions import present


def location_profiles(tickets: DataFrame) -> DataFrame:
    """One row per violation location: tickets, plates, main reason and busiest hour.

    Locations compare exactly. Of equally frequent reasons the first in code
    point order wins, of hours the lowest; without any, the column is NULL and
    its number 0. Every ticket is read once and gives one row per fact. Facts are
    counted per location and value first, so a location with very many tickets
    is spread over its values.
    """
    plate, reason, hour = F.col("plateID"), F.col("violationData.description"), F.col("violationTime.hour")

    def fact(kind: str, text=None, number=None):
        text = F.lit(None).cast("string") if text is None else text
        number = F.lit(None).cast("int") if number is None else number
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"), number.alias("number"))

    facts = F.array(
        fact("ticket"), F.when(present(plate), fact("plate", text=plate)),
        F.when(present(reason), fact("reason", text=reason)), F.when(hour.isNotNull(), fact("hour", number=hour)),
    )
    location = F.col("violationData.location")
    counts = (
        tickets.where(present(location)).select(location.alias("location"), F.inline(facts))
        .where(F.col("kind").isNotNull())
        .groupBy("location", "kind", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    )

    def of(kind: str, value):
        return F.when(F.col("kind") == kind, value)

    # The smallest of (-count, value) is the most frequent value, the first one on ties.
    most = {c: F.struct((-F.col("n")).alias("n"), F.col(c)) for c in ("text", "number")}
    found = counts.groupBy("location").agg(
        F.sum(of("ticket", F.col("n"))).alias("tickets"), F.count(of("plate", F.col("n"))).alias("plates"),
        F.min(of("reason", most["text"])).alias("reason"), F.min(of("hour", most["number"])).alias("hour"),
    )
    return found.select(
        "location", "tickets", "plates",
        F.col("reason.text").alias("reason"), F.coalesce(-F.col("reason.n"), F.lit(0)).alias("reason_tickets"),
        F.col("hour.number").alias("hour"), F.coalesce(-F.col("hour.n"), F.lit(0)).alias("hour_tickets"),
    )
