"""Tickets stored as a star: one fact table that points into six dimension tables.

A dimension holds every distinct combination of its values once, with a key that
it keeps for good. Each load adds the members that are new, then its facts, to
folders of its own. A load that was interrupted can be repeated: it finds the
members it had stored already, and replaces its own facts. Run one load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions import canonical_color
from ticketflow.session import matching_paths

#: The values of each dimension's members, and how a ticket gives them.
DIMENSIONS: dict[str, dict[str, tuple[str, str]]] = {
    "date": {"year": ("int", "violationDate.year"), "month": ("int", "violationDate.month")},
    "time": {"hour": ("int", "violationTime.hour"), "minute": ("int", "violationTime.minutes")},
    "location": {"location": ("string", "violationData.location")},
    "reason": {"reason": ("string", "violationData.description")},
    "squad": {"precinct": ("int", "issueData.precinct"), "squad": ("string", "issueData.squad")},
    "vehicle": {"state": ("string", "registrationState"), "car_make": ("string", "vehicle.make"), "car_color": ("string", "vehicle.color")},
}
COLUMNS = {name: kind for values in DIMENSIONS.values() for name, (kind, _) in values.items()}


def _value(name: str, source: str) -> Column:
    return canonical_color(F.col(source)) if name == "car_color" else F.col(source)


def dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The members of a dimension: `key` and its values."""
    schema = ", ".join(["key long", *(f"{c} {kind}" for c, (kind, _) in DIMENSIONS[name].items())])
    folders = matching_paths(spark, f"{base}/dimensions/{name}/*/_SUCCESS")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f[: -len("/_SUCCESS")] for f in folders])


def facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticket: summonsNumber, plateID and a key per dimension."""
    return spark.read.parquet(f"{base}/facts/load=*")


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Whether all values are equal; NULL equals NULL and nothing else."""
    matches = F.lit(True)
    for c in columns:
        matches = matches & left[c].eqNullSafe(right[c])
    return matches


def add_members(values: DataFrame, base: str, name: str) -> None:
    """Store the combinations in `values` that a dimension lacks, under keys of their own."""
    spark, columns = values.sparkSession, list(DIMENSIONS[name])
    known = dimension(spark, base, name)
    wanted = values.distinct()
    new = wanted.join(known, _same(wanted, known, columns), "left_anti")
    first = (known.agg(F.max("key")).first()[0] or 0) + 1
    new.select((F.monotonically_increasing_id() + first).alias("key"), *columns).write.parquet(f"{base}/dimensions/{name}/{uuid.uuid4().hex}")


def load_tickets(tickets: DataFrame, base: str, load: int) -> None:
    """Add `tickets` (the ticket schema) to the star under `base`, as the facts of one load.

    Every ticket gives one fact, repeated ones too. The same number replaces that
    load's facts; the members of all dimensions keep their keys.
    """
    spark = tickets.sparkSession
    columns = [_value(c, source).alias(c) for values in DIMENSIONS.values() for c, (_, source) in values.items()]
    rows = tickets.select("summonsNumber", "plateID", *columns)
    for name, values in DIMENSIONS.items():
        add_members(rows.select(*values), base, name)
    for name, values in DIMENSIONS.items():
        members = dimension(spark, base, name)
        # Small dimensions are broadcast by their stored size, large ones shuffled.
        rows = rows.join(members, _same(rows, members, list(values)), "left").select(
            *[rows[c] for c in rows.columns if c not in values], members["key"].alias(f"{name}_key")
        )
    rows.write.mode("overwrite").parquet(f"{base}/facts/load={load}")


def member_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every member of every dimension with the number of tickets that point to it: dimension, values, tickets.

    Columns of other dimensions are NULL. The facts are read once.
    """
    keys = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("key")) for name in DIMENSIONS])
    counts = facts(spark, base).select(F.inline(keys)).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("tickets"))
    members = None
    for name in DIMENSIONS:
        own = dimension(spark, base, name)
        rows = own.select(
            F.lit(name).alias("dimension"), "key", *[(own[c] if c in DIMENSIONS[name] else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()]
        )
        members = rows if members is None else members.unionByName(rows)
    return members.join(counts, ["dimension", "key"]).select("dimension", *COLUMNS, "tickets")
