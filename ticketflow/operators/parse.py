"""Turning raw export lines into the nested ticket fact table.

A line is split at every comma with no quoting (trailing empty fields
vanish, inner empty fields stay ''). It becomes a ticket
when its first field is non-empty and at least two fields remain; every other
line is quarantined. Bad dates, times and numbers never reject a line: they
read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.operators.materialize import select_once
from ticketflow.functions import (
    canonical_color,
    clamped_date,
    clock_time,
    field,
    split_fields,
    strict_int,
    year_month,
)

# After trailing commas are dropped, a kept line has a non-empty first field
# and at least one more comma-separated field. On the raw text that is: some
# non-comma characters, a comma, and a non-comma character somewhere after it.
# Testing the raw line keeps the split out of the filter.
_ACCEPTED_LINE = r"^[^,]+,(?s:.*)[^,]"


def accepted_line(line: Column) -> Column:
    """True when a raw export line becomes a ticket (never NULL)."""
    return F.coalesce(line.rlike(_ACCEPTED_LINE), F.lit(False))


def _ticket_columns(fields: Column) -> list[Column]:
    def text(i: int) -> Column:
        return field(fields, i)

    def integer(i: int) -> Column:
        return strict_int(field(fields, i))

    return [
        text(s.SUMMONS_NUMBER).alias("summonsNumber"),
        text(s.PLATE_ID).alias("plateID"),
        text(s.REGISTRATION_STATE).alias("registrationState"),
        text(s.PLATE_TYPE).alias("plateType"),
        F.struct(
            text(s.BODY_TYPE).alias("bodyType"),
            text(s.MAKE).alias("make"),
            text(s.COLOR).alias("color"),
            text(s.UNREGISTERED).alias("unregistered"),
            integer(s.VEHICLE_YEAR).alias("year"),
            text(s.EXPIRATION_DATE).alias("expirationDate"),
        ).alias("vehicle"),
        F.struct(
            integer(s.STREET_CODE_1).alias("streetCode1"),
            integer(s.STREET_CODE_2).alias("streetCode2"),
            integer(s.STREET_CODE_3).alias("streetCode3"),
            text(s.HOUSE_NUMBER).alias("houseNumber"),
            text(s.STREET_NAME).alias("streetName"),
            text(s.INTERSECTING_STREET).alias("intersectingStreet"),
        ).alias("addressData"),
        F.struct(
            integer(s.VIOLATION_CODE).alias("code"),
            text(s.VIOLATION_LOCATION).alias("location"),
            integer(s.VIOLATION_PRECINCT).alias("precinct"),
            text(s.VIOLATION_TIME).alias("time"),
            text(s.COUNTY).alias("county"),
            text(s.FRONT_OR_OPPOSITE).alias("inFrontOfOrOpposite"),
            text(s.LEGAL_CODE).alias("legalCode"),
            text(s.POST_CODE).alias("postCode"),
            text(s.DESCRIPTION).alias("description"),
            text(s.NO_STANDING).alias("noStandingOrStoppingViolation"),
            text(s.HYDRANT).alias("hydrantViolation"),
            text(s.DOUBLE_PARKING).alias("doubleParkingViolation"),
        ).alias("violationData"),
        F.struct(
            text(s.ISSUING_AGENCY).alias("agency"),
            text(s.ISSUE_DATE).alias("date"),
            integer(s.ISSUER_PRECINCT).alias("precinct"),
            # Read as a 32-bit int first, then widened: larger codes are NULL.
            integer(s.ISSUER_CODE).cast("bigint").alias("code"),
            text(s.ISSUER_COMMAND).alias("command"),
            text(s.ISSUER_SQUAD).alias("squad"),
        ).alias("issueData"),
        text(s.TIME_FIRST_OBSERVED).alias("timeFirstObserved"),
        text(s.DATE_FIRST_OBSERVED).alias("dateFirstObserved"),
        integer(s.LAW_SECTION).alias("lawSection"),
        text(s.SUB_DIVISION).alias("subDivision"),
        text(s.DAYS_IN_EFFECT).alias("daysParkingInEffect"),
        F.struct(
            text(s.FROM_HOURS).alias("from"),
            text(s.TO_HOURS).alias("to"),
        ).alias("hoursInEffect"),
        text(s.METER_NUMBER).alias("meterNumber"),
        integer(s.FEET_FROM_CURB).alias("feetFromCurb"),
        year_month(text(s.ISSUE_DATE)).alias("violationDate"),
        clock_time(text(s.VIOLATION_TIME)).alias("violationTime"),
    ]


def parse_tickets(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse export lines into tickets, dropping lines that cannot be tickets.

    `lines` holds one export line per row in column `line`; header lines
    must already be removed. The result has the nested ticket schema, one row
    per accepted line, repeats kept. Works on batch and streaming input.
    """
    fields = "__fields"
    # Split each line once: filters on ticket columns (every summary has some)
    # would otherwise copy the split into the filter. The leaves stay a plain
    # projection, so a job computes only the leaves it uses.
    split = select_once(
        lines.where(accepted_line(F.col(line))), split_fields(F.col(line)).alias(fields)
    )
    return split.select(*_ticket_columns(F.col(fields)))


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines `parse_tickets` drops, with every input column kept.

    Accepted plus rejected lines are exactly the input lines.
    """
    return lines.where(~accepted_line(F.col(line)))


def with_clamped_date(
    df: DataFrame, source: str, layout: str = "MM/dd/yyyy", target: str | None = None
) -> DataFrame:
    """Add `target` (default `<source>_date`): the text column `source` read as a date."""
    return df.withColumn(target or f"{source.split('.')[-1]}_date", clamped_date(F.col(source), layout))


def with_clock_time(df: DataFrame, source: str, target: str | None = None) -> DataFrame:
    """Add `target` (default `<source>_clock`): struct<hour, minutes> read from `source`."""
    return df.withColumn(target or f"{source.split('.')[-1]}_clock", clock_time(F.col(source)))


def derive_dates(tickets: DataFrame) -> DataFrame:
    """Each ticket's issue date (MM/dd/yyyy) and expiry date (yyyyMMdd) as dates.

    Days past the end of a month clamp to its last day; text of any other
    shape reads as NULL.
    """
    issue = F.col("issueData.date")
    expiry = F.col("vehicle.expirationDate")
    return tickets.select(
        "summonsNumber",
        issue.alias("issue_text"),
        clamped_date(issue, "MM/dd/yyyy").alias("issue_date"),
        expiry.alias("expiration_text"),
        clamped_date(expiry, "yyyyMMdd").alias("expiration_date"),
    )


def derive_clock_times(tickets: DataFrame) -> DataFrame:
    """Each ticket's violation time text read as hour and minutes."""
    text = F.col("violationData.time")
    clock = clock_time(text)
    return tickets.select(
        "summonsNumber",
        text.alias("time_text"),
        clock["hour"].alias("hour"),
        clock["minutes"].alias("minutes"),
    )


def normalize_colors(tickets: DataFrame) -> DataFrame:
    """Each ticket's color text and the canonical color it maps to."""
    text = F.col("vehicle.color")
    return tickets.select(
        "summonsNumber",
        text.alias("color_text"),
        canonical_color(text).alias("car_color"),
    )


def with_canonical_color(tickets: DataFrame) -> DataFrame:
    """Tickets with `vehicle.color` rewritten to its canonical name."""
    return tickets.withColumn(
        "vehicle", F.col("vehicle").withField("color", canonical_color(F.col("vehicle.color")))
    )
