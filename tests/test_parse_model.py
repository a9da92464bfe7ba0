"""The line parser against a plain-Python model of its rules, on generated dirty lines."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticketflow.operators import parse

INT_RE = re.compile(r"[+-]?[0-9]+")


def model_split(line: str) -> list[str]:
    """Split at every comma, dropping trailing empty fields (as the export reader does)."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_int(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def model_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    month, day, year = int(text[0:2]), int(text[3:5]), int(text[6:10])
    if not (1 <= month <= 12 and 1 <= day <= 31 and year >= 1):
        return None
    return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def model_clock(text):
    if not text or text[-1].upper() not in ("A", "P"):
        return None
    hour, minutes = model_int(text[0:2]), model_int(text[2:4])
    if hour is None or minutes is None or hour > 12:
        return None
    if text[-1].upper() == "P" and hour < 12:
        hour += 12
    return (hour, minutes)


def model_ticket(line: str):
    fields = model_split(line)
    if len(fields) < 2 or fields[0] == "":
        return None

    def f(i):
        return fields[i] if i < len(fields) else None

    date = model_date(f(4))
    return (
        f(0), f(1), f(2), f(7), f(13), f(18), f(39), f(33),
        model_int(f(5)), model_int(f(15)), model_int(f(27)), model_int(f(37)),
        None if date is None else (date.year, date.month),
        model_clock(f(19)),
    )


def spark_ticket(row):
    return (
        row.summonsNumber, row.plateID, row.registrationState, row.vehicle.make,
        row.violationData.location, row.issueData.squad, row.violationData.description,
        row.vehicle.color, row.violationData.code, row.issueData.precinct, row.lawSection,
        row.feetFromCurb,
        None if row.violationDate is None else (row.violationDate.year, row.violationDate.month),
        None if row.violationTime is None else (row.violationTime.hour, row.violationTime.minutes),
    )


# Dirty field values of the kinds exports contain, made up for the test.
FIELD = st.one_of(
    st.sampled_from([
        "", " ", "0033", "+19", " 7", "7.0", "2147483648", "-1", "0", "0000", "n/a",
        "02/30/2015", "06/31/2016", "8/4/2013", "2015-07-04", "12/31/1999", "02/29/2016",
        "0410P", "1215A", "0015p", "1300A", "-130A", "110P", "0199A", "0410xxP", "1134",
        '"A', 'B"', "NY", "ny", "WH", "ÑANDÚ", "FORD ",
    ]),
    st.text(alphabet="0123456789/ APap-+x", max_size=8),
)
LINE = st.lists(FIELD, min_size=0, max_size=45).map(lambda fs: ",".join(fs))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=150, max_size=150))
def test_parser_matches_the_model(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = sorted((spark_ticket(r) for r in parse.parse_tickets(df).collect()), key=repr)
    want = sorted((t for t in map(model_ticket, lines) if t is not None), key=repr)
    assert got == want
    rejected = sorted(r.line for r in parse.rejected_lines(df).collect())
    assert rejected == sorted(line for line in lines if model_ticket(line) is None)
