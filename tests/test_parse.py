"""Parsing export lines: splitting, acceptance, integers, dates, clock times, colors.

The export lines built here are made up for the tests.
"""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketflow.functions import canonical_color, clamped_date, clock_time, strict_int, year_month
from ticketflow.operators import parse
from ticketflow.schemas import TICKET

INT_POSITIONS = {5, 9, 10, 11, 14, 15, 16, 27, 35, 37}


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 2, line) for i, line in enumerate(lines)], "line_no long, line string")


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_every_position_lands_in_its_leaf(spark):
    # A line with a distinct value in each of the 51 positions.
    values = []
    for i in range(51):
        if i in INT_POSITIONS:
            values.append(str(1000 + i))
        elif i == 4:
            values.append("07/04/2015")
        elif i == 19:
            values.append("0410P")
        else:
            values.append(f"v{i}")
    row = parse.parse_tickets(lines_df(spark, [",".join(values)])).collect()[0].asDict(True)
    assert row["summonsNumber"] == "v0" and row["plateID"] == "v1"
    assert row["registrationState"] == "v2" and row["plateType"] == "v3"
    assert row["vehicle"] == {
        "bodyType": "v6", "make": "v7", "color": "v33", "unregistered": "v34",
        "year": 1035, "expirationDate": "v12",
    }
    assert row["addressData"] == {
        "streetCode1": 1009, "streetCode2": 1010, "streetCode3": 1011,
        "houseNumber": "v23", "streetName": "v24", "intersectingStreet": "v25",
    }
    assert row["violationData"] == {
        "code": 1005, "location": "v13", "precinct": 1014, "time": "0410P", "county": "v21",
        "inFrontOfOrOpposite": "v22", "legalCode": "v29", "postCode": "v38",
        "description": "v39", "noStandingOrStoppingViolation": "v40",
        "hydrantViolation": "v41", "doubleParkingViolation": "v42",
    }
    assert row["issueData"] == {
        "agency": "v8", "date": "07/04/2015", "precinct": 1015, "code": 1016,
        "command": "v17", "squad": "v18",
    }
    assert row["timeFirstObserved"] == "v20" and row["dateFirstObserved"] == "v26"
    assert row["lawSection"] == 1027 and row["subDivision"] == "v28"
    assert row["daysParkingInEffect"] == "v30"
    assert row["hoursInEffect"] == {"from": "v31", "to": "v32"}
    assert row["meterNumber"] == "v36" and row["feetFromCurb"] == 1037
    assert row["violationDate"] == {"year": 2015, "month": 7}
    assert row["violationTime"] == {"hour": 16, "minutes": 10}


def test_schema_is_the_ticket_schema(spark):
    tickets = parse.parse_tickets(lines_df(spark, ["1,A"]))
    assert tickets.schema.simpleString() == TICKET.simpleString()


def test_acceptance(spark):
    kept = ["1,A", "1,,NY", " ,x", "1,A,,,"]
    dropped = ["1", "1,,,", ",A", ",,,", "", "   "]
    df = lines_df(spark, kept + dropped)
    got = sorted(r.summonsNumber + "|" + r.plateID for r in parse.parse_tickets(df).collect())
    assert got == sorted(["1|A", "1|", " |x", "1|A"])
    rejected = sorted(r.line for r in parse.rejected_lines(df).collect())
    assert rejected == sorted(dropped)


def test_trailing_empty_fields_are_null_inner_ones_empty(spark):
    row = parse.parse_tickets(lines_df(spark, ["1,P,,PAS,,,"])).collect()[0]
    assert row.registrationState == "" and row.plateType == "PAS"
    assert row.issueData.date is None and row.vehicle.make is None


def test_quotes_are_not_special(spark):
    row = parse.parse_tickets(lines_df(spark, ['1,"A,B"'])).collect()[0]
    assert row.plateID == '"A' and row.registrationState == 'B"'


def test_strict_integers(spark):
    values = ["0033", "+7", "-7", " 7", "7.0", "", "2147483648", "-2147483648", "1e3", None, "7\r", "7\n"]
    assert one_column(spark, values, strict_int) == [
        33, 7, -7, None, None, None, None, -2147483648, None, None, None, None,
    ]


def test_issuer_code_is_read_as_int_then_widened(spark):
    fields = ["1", "P"] + [""] * 14 + ["2147483648"]
    line = ",".join(fields) + ",x"
    row = parse.parse_tickets(lines_df(spark, [line])).collect()[0]
    assert row.issueData.code is None


LAYOUTS = {"MM/dd/yyyy": "{m:02}/{d:02}/{y:04}", "yyyyMMdd": "{y:04}{m:02}{d:02}"}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_dates_clamp_to_the_end_of_their_month(spark, layout):
    days = [(y, m, d) for y in (0, 1, 1900, 2000, 2023, 9999) for m in (0, 1, 2, 9, 12, 13) for d in (0, 1, 28, 29, 31, 32)]

    def expected(y, m, d):
        if y < 1 or not 1 <= m <= 12 or not 1 <= d <= 31:
            return None
        return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))

    texts = [LAYOUTS[layout].format(y=y, m=m, d=d) for y, m, d in days]
    assert one_column(spark, texts, lambda c: clamped_date(c, layout)) == [expected(*x) for x in days]
    months = one_column(spark, texts, lambda c: year_month(c, layout))
    assert [x and tuple(x) for x in months] == [x and (x.year, x.month) for x in (expected(*x) for x in days)]


def test_only_the_exact_layout_is_a_date(spark):
    good = "11/09/2017"
    spoiled = [good + end for end in ("\r", "\n", " ", "0")] + [" " + good, good.replace("/", "-"), good[1:], "", None]
    assert one_column(spark, [good, *spoiled], clamped_date) == [dt.date(2017, 11, 9)] + [None] * len(spoiled)


def test_clock_times_by_rule(spark):
    times = [(h, m, x) for h in (-1, 0, 7, 11, 12, 13) for m in (0, 45, 88) for x in ("A", "p", "P", "M", "")]

    def expected(h, m, suffix):
        if suffix.upper() not in ("A", "P") or not suffix or h > 12:
            return None
        return (h + 12 if suffix.upper() == "P" and h < 12 else h, m)

    texts = [f"{h:02}{m:02}{x}" for h, m, x in times]
    got = one_column(spark, texts, clock_time)
    assert [x and tuple(x) for x in got] == [expected(*x) for x in times]


def test_clock_times_need_two_numbers(spark):
    # Text between the minutes and the suffix is ignored; a missing digit is not.
    texts = ["0731 about P", "731P", " 731P", "P", "", None]
    assert [x and tuple(x) for x in one_column(spark, texts, clock_time)] == [(19, 31)] + [None] * 5


def test_colors(spark):
    values = ["wht", "White", "WH", "GREY", "silver", "G/Y", "bl", " WH", "", None, "BLACK"]
    assert one_column(spark, values, canonical_color) == [
        "WHITE", "WHITE", "WHITE", "GREY", "silver", "GRAY", "BLUE", " WH", "", None, "BLACK",
    ]


def test_accepted_plus_rejected_is_the_input(spark, data_dir):
    from ticketflow.sources.lines import export_lines

    lines = export_lines(spark.read.parquet(str(data_dir / "odd" / "ticket_lines.parquet")))
    total = lines.count()
    assert parse.parse_tickets(lines).count() + parse.rejected_lines(lines).count() == total


def test_header_and_empty_lines_are_not_body_lines(spark):
    from ticketflow.sources.lines import export_lines

    rows = [
        ("a.csv", 1, "Summons Number,Plate ID "),
        ("a.csv", 2, "1,A"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "   "),
        ("b.csv", 1, "Summons Number,Plate ID"),
        ("b.csv", 2, '1,"x,y",,,'),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = sorted(r.line for r in export_lines(df).collect())
    assert got == sorted(["1,A", "   ", '1,"x,y",,,'])


def test_generic_date_and_clock_columns(spark):
    df = spark.createDataFrame([("02/30/2015", "20130229", "1215A")], "a string, b string, c string")
    df = parse.with_clamped_date(df, "a")
    df = parse.with_clamped_date(df, "b", "yyyyMMdd", "b_day")
    row = parse.with_clock_time(df, "c").collect()[0]
    assert row.a_date == dt.date(2015, 2, 28) and row.b_day == dt.date(2013, 2, 28)
    assert (row.c_clock.hour, row.c_clock.minutes) == (12, 15)
