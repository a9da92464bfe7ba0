"""Ticket messages: validity rules, decoding, and the encode/decode round trip."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ticketflow.operators import messages as msg
from ticketflow.operators import parse
from ticketflow.sources.lines import export_lines

# A minimal ticket payload, made up for the tests.
BASE = {
    "summonsNumber": "1", "plateID": "P1", "vehicle": {}, "addressData": {},
    "violationData": {}, "issueData": {}, "hoursInEffect": {},
}


def with_changes(**changes):
    out = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is _DROP:
            out.pop(k, None)
        else:
            out[k] = v
    return json.dumps(out)


_DROP = object()

CASES = [
    (json.dumps(BASE), True),
    (with_changes(extra={"x": 1}), True),
    (with_changes(vehicle={"make": "FORD", "year": 2015, "unknown": [1]}), True),
    (with_changes(registrationState=None), True),
    (with_changes(violationDate={"year": 2015, "month": 7}), True),
    (with_changes(violationDate=None), True),
    (with_changes(issueData={"code": 3000000000}), True),
    (with_changes(violationTime={"hour": -1, "minutes": 99}), True),
    ('  {"summonsNumber": "1", "plateID": "", "vehicle": {}, "addressData": {}, '
     '"violationData": {}, "issueData": {}, "hoursInEffect": {}}  ', True),
    (json.dumps(BASE)[:40], False),
    ("not json", False),
    ("", False),
    (None, False),
    ("[" + json.dumps(BASE) + "]", False),
    (json.dumps(BASE) + " trailing", False),
    *[(json.dumps(BASE) + end, True) for end in ("\n", "\r\n", "\t", " ")],
    *[(json.dumps(BASE) + end, False) for end in (json.dumps(BASE), " junk}", ",{}", '],["x"')],
    (with_changes(plateID=_DROP), False),
    (with_changes(plateID=None), False),
    (with_changes(plateID=_DROP, PlateID="P1"), False),
    (with_changes(vehicle=_DROP), False),
    (with_changes(vehicle=None), False),
    (with_changes(vehicle="FORD"), False),
    (with_changes(summonsNumber=1), False),
    (with_changes(lawSection="408"), False),
    *[(with_changes(lawSection=n), True) for n in (7.0, 2.5, 99999999999, 2**63, 10**40)],
    (json.dumps(BASE)[:-1] + ', "lawSection": 1e2}', True),
    (with_changes(lawSection=True), False),
    (with_changes(vehicle={"make": 5}), False),
    (with_changes(violationDate={"year": 2015}), False),
    (with_changes(violationTime={"hour": "4", "minutes": 10}), False),
    (with_changes(violationDate={"year": 2015, "month": None}), False),
    (with_changes(violationDate="2015-07"), False),
    (with_changes(violationTime=[4, 10]), False),
    (with_changes(hoursInEffect=[]), False),
    (with_changes(feetFromCurb=2147483647, lawSection=-2147483648), True),
    (with_changes(issueData={"code": 2**63}), True),
    ('{"plateID": 1, "x": 1, "x": 2, ' + json.dumps(BASE)[1:], True),
    (json.dumps(BASE)[:-1] + ', "plateID": 1}', False),
]


@pytest.mark.parametrize("payload,valid", CASES)
def test_validity(spark, payload, valid):
    value = None if payload is None else payload.encode("utf-8")
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value binary")
    assert msg.validate_messages(df).collect()[0].valid is valid


def test_invalid_utf8_is_rejected(spark):
    # Deliberately broken bytes, made up for the test.
    value = json.dumps(BASE).encode("utf-8").replace(b'"P1"', b'"P\xff"')
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value binary")
    assert msg.validate_messages(df).collect()[0].valid is False


def test_admitted_and_quarantined_split_the_log(spark, data_dir):
    messages = spark.read.parquet(str(data_dir / "odd" / "ticket_messages.parquet"))
    total = messages.count()
    admitted = msg.admitted_tickets(messages).count()
    quarantined = msg.quarantined_messages(messages).count()
    assert admitted + quarantined == total
    assert 0 < quarantined < total


def test_decode_drops_unknown_members_and_keeps_empty_strings(spark):
    payload = with_changes(
        registrationState="", vehicle={"make": "FORD", "Color": "x"}, extra=1,
        violationTime={"hour": 4, "minutes": 10},
    )
    df = spark.createDataFrame([(0, 1, payload.encode())], "partition int, offset long, value binary")
    t = msg.admitted_tickets(df).collect()[0]
    assert t.registrationState == "" and t.plateType is None
    assert t.vehicle.make == "FORD" and t.vehicle.color is None
    assert t.violationTime.hour == 4 and t.violationDate is None


@pytest.mark.parametrize("number,law_section,code", [
    ("7.0", 7, 7), ("2.5", 2, 2), ("-2.5", -2, -2), ("1e2", 100, 100), ("99999999999", 1215752191, 99999999999),
    ("2147483648", -2147483648, 2147483648), ("-2147483649.5", 2147483647, -2147483649),
    ("9223372036854775808", 0, -(2**63)), ("1e300", 0, 0),
])
def test_integers_are_read_from_any_number(spark, number, law_section, code):
    payload = json.dumps(BASE)[:-1] + f', "lawSection": {number}, "issueData": {{"code": {number}}}}}'
    df = spark.createDataFrame([(0, 1, payload.encode())], "partition int, offset long, value binary")
    t = msg.admitted_tickets(df).collect()[0]
    assert (t.lawSection, t.issueData.code) == (law_section, code)


def test_encode_omits_nulls_and_keeps_required_records(spark):
    lines = spark.createDataFrame([(2, "1,P,,x")], "line_no long, line string")
    encoded = msg.encode_messages(parse.parse_tickets(lines)).collect()[0]
    assert encoded.key == "P"
    assert json.loads(encoded.value) == {
        "summonsNumber": "1", "plateID": "P", "registrationState": "", "plateType": "x",
        "vehicle": {}, "addressData": {}, "violationData": {}, "issueData": {},
        "hoursInEffect": {},
    }


def test_round_trip_gives_back_the_tickets(spark, data_dir):
    lines = export_lines(spark.read.parquet(str(data_dir / "odd" / "ticket_lines.parquet")))
    tickets = parse.parse_tickets(lines)
    encoded = msg.encode_messages(tickets).select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.col("value").cast("binary").alias("value"),
    )
    valid = msg.validate_messages(encoded).where(~F.col("valid")).count()
    assert valid == 0, "every parsed ticket encodes to a valid payload"
    back = msg.admitted_tickets(encoded)
    assert sorted(map(str, back.collect())) == sorted(map(str, tickets.collect()))
