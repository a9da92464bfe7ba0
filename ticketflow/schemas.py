"""Fixed schemas of the ticket pipeline.

A raw export line holds 51 comma-separated fields addressed by position. A
parsed ticket is a nested record (the fact), a message is a keyed JSON copy of
it, and every summary, compacted table and report has a fixed flat schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# 0-based positions of the export fields that a ticket keeps. Positions 43-50
# (coordinates and district codes) are never read.
SUMMONS_NUMBER = 0
PLATE_ID = 1
REGISTRATION_STATE = 2
PLATE_TYPE = 3
ISSUE_DATE = 4
VIOLATION_CODE = 5
BODY_TYPE = 6
MAKE = 7
ISSUING_AGENCY = 8
STREET_CODE_1 = 9
STREET_CODE_2 = 10
STREET_CODE_3 = 11
EXPIRATION_DATE = 12
VIOLATION_LOCATION = 13
VIOLATION_PRECINCT = 14
ISSUER_PRECINCT = 15
ISSUER_CODE = 16
ISSUER_COMMAND = 17
ISSUER_SQUAD = 18
VIOLATION_TIME = 19
TIME_FIRST_OBSERVED = 20
COUNTY = 21
FRONT_OR_OPPOSITE = 22
HOUSE_NUMBER = 23
STREET_NAME = 24
INTERSECTING_STREET = 25
DATE_FIRST_OBSERVED = 26
LAW_SECTION = 27
SUB_DIVISION = 28
LEGAL_CODE = 29
DAYS_IN_EFFECT = 30
FROM_HOURS = 31
TO_HOURS = 32
COLOR = 33
UNREGISTERED = 34
VEHICLE_YEAR = 35
METER_NUMBER = 36
FEET_FROM_CURB = 37
POST_CODE = 38
DESCRIPTION = 39
NO_STANDING = 40
HYDRANT = 41
DOUBLE_PARKING = 42

S = StringType()
I = IntegerType()
L = LongType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


VEHICLE_TYPE = _struct(
    ("bodyType", S), ("make", S), ("color", S), ("unregistered", S), ("year", I),
    ("expirationDate", S),
)
ADDRESS_DATA_TYPE = _struct(
    ("streetCode1", I), ("streetCode2", I), ("streetCode3", I), ("houseNumber", S),
    ("streetName", S), ("intersectingStreet", S),
)
VIOLATION_DATA_TYPE = _struct(
    ("code", I), ("location", S), ("precinct", I), ("time", S), ("county", S),
    ("inFrontOfOrOpposite", S), ("legalCode", S), ("postCode", S), ("description", S),
    ("noStandingOrStoppingViolation", S), ("hydrantViolation", S),
    ("doubleParkingViolation", S),
)
ISSUE_DATA_TYPE = _struct(
    ("agency", S), ("date", S), ("precinct", I), ("code", L), ("command", S), ("squad", S),
)
HOURS_IN_EFFECT_TYPE = _struct(("from", S), ("to", S))
VIOLATION_DATE_TYPE = _struct(("year", I), ("month", I))
VIOLATION_TIME_TYPE = _struct(("hour", I), ("minutes", I))

# The ticket record. Names are also the JSON member names of a message, so
# their case matters.
TICKET = _struct(
    ("summonsNumber", S), ("plateID", S), ("registrationState", S), ("plateType", S),
    ("vehicle", VEHICLE_TYPE), ("addressData", ADDRESS_DATA_TYPE), ("violationData", VIOLATION_DATA_TYPE),
    ("issueData", ISSUE_DATA_TYPE), ("timeFirstObserved", S), ("dateFirstObserved", S),
    ("lawSection", I), ("subDivision", S), ("daysParkingInEffect", S),
    ("hoursInEffect", HOURS_IN_EFFECT_TYPE), ("meterNumber", S), ("feetFromCurb", I),
    ("violationDate", VIOLATION_DATE_TYPE), ("violationTime", VIOLATION_TIME_TYPE),
)

# Members every ticket message must carry as objects (possibly empty).
REQUIRED_RECORDS = ("vehicle", "addressData", "violationData", "issueData", "hoursInEffect")
# Members that may be absent or null, but when present need both int leaves.
OPTIONAL_RECORDS = ("violationDate", "violationTime")

# A broker record, as a Kafka source yields it and as the message log stores it.
MESSAGE = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", S, True),
    StructField("partition", I, True),
    StructField("offset", L, True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", I, True),
])

# The full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
)

# Canonical vehicle colors and the abbreviations that map to them.
COLOR_ALIASES = {
    "BEIGE": ("BG", "BEIG"),
    "BLACK": ("BK", "BLAC", "BLK"),
    "BLUE": ("BL", "BLU"),
    "BROWN": ("BN", "BRWN", "BRW"),
    "BRONZE": ("BZ",),
    "CHARCOAL": ("CH",),
    "GOLD": ("GD", "GLD"),
    "GREEN": ("GN", "GRN"),
    "GRANITE": ("GT", "GRNT"),
    "GRAY": ("GY", "G/Y", "GRY"),
    "RED": ("RD",),
    "TAN": ("TN",),
    "WHITE": ("WT", "WH", "WHT"),
    "YELLOW": ("YL", "YELL", "YELLW"),
}

# Flat schemas of the summary tables (partial and compacted share them).
STATE_TABLE = _struct(("year", I), ("state", S), ("count", L))
MONTH_TABLE = _struct(("year", I), ("month", S), ("count", I))
TIME_TABLE = _struct(("year", I), ("hour", I), ("minute", I), ("count", L))
LOCATION_REASON_TABLE = _struct(("location", S), ("reason", S), ("count", L))
LOCATION_TABLE = _struct(("year", I), ("location", S), ("count", L))
PRECINCT_SQUAD_TABLE = _struct(("precinct", I), ("squad", S), ("count", L))
MAKE_TABLE = _struct(("car_make", S), ("count", L))
COLOR_TABLE = _struct(("car_color", S), ("count", L))
REASON_TABLE = _struct(("description", S), ("count", L))
PEAK_TIME = _struct(("hour", I), ("minute", I), ("violations", L))

# Every summary in one table: a `summary` name, the union of all key columns
# (NULL where a summary lacks one) and a 64-bit count.
SUMMARY_KEYS = (
    ("year", I), ("month", S), ("hour", I), ("minute", I), ("state", S), ("location", S),
    ("reason", S), ("precinct", I), ("squad", S), ("car_make", S), ("car_color", S),
)
SUMMARIES = _struct(("summary", S), *SUMMARY_KEYS, ("count", L))

# What a micro-batch of messages stores beside its summaries: how many messages of
# each topic partition were counted, and every message that was set aside.
COUNTED, QUARANTINED = "counted", "quarantined"
MESSAGE_KEYS = (("topic", S), ("partition", I), ("offset", L), ("value", BinaryType()))
ACCOUNTS = _struct(*MESSAGE_KEYS, ("count", L), ("last_offset", L))

# Every compacted output table in one table, keyed by `output_table`.
OUTPUT_KEYS = (
    ("year", I), ("month", S), ("hour", I), ("minute", I), ("state", S), ("location", S),
    ("reason", S), ("description", S), ("precinct", I), ("squad", S), ("car_make", S),
    ("car_color", S),
)
OUTPUTS = _struct(("output_table", S), *OUTPUT_KEYS, ("count", L))

# Every report in one table, with the 1-based position of each row.
REPORTS = _struct(
    ("report", S), ("position", I), ("year", I), ("month", S), ("hour", I), ("minute", I),
    ("location", S), ("reason", S), ("description", S), ("precinct", I), ("squad", S),
    ("car_color", S), ("car_make", S), ("state", S), ("count", L),
)
