"""DuckDB SQL that states what the jobs in `jobs.py` return.

Each constant is one SELECT over the input tables registered as views by
name (`ticket_lines`, `ticket_messages`, `state_partials`, ...). The SQL
re-states the rules independently of the Spark code (parsing, clamped dates,
clock times, color aliases, message validity), so the tests compare the
two. Jobs whose output depends on run-time state (work folders, streaming
checkpoints) are stated by their final content.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from ticketflow.schemas import (
    COLOR_ALIASES,
    MONTH_NAMES,
    OPTIONAL_RECORDS,
    REQUIRED_RECORDS,
    TICKET,
)

# ---------------------------------------------------------------- helpers


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _date(t: str, layout: str) -> str:
    if layout == "MM/dd/yyyy":
        shape, y, m, d = r"[0-9]{2}/[0-9]{2}/[0-9]{4}", (7, 4), (1, 2), (4, 2)
    else:
        shape, y, m, d = r"[0-9]{8}", (1, 4), (5, 2), (7, 2)
    yy = f"TRY_CAST(substr({t}, {y[0]}, {y[1]}) AS INTEGER)"
    mm = f"TRY_CAST(substr({t}, {m[0]}, {m[1]}) AS INTEGER)"
    dd = f"TRY_CAST(substr({t}, {d[0]}, {d[1]}) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{shape}') AND {mm} BETWEEN 1 AND 12 "
        f"AND {dd} BETWEEN 1 AND 31 AND {yy} >= 1 "
        f"THEN TRY(make_date({yy}, {mm}, least({dd}, day(last_day(make_date({yy}, {mm}, 1)))))) END)"
    )


def _clock(t: str) -> tuple[str, str]:
    suffix = f"upper(right({t}, 1))"
    h = _int(f"substr({t}, 1, 2)")
    mi = _int(f"substr({t}, 3, 2)")
    ok = f"({suffix} IN ('A', 'P') AND {h} <= 12 AND {mi} IS NOT NULL)"
    hour = f"(CASE WHEN {ok} THEN (CASE WHEN {suffix} = 'P' AND {h} < 12 THEN {h} + 12 ELSE {h} END) END)"
    minutes = f"(CASE WHEN {ok} THEN {mi} END)"
    return hour, minutes


def _color(c: str) -> str:
    arms = " ".join(
        f"WHEN upper({c}) IN ({', '.join(repr(x) for x in (name, *aliases))}) THEN '{name}'"
        for name, aliases in COLOR_ALIASES.items()
    )
    return f"(CASE {arms} ELSE {c} END)"


_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"
_LOWER_MONTHS = "[" + ", ".join(f"'{m.lower()}'" for m in MONTH_NAMES) + "]"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


# ---------------------------------------------------------------- lines

BODY_LINES_SQL = """
SELECT source_file, line_no, line FROM ticket_lines WHERE line_no <> 1 AND line <> ''
"""

_SPLIT = "string_split(regexp_replace(line, ',+$', ''), ',')"

_ACCEPTED = f"(len({_SPLIT}) >= 2 AND {_SPLIT}[1] <> '')"

_ISSUE_DATE = _date("f[5]", "MM/dd/yyyy")
_HOUR, _MINUTES = _clock("f[20]")

# One flat row per accepted line with the ticket leaves the jobs use.
TICKETS_SQL = f"""
SELECT
  f[1] AS summons, f[2] AS plate, f[3] AS state,
  f[5] AS issue_text, f[13] AS expiration_text,
  year({_ISSUE_DATE}) AS year, month({_ISSUE_DATE}) AS month,
  f[20] AS time_text, {_HOUR} AS hour, {_MINUTES} AS minutes,
  f[14] AS location, f[40] AS description,
  {_int("f[16]")} AS issuer_precinct, f[19] AS squad,
  f[8] AS make, f[34] AS color
FROM (SELECT {_SPLIT} AS f FROM ({BODY_LINES_SQL}) WHERE {_ACCEPTED})
"""

READ_TICKET_LINES_SQL = f"SELECT line FROM ({BODY_LINES_SQL})"

REJECTED_LINES_SQL = f"""
SELECT source_file, line_no, line FROM ({BODY_LINES_SQL}) WHERE NOT {_ACCEPTED}
"""

DERIVE_DATES_SQL = f"""
SELECT summons AS summonsNumber, issue_text, {_date("issue_text", "MM/dd/yyyy")} AS issue_date,
       expiration_text, {_date("expiration_text", "yyyyMMdd")} AS expiration_date
FROM ({TICKETS_SQL})
"""

DERIVE_CLOCK_TIMES_SQL = f"""
SELECT summons AS summonsNumber, time_text, hour, minutes FROM ({TICKETS_SQL})
"""

NORMALIZE_COLORS_SQL = f"""
SELECT summons AS summonsNumber, color AS color_text, {_color("color")} AS car_color
FROM ({TICKETS_SQL})
"""


def _audit() -> str:
    """Every typed field of every accepted line, then counts per file and field."""
    readers = {p: _int(f"f[{p + 1}]") for p in (5, 9, 10, 11, 14, 15, 16, 27, 35, 37)}
    readers |= {4: _ISSUE_DATE, 19: _HOUR}
    lines = f"SELECT source_file, {_SPLIT} AS f FROM ({BODY_LINES_SQL}) WHERE {_ACCEPTED}"
    values = " UNION ALL ".join(
        f"""SELECT source_file, {p} AS position, coalesce({_present(f"f[{p + 1}]")}, false) AS filled,
            CASE WHEN {_present(f"f[{p + 1}]")} AND {read} IS NULL THEN f[{p + 1}] END AS lost FROM ({lines})"""
        for p, read in sorted(readers.items())
    )
    return f"""
    WITH v AS ({values}),
    counts AS (SELECT source_file, position, lost, count(*) AS n FROM v WHERE lost IS NOT NULL GROUP BY ALL),
    texts AS (SELECT *, row_number() OVER (PARTITION BY source_file, position ORDER BY n DESC, encode(lost)) AS place FROM counts)
    SELECT source_file, position, a.lines, a.filled, a.unreadable, t.lost AS main_text, coalesce(t.n, 0) AS main_lines
    FROM (SELECT source_file, position, count(*) AS lines, count_if(filled) AS filled, count(lost) AS unreadable FROM v GROUP BY ALL) a
    LEFT JOIN (SELECT * FROM texts WHERE place = 1) t USING (source_file, position)
    """


AUDIT_TICKET_EXPORTS_SQL = _audit()

_STAR_COLUMNS = {
    "year": "INTEGER", "month": "INTEGER", "hour": "INTEGER", "minute": "INTEGER", "location": "VARCHAR", "reason": "VARCHAR",
    "precinct": "INTEGER", "squad": "VARCHAR", "state": "VARCHAR", "car_make": "VARCHAR", "car_color": "VARCHAR",
}
_STAR = {
    "date": {"year": "year", "month": "month"}, "time": {"hour": "hour", "minute": "minutes"}, "location": {"location": "location"},
    "reason": {"reason": "description"}, "squad": {"precinct": "issuer_precinct", "squad": "squad"},
    "vehicle": {"state": "state", "car_make": "make", "car_color": _color("color")},
}
BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, "
    + ", ".join(f"CAST({values.get(c, 'NULL')} AS {kind}) AS {c}" for c, kind in _STAR_COLUMNS.items())
    + f", count(*) AS tickets FROM ({TICKETS_SQL}) GROUP BY ALL"
    for name, values in _STAR.items()
)


def _summaries_over(tickets: str) -> dict[str, str]:
    """The eight summaries over a flat ticket relation, as SELECTs."""
    t = f"({tickets})"
    return {
        "state": f"""SELECT CAST(year AS INTEGER) AS year, state, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE {_present("state")} AND year IS NOT NULL GROUP BY ALL""",
        "month": f"""SELECT CAST(year AS INTEGER) AS year, {_MONTHS}[month] AS month,
            CAST(count(*) AS INTEGER) AS count
            FROM {t} WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL""",
        "time": f"""SELECT CAST(year AS INTEGER) AS year, CAST(hour AS INTEGER) AS hour,
            CAST(minutes AS INTEGER) AS minute, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE year IS NOT NULL AND hour IS NOT NULL GROUP BY ALL""",
        "location_reason": f"""SELECT location, description AS reason, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE {_present("location")} AND {_present("description")} GROUP BY ALL""",
        "location": f"""SELECT CAST(year AS INTEGER) AS year, location, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE {_present("location")} AND year IS NOT NULL GROUP BY ALL""",
        "precinct_squad": f"""SELECT CAST(issuer_precinct AS INTEGER) AS precinct,
            coalesce(squad, '') AS squad, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE issuer_precinct IS NOT NULL GROUP BY ALL""",
        "make": f"""SELECT make AS car_make, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE {_present("make")} GROUP BY ALL""",
        "color": f"""SELECT {_color("color")} AS car_color, CAST(count(*) AS BIGINT) AS count
            FROM {t} WHERE {_present("color")} GROUP BY ALL""",
    }


_FILE_SUMMARIES = _summaries_over(TICKETS_SQL)
STATE_SUMMARY_SQL = _FILE_SUMMARIES["state"]
MONTH_SUMMARY_SQL = _FILE_SUMMARIES["month"]
TIME_SUMMARY_SQL = _FILE_SUMMARIES["time"]
LOCATION_REASON_SUMMARY_SQL = _FILE_SUMMARIES["location_reason"]
LOCATION_SUMMARY_SQL = _FILE_SUMMARIES["location"]
PRECINCT_SQUAD_SUMMARY_SQL = _FILE_SUMMARIES["precinct_squad"]
MAKE_SUMMARY_SQL = _FILE_SUMMARIES["make"]
COLOR_SUMMARY_SQL = _FILE_SUMMARIES["color"]

_SUMMARY_COLUMNS = (
    ("year", "INTEGER"), ("month", "VARCHAR"), ("hour", "INTEGER"), ("minute", "INTEGER"),
    ("state", "VARCHAR"), ("location", "VARCHAR"), ("reason", "VARCHAR"),
    ("precinct", "INTEGER"), ("squad", "VARCHAR"), ("car_make", "VARCHAR"),
    ("car_color", "VARCHAR"),
)
_SUMMARY_KEYS = {
    "state": ("year", "state"),
    "month": ("year", "month"),
    "time": ("year", "hour", "minute"),
    "location_reason": ("location", "reason"),
    "location": ("year", "location"),
    "precinct_squad": ("precinct", "squad"),
    "make": ("car_make",),
    "color": ("car_color",),
}


def _all_summaries(summaries: dict[str, str]) -> str:
    parts = []
    for name, sql in summaries.items():
        cols = ", ".join(
            f"{'' if c in _SUMMARY_KEYS[name] else 'NULL::' + t + ' AS '}{c}"
            for c, t in _SUMMARY_COLUMNS
        )
        parts.append(f"SELECT '{name}' AS summary, {cols}, CAST(count AS BIGINT) AS count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


LOCATION_PROFILES_SQL = f"""
WITH t AS (SELECT * FROM ({TICKETS_SQL}) WHERE {_present("location")}),
reasons AS (
  SELECT location, description, count(*) AS n FROM t WHERE {_present("description")} GROUP BY location, description
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY n DESC, description) = 1
),
hours AS (
  SELECT location, hour, count(*) AS n FROM t WHERE hour IS NOT NULL GROUP BY location, hour
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY n DESC, hour) = 1
)
SELECT location, count(*) AS tickets, count(DISTINCT nullif(plate, '')) AS plates,
       any_value(r.description) AS reason, coalesce(any_value(r.n), 0) AS reason_tickets,
       CAST(any_value(h.hour) AS INTEGER) AS hour, coalesce(any_value(h.n), 0) AS hour_tickets
FROM t LEFT JOIN reasons r USING (location) LEFT JOIN hours h USING (location) GROUP BY location
"""

BACKFILL_SUMMARIES_FROM_FILES_SQL = _all_summaries(_FILE_SUMMARIES)

MONTHLY_COUNTS_FROM_FILES_SQL = f"""
SELECT year, month, count FROM ({MONTH_SUMMARY_SQL}) WHERE year = 2015
ORDER BY list_position({_MONTHS}, month)
"""

# ---------------------------------------------------------------- messages

def _kind_of(dtype) -> str:
    return {"string": "string", "int": "int", "bigint": "long"}[dtype.simpleString()]


# The ticket's members and their JSON kinds, from the ticket schema.
_RECORD_LEAVES = {
    f.name: [(leaf.name, _kind_of(leaf.dataType)) for leaf in f.dataType.fields]
    for f in TICKET.fields
    if f.name in REQUIRED_RECORDS
}
_TOP_LEAVES = [
    (f.name, _kind_of(f.dataType)) for f in TICKET.fields if not isinstance(f.dataType, StructType)
]
_OPTIONAL_RECORDS = {
    f.name: tuple(leaf.name for leaf in f.dataType.fields)
    for f in TICKET.fields
    if f.name in OPTIONAL_RECORDS
}

# Every member the checks look at, extracted from a payload in one parse.
_PATHS = (
    [f"$.{leaf}" for leaf, _ in _TOP_LEAVES]
    + [f"$.{record}" for record in _RECORD_LEAVES]
    + [f"$.{record}.{leaf}" for record, leaves in _RECORD_LEAVES.items() for leaf, _ in leaves]
    + [f"$.{record}" for record in _OPTIONAL_RECORDS]
    + [f"$.{record}.{leaf}" for record, leaves in _OPTIONAL_RECORDS.items() for leaf in leaves]
)


def _member(path: str) -> str:
    return f"x[{_PATHS.index(path) + 1}]"


def _jtype(path: str) -> str:
    """JSON type of a member: NULL when absent, 'NULL' when null."""
    return f"json_type({_member(path)})"


def _fits(path: str, kind: str) -> str:
    if kind == "string":
        return f"({_jtype(path)} = 'VARCHAR')"
    return f"({_jtype(path)} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))"


def _optional(path: str, kind: str) -> str:
    return f"({_jtype(path)} IS NULL OR {_jtype(path)} = 'NULL' OR {_fits(path, kind)})"


def _valid() -> str:
    checks = [
        "j IS NOT NULL",
        "json_type(j) = 'OBJECT'",
        _fits("$.summonsNumber", "string"),
        _fits("$.plateID", "string"),
    ]
    checks += [
        _optional(f"$.{leaf}", kind)
        for leaf, kind in _TOP_LEAVES
        if leaf not in ("summonsNumber", "plateID")
    ]
    for record, leaves in _RECORD_LEAVES.items():
        checks.append(f"{_jtype('$.' + record)} = 'OBJECT'")
        checks += [_optional(f"$.{record}.{leaf}", kind) for leaf, kind in leaves]
    for record, (a, b) in _OPTIONAL_RECORDS.items():
        p = f"$.{record}"
        checks.append(
            f"({_jtype(p)} IS NULL OR {_jtype(p)} = 'NULL' OR ({_jtype(p)} = 'OBJECT' "
            f"AND {_fits(p + '.' + a, 'int')} AND {_fits(p + '.' + b, 'int')}))"
        )
    return "coalesce(" + " AND ".join(f"coalesce({c}, false)" for c in checks) + ", false)"


_PATH_LIST = "[" + ", ".join(f"'{p}'" for p in _PATHS) + "]"

# Each message once: its text when it is UTF-8 holding valid JSON (else NULL)
# and its members extracted in one parse.
_PARSED_MESSAGES = f"""
SELECT "partition", "offset", value, j,
       CASE WHEN j IS NOT NULL THEN json_extract(j, {_PATH_LIST}) END AS x
FROM (
  SELECT "partition", "offset", value,
         CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS j
  FROM ticket_messages
)
"""

VALIDATE_MESSAGES_SQL = f"""
SELECT "partition", "offset", {_valid()} AS valid FROM ({_PARSED_MESSAGES})
"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT "partition", "offset", TRY(decode(value)) AS value FROM ({_PARSED_MESSAGES})
WHERE NOT {_valid()}
"""


def _s(path: str) -> str:
    return f"json_extract_string({_member(path)}, '$')"


def _i(path: str) -> str:
    return f"CAST(json_extract_string({_member(path)}, '$') AS BIGINT)"


# Flat ticket leaves of every valid message, as the streaming summaries see them.
MESSAGE_TICKETS_SQL = f"""
SELECT {_s('$.plateID')} AS plate, {_s('$.registrationState')} AS state,
  {_i('$.violationDate.year')} AS year, {_i('$.violationDate.month')} AS month,
  {_i('$.violationTime.hour')} AS hour, {_i('$.violationTime.minutes')} AS minutes,
  {_s('$.violationData.location')} AS location, {_s('$.violationData.description')} AS description,
  {_i('$.issueData.precinct')} AS issuer_precinct, {_s('$.issueData.squad')} AS squad,
  {_s('$.vehicle.make')} AS make, {_s('$.vehicle.color')} AS color
FROM ({_PARSED_MESSAGES}) WHERE {_valid()}
"""

# Plate, summons and state of every valid message, as admission republishes them.
ADMITTED_TICKETS_SQL = f"""
SELECT {_s('$.plateID')} AS plate, {_s('$.summonsNumber')} AS summons,
       {_s('$.registrationState')} AS state
FROM ({_PARSED_MESSAGES}) WHERE {_valid()}
"""

_MESSAGE_SUMMARIES = _summaries_over(MESSAGE_TICKETS_SQL)
BACKFILL_SUMMARIES_FROM_MESSAGES_SQL = _all_summaries(_MESSAGE_SUMMARIES)
STREAM_SUMMARIES_SQL = BACKFILL_SUMMARIES_FROM_MESSAGES_SQL
STREAM_STATE_PARTIALS_SQL = _MESSAGE_SUMMARIES["state"]
STREAM_MONTH_PARTIALS_SQL = _MESSAGE_SUMMARIES["month"]
STREAM_TIME_PARTIALS_SQL = _MESSAGE_SUMMARIES["time"]
STREAM_LOCATION_REASON_PARTIALS_SQL = _MESSAGE_SUMMARIES["location_reason"]
STREAM_LOCATION_PARTIALS_SQL = _MESSAGE_SUMMARIES["location"]
STREAM_PRECINCT_SQUAD_PARTIALS_SQL = _MESSAGE_SUMMARIES["precinct_squad"]
STREAM_MAKE_PARTIALS_SQL = _MESSAGE_SUMMARIES["make"]
STREAM_COLOR_PARTIALS_SQL = _MESSAGE_SUMMARIES["color"]

READ_MESSAGE_STREAM_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset" FROM ticket_messages
"""

PUBLISH_MESSAGES_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM ticket_messages"

# ---------------------------------------------------------------- partials

READ_SUMMARY_SQL = "SELECT year, state, count FROM state_partials"

COMPACT_STATES_SQL = """
SELECT year, state, CAST(sum(count) AS BIGINT) AS count FROM state_partials GROUP BY ALL
"""
COMPACT_MONTHS_SQL = """
SELECT year, month, CAST(sum(count) AS INTEGER) AS count FROM month_partials GROUP BY ALL
"""
COMPACT_TIMES_SQL = """
SELECT year, hour, minute, CAST(sum(count) AS BIGINT) AS count FROM time_partials GROUP BY ALL
"""
COMPACT_LOCATION_REASONS_SQL = """
SELECT location, reason, CAST(sum(count) AS BIGINT) AS count
FROM location_reason_partials GROUP BY ALL
"""
COMPACT_LOCATIONS_SQL = """
SELECT year, location, CAST(sum(count) AS BIGINT) AS count FROM location_partials GROUP BY ALL
"""
COMPACT_PRECINCT_SQUADS_SQL = """
SELECT precinct, squad, CAST(sum(count) AS BIGINT) AS count
FROM precinct_squad_partials GROUP BY ALL
"""
COMPACT_MAKES_SQL = """
SELECT car_make, CAST(sum(count) AS BIGINT) AS count FROM make_partials GROUP BY ALL
"""
COMPACT_COLORS_SQL = """
SELECT car_color, CAST(sum(count) AS BIGINT) AS count FROM color_partials GROUP BY ALL
"""
ROLLUP_REASONS_SQL = """
SELECT reason AS description, CAST(sum(count) AS BIGINT) AS count
FROM location_reason_partials GROUP BY ALL
"""
REFRESH_TABLE_SQL = COMPACT_STATES_SQL

MONTHLY_COUNTS_SQL = f"""
SELECT year, month, count FROM ({COMPACT_MONTHS_SQL})
WHERE year = 2015 AND list_position({_LOWER_MONTHS}, lower(month)) IS NOT NULL
ORDER BY list_position({_LOWER_MONTHS}, lower(month)), month
"""
PEAK_TIMES_SQL = f"""
SELECT hour, minute, count AS violations FROM ({COMPACT_TIMES_SQL})
WHERE count = (SELECT max(count) FROM ({COMPACT_TIMES_SQL}))
ORDER BY hour, minute
"""
RANKED_LOCATION_REASONS_SQL = f"""
SELECT location, reason, count FROM ({COMPACT_LOCATION_REASONS_SQL})
ORDER BY count DESC, location, reason
"""
RANKED_PRECINCT_SQUADS_SQL = f"""
SELECT precinct, squad, count FROM ({COMPACT_PRECINCT_SQUADS_SQL})
ORDER BY count DESC, precinct, squad
"""


def _top(source: str, key: str, k: int = 5) -> str:
    return f"""
SELECT {key}, count FROM ({source}) ORDER BY count DESC, {key} LIMIT {k}
"""


TOP_REASONS_SQL = _top(ROLLUP_REASONS_SQL, "description")
TOP_COLORS_SQL = _top(COMPACT_COLORS_SQL, "car_color")
TOP_MAKES_SQL = _top(COMPACT_MAKES_SQL, "car_make")
TOP_STATES_SQL = _top(
    "SELECT state, CAST(sum(count) AS BIGINT) AS count FROM state_partials GROUP BY ALL", "state"
)
TOP_LOCATIONS_SQL = _top(
    "SELECT location, CAST(sum(count) AS BIGINT) AS count FROM location_partials GROUP BY ALL",
    "location",
)

_OUTPUT_COLUMNS = (
    ("year", "INTEGER"), ("month", "VARCHAR"), ("hour", "INTEGER"), ("minute", "INTEGER"),
    ("state", "VARCHAR"), ("location", "VARCHAR"), ("reason", "VARCHAR"),
    ("description", "VARCHAR"), ("precinct", "INTEGER"), ("squad", "VARCHAR"),
    ("car_make", "VARCHAR"), ("car_color", "VARCHAR"),
)


def _outputs(compactions: dict[str, tuple[str, tuple[str, ...]]]) -> str:
    parts = []
    for name, (sql, keys) in compactions.items():
        cols = ", ".join(
            f"{'' if c in keys else 'NULL::' + t + ' AS '}{c}" for c, t in _OUTPUT_COLUMNS
        )
        parts.append(
            f"SELECT '{name}' AS output_table, {cols}, CAST(count AS BIGINT) AS count FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


REFRESH_ALL_SQL = _outputs({
    "state-table": (COMPACT_STATES_SQL, ("year", "state")),
    "year-month-table": (COMPACT_MONTHS_SQL, ("year", "month")),
    "violation-time-table": (COMPACT_TIMES_SQL, ("year", "hour", "minute")),
    "location-reason-table": (COMPACT_LOCATION_REASONS_SQL, ("location", "reason")),
    "year-location-table": (COMPACT_LOCATIONS_SQL, ("year", "location")),
    "precinct-squad-table": (COMPACT_PRECINCT_SQUADS_SQL, ("precinct", "squad")),
    "car-make-table": (COMPACT_MAKES_SQL, ("car_make",)),
    "car-color-table": (COMPACT_COLORS_SQL, ("car_color",)),
    "reason-table": (ROLLUP_REASONS_SQL, ("description",)),
})


# ---------------------------------------------------------------- report sets

_REPORT_COLUMNS = (
    ("year", "INTEGER"), ("month", "VARCHAR"), ("hour", "INTEGER"), ("minute", "INTEGER"),
    ("location", "VARCHAR"), ("reason", "VARCHAR"), ("description", "VARCHAR"),
    ("precinct", "INTEGER"), ("squad", "VARCHAR"), ("car_color", "VARCHAR"),
    ("car_make", "VARCHAR"), ("state", "VARCHAR"),
)


def _report(name: str, rows: str, columns: tuple[str, ...], order: str, limit: int) -> str:
    padded = ", ".join(
        f"{'' if c in columns else 'NULL::' + t + ' AS '}{c}" for c, t in _REPORT_COLUMNS
    )
    return f"""
SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
       {padded}, CAST(count AS BIGINT) AS count
FROM (SELECT * FROM ({rows}) ORDER BY {order} LIMIT {limit})
"""


def _report_set(tables: dict[str, str], k: int = 5, cap: int = 20, year: int = 2015) -> str:
    """The nine reports over SELECTs of the nine output tables, as one table."""
    month_pos = f"list_position({_LOWER_MONTHS}, lower(month))"
    parts = [
        _report(
            "monthly_counts",
            f"SELECT year, month, count, {month_pos} AS pos FROM ({tables['year-month-table']}) "
            f"WHERE year = {year} AND {month_pos} IS NOT NULL",
            ("year", "month"), "pos, month", cap,
        ),
        _report(
            "peak_times",
            f"SELECT hour, minute, count FROM ({tables['violation-time-table']}) "
            f"WHERE count = (SELECT max(count) FROM ({tables['violation-time-table']}))",
            ("hour", "minute"), "hour, minute", cap,
        ),
        _report(
            "ranked_location_reasons", tables["location-reason-table"],
            ("location", "reason"), "count DESC, location, reason", cap,
        ),
        _report(
            "ranked_precinct_squads", tables["precinct-squad-table"],
            ("precinct", "squad"), "count DESC, precinct, squad", cap,
        ),
        _report("top_reasons", tables["reason-table"], ("description",), "count DESC, description", k),
        _report("top_colors", tables["car-color-table"], ("car_color",), "count DESC, car_color", k),
        _report("top_makes", tables["car-make-table"], ("car_make",), "count DESC, car_make", k),
        _report(
            "top_states",
            f"SELECT state, sum(count) AS count FROM ({tables['state-table']}) GROUP BY state",
            ("state",), "count DESC, state", k,
        ),
        _report(
            "top_locations",
            f"SELECT location, sum(count) AS count FROM ({tables['year-location-table']}) "
            "GROUP BY location",
            ("location",), "count DESC, location", k,
        ),
    ]
    return "\nUNION ALL\n".join(parts)


def _tables_from_summaries(summaries: dict[str, str]) -> dict[str, str]:
    """The nine output tables of one batch of summaries (already one row per key)."""
    return {
        "state-table": summaries["state"],
        "year-month-table": summaries["month"],
        "violation-time-table": summaries["time"],
        "location-reason-table": summaries["location_reason"],
        "year-location-table": summaries["location"],
        "precinct-squad-table": summaries["precinct_squad"],
        "car-make-table": summaries["make"],
        "car-color-table": summaries["color"],
        "reason-table": f"""SELECT reason AS description, CAST(sum(count) AS BIGINT) AS count
            FROM ({summaries['location_reason']}) GROUP BY ALL""",
    }


_PARTIAL_TABLES = {
    "state-table": COMPACT_STATES_SQL,
    "year-month-table": COMPACT_MONTHS_SQL,
    "violation-time-table": COMPACT_TIMES_SQL,
    "location-reason-table": COMPACT_LOCATION_REASONS_SQL,
    "year-location-table": COMPACT_LOCATIONS_SQL,
    "precinct-squad-table": COMPACT_PRECINCT_SQUADS_SQL,
    "car-make-table": COMPACT_MAKES_SQL,
    "car-color-table": COMPACT_COLORS_SQL,
    "reason-table": ROLLUP_REASONS_SQL,
}
_OUTPUT_KEYS = {
    "state-table": ("year", "state"),
    "year-month-table": ("year", "month"),
    "violation-time-table": ("year", "hour", "minute"),
    "location-reason-table": ("location", "reason"),
    "year-location-table": ("year", "location"),
    "precinct-squad-table": ("precinct", "squad"),
    "car-make-table": ("car_make",),
    "car-color-table": ("car_color",),
    "reason-table": ("description",),
}

REPORT_SET_SQL = _report_set(_PARTIAL_TABLES)
REPORTS_FROM_FILES_SQL = _report_set(_tables_from_summaries(_FILE_SUMMARIES))
END_TO_END_REPORTS_SQL = REPORTS_FROM_FILES_SQL
REPORTS_FROM_MESSAGES_SQL = _report_set(_tables_from_summaries(_MESSAGE_SUMMARIES))
STREAM_AND_REFRESH_SQL = _outputs({
    name: (sql, _OUTPUT_KEYS[name])
    for name, sql in _tables_from_summaries(_MESSAGE_SUMMARIES).items()
})
LIVE_TOTALS_SQL = STREAM_AND_REFRESH_SQL
