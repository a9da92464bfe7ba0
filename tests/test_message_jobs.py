"""Jobs that produce JSON messages, checked field by field against DuckDB."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.conftest import duck
from ticketflow.plans import expected_sql as sql
from ticketflow.plans import jobs
from ticketflow.schemas import TICKET


def _fields(value: str):
    t = json.loads(value)
    date = t.get("violationDate")
    clock = t.get("violationTime")
    return (
        t["summonsNumber"], t["plateID"], t.get("registrationState"),
        t["vehicle"].get("make"), t["violationData"].get("location"),
        t["issueData"].get("squad"), t["vehicle"].get("color"),
        None if date is None else (date["year"], date["month"]),
        None if clock is None else (clock["hour"], clock["minutes"]),
    )


@pytest.mark.parametrize("job", [jobs.encode_messages, jobs.ingest_ticket_files])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_tickets_carry_the_parsed_fields(spark, data_dir, job, scale):
    folder = data_dir / scale
    rows = job(spark, str(folder)).collect()
    got = Counter((r.key, _fields(r.value)) for r in rows)
    want = Counter(
        (plate, (summons, plate, state, make, location, squad, color,
                 None if year is None else (year, month),
                 None if hour is None else (hour, minutes)))
        for summons, plate, state, make, location, squad, color, year, month, hour, minutes
        in duck(folder).execute(
            f"SELECT summons, plate, state, make, location, squad, color, year, month, hour, minutes "
            f"FROM ({sql.TICKETS_SQL})"
        ).fetchall()
    )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admitted_messages_are_the_valid_ones_rekeyed(spark, data_dir, scale):
    folder = data_dir / scale
    rows = jobs.admit_ticket_messages(spark, str(folder)).collect()
    got = Counter((r.key, _fields(r.value)[0], _fields(r.value)[2]) for r in rows)
    want = Counter(duck(folder).execute(sql.ADMITTED_TICKETS_SQL).fetchall())
    assert got == want
    # Unknown members are dropped on the way through.
    allowed = {f.name for f in TICKET.fields}
    assert all(set(json.loads(r.value)) <= allowed for r in rows)
