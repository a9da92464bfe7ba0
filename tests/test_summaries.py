"""Summaries, compactions and reports on small hand-built tables.

All tickets and counts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.operators import reports as rep
from ticketflow.operators.summaries import (
    SUMMARIES,
    all_summaries,
    compact,
    compact_all,
    rollup_reasons,
    split_summary,
    summarize,
)


def ticket(date=None, time=None, state=None, location=None, description=None,
           precinct=None, squad=None, make=None, color=None):
    """A blank ticket (summons '0', plate '') with a few leaves set."""
    return {
        "summonsNumber": "0", "plateID": "", "registrationState": state, "plateType": None,
        "vehicle": {"bodyType": None, "make": make, "color": color, "unregistered": None,
                    "year": None, "expirationDate": None},
        "addressData": {"streetCode1": None, "streetCode2": None, "streetCode3": None,
                        "houseNumber": None, "streetName": None, "intersectingStreet": None},
        "violationData": {"code": None, "location": location, "precinct": None, "time": None,
                          "county": None, "inFrontOfOrOpposite": None, "legalCode": None,
                          "postCode": None, "description": description,
                          "noStandingOrStoppingViolation": None, "hydrantViolation": None,
                          "doubleParkingViolation": None},
        "issueData": {"agency": None, "date": None, "precinct": precinct, "code": None,
                      "command": None, "squad": squad},
        "timeFirstObserved": None, "dateFirstObserved": None, "lawSection": None,
        "subDivision": None, "daysParkingInEffect": None,
        "hoursInEffect": {"from": None, "to": None}, "meterNumber": None, "feetFromCurb": None,
        "violationDate": None if date is None else {"year": date[0], "month": date[1]},
        "violationTime": None if time is None else {"hour": time[0], "minutes": time[1]},
    }


def tickets_df(spark, items):
    return spark.createDataFrame(items, s.TICKET)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def _random_tickets(n, seed):
    rnd = random.Random(seed)
    items = []
    for _ in range(n):
        items.append(ticket(
            rnd.choice([None, (2014, 3), (2015, 7), (2015, 13)]),
            rnd.choice([None, (10, 5), (12, 99), (-1, 30)]),
            rnd.choice([None, "", "NY", "NJ", "ny"]),
            rnd.choice([None, "", "0014", "14"]),
            rnd.choice([None, "", "Hydrant", "Bus Stop"]),
            rnd.choice([None, 0, 102]),
            rnd.choice([None, "", "0", "0000", "A"]),
            rnd.choice([None, "", "FORD", "ford"]),
            rnd.choice([None, "", "WH", "wht", "silver"]),
        ))
    return items


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def _day(t):
    return t["violationDate"]


# The keys a ticket counts under in each summary, or None where it does not count.
COUNTED_AS = {
    "state": lambda t: _day(t) and t["registrationState"] and (_day(t)["year"], t["registrationState"]),
    "month": lambda t: _day(t) and _day(t)["month"] <= 12 and (_day(t)["year"], MONTHS[_day(t)["month"] - 1]),
    "time": lambda t: _day(t) and t["violationTime"] and (_day(t)["year"], *t["violationTime"].values()),
    "location_reason": lambda t: t["violationData"]["location"] and t["violationData"]["description"]
    and (t["violationData"]["location"], t["violationData"]["description"]),
    "location": lambda t: _day(t) and t["violationData"]["location"]
    and (_day(t)["year"], t["violationData"]["location"]),
    "precinct_squad": lambda t: t["issueData"]["precinct"] is not None
    and (t["issueData"]["precinct"], t["issueData"]["squad"] or ""),
    "make": lambda t: t["vehicle"]["make"] and (t["vehicle"]["make"],),
    "color": lambda t: t["vehicle"]["color"]
    and ({"WH": "WHITE", "wht": "WHITE"}.get(t["vehicle"]["color"], t["vehicle"]["color"]),),
}


@pytest.mark.parametrize("name", list(COUNTED_AS))
def test_summary_counts_what_its_rule_says(spark, name):
    items = _random_tickets(400, 17)
    want = Counter(key for key in map(COUNTED_AS[name], items) if key)
    got = {tuple(r)[:-1]: r["count"] for r in summarize(tickets_df(spark, items), name).collect()}
    assert got == dict(want) and len(got) > 1


def test_only_the_month_count_is_an_int(spark):
    df = tickets_df(spark, _random_tickets(5, 1))
    kinds = {name: dict(summarize(df, name).dtypes)["count"] for name in SUMMARIES}
    assert {name for name, kind in kinds.items() if kind == "int"} == {"month"}


def test_counting_all_summaries_stays_in_generated_code(spark):
    df = all_summaries(tickets_df(spark, _random_tickets(5, 1)))
    df.collect()  # the final plan is known after the run
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate inline", plan), plan


def test_all_summaries_equals_each_summary(spark):
    df = tickets_df(spark, _random_tickets(300, 1))
    combined = all_summaries(df)
    for name in SUMMARIES:
        assert as_set(split_summary(combined, name)) == as_set(summarize(df, name)), name


@pytest.mark.parametrize("seed", [2, 3])
def test_compacting_batches_equals_summarizing_everything(spark, seed):
    # For any split into micro-batches, compact(union of per-batch summaries)
    # equals the summary of all tickets.
    items = _random_tickets(240, seed)
    rnd = random.Random(seed)
    cuts = sorted(rnd.sample(range(1, len(items)), 4))
    batches = [items[a:b] for a, b in zip([0, *cuts], [*cuts, len(items)])]
    everything = tickets_df(spark, items)
    partials = None
    for i, batch in enumerate(batches):
        part = all_summaries(tickets_df(spark, batch)).withColumn("batch_id", F.lit(i))
        partials = part if partials is None else partials.unionByName(part)
    assert as_set(compact_all(partials)) == as_set(all_summaries(everything))
    for name in SUMMARIES:
        merged = compact(split_summary(partials, name), name)
        assert as_set(merged) == as_set(summarize(everything, name)), name


def partials_df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("name", list(SUMMARIES))
def test_compactions_sum_counts_per_exact_key(spark, name):
    """Random partial rows against sums made in Python; keys differ in case, spaces and leading zeros only."""
    rnd, schema = random.Random(name), SUMMARIES[name].schema
    texts = ["x", "X", "x ", "07", "7", ""]
    rows = []
    for _ in range(rnd.randint(150, 250)):
        key = [rnd.choice(texts) if f.dataType.simpleString() == "string" else rnd.randint(0, 2) for f in schema.fields[:-1]]
        rows.append((*key, rnd.randint(1, 9)))
    sums = Counter()
    for *key, count in rows:
        sums[tuple(key)] += count
    merged = compact(partials_df(spark, schema, rows).repartition(3), name)
    assert merged.dtypes == partials_df(spark, schema, []).dtypes
    assert as_set(merged) == sorted((*key, total) for key, total in sums.items())
    assert as_set(compact(merged, name)) == as_set(merged)


def test_month_total_beyond_int_range_fails(spark):
    months = partials_df(spark, s.MONTH_TABLE, [(2015, "May", 2**31 - 1), (2015, "May", 1)])
    with pytest.raises(PySparkException):
        compact(months, "month").collect()


def test_rollup_reasons_sums_over_locations(spark):
    rows = [("1", "A", 10), ("2", "A", 10), ("1", "B", 10), ("1", "a", 10), ("1", "A ", 10)]
    got = as_set(rollup_reasons(partials_df(spark, s.LOCATION_REASON_TABLE, rows)))
    assert got == [("A", 20), ("A ", 10), ("B", 10), ("a", 10)]


def test_monthly_counts_follow_the_calendar_whatever_the_case(spark):
    spelled = [f(m) for m, f in zip(reversed(MONTHS), [str.upper, str.lower, str] * 4)]
    rows = [(y, m, 100 * y + n) for y in (2014, 2015) for n, m in enumerate([*spelled, "Sept"])]
    got = [tuple(r) for r in rep.monthly_counts(partials_df(spark, s.MONTH_TABLE, rows)).collect()]
    assert [m.capitalize() for _, m, _ in got] == MONTHS
    assert set(got) == {r for r in rows if r[0] == 2015 and r[1] != "Sept"}


@pytest.mark.parametrize("seed", range(3))
def test_peak_times_keep_every_tie_of_single_years(spark, seed):
    rnd = random.Random(seed)
    rows = [(y, h, m, rnd.randint(1, 4)) for y in (2013, 2014) for h in (0, 9, 23) for m in (0, 59)]
    most = max(r[3] for r in rows)
    got = [tuple(r) for r in rep.peak_times(partials_df(spark, s.TIME_TABLE, rows)).collect()]
    assert Counter(got) == Counter(r[1:] for r in rows if r[3] == most)
    assert rep.peak_times(partials_df(spark, s.TIME_TABLE, [])).collect() == []


def test_top_states_sum_years_and_break_ties_by_key(spark):
    rows = [(2014, "NY", 3), (2015, "NY", 3), (2015, "NJ", 5), (2015, "CT", 6), (2015, "AA", 1)]
    df = partials_df(spark, s.STATE_TABLE, rows)
    assert [tuple(r) for r in rep.top_states(df, 1).collect()] == [("CT", 6)]
    assert [tuple(r) for r in rep.top_states(df, 3).collect()] == [("CT", 6), ("NY", 6), ("NJ", 5)]
    assert len(rep.top_states(df, 10).collect()) == 4
    assert rep.top_states(partials_df(spark, s.STATE_TABLE, []), 5).collect() == []


def test_ranked_reports_order_the_whole_table(spark):
    rows = [("2", "B", 5), ("1", "Z", 5), ("1", "A", 9), ("10", "A", 1)]
    got = [tuple(r) for r in rep.ranked_location_reasons(
        partials_df(spark, s.LOCATION_REASON_TABLE, rows)).collect()]
    assert got == [("1", "A", 9), ("1", "Z", 5), ("2", "B", 5), ("10", "A", 1)]
