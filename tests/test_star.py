"""The star keeps its keys over several loads. All lines are made up for the tests."""

from __future__ import annotations

from ticketflow.operators.parse import parse_tickets
from ticketflow.plans.star import DIMENSIONS, dimension, facts, load_tickets, member_counts


def tickets(spark, *rows):
    """Tickets with a state, an issue date and a location."""
    lines = [",".join([str(i), "P", state or "", "", date, *[""] * 8, place, "x"]) for i, (state, date, place) in enumerate(rows)]
    return parse_tickets(spark.createDataFrame([(line,) for line in lines], "line string"))


def test_members_keep_their_keys_when_tickets_are_added(spark, scratch):
    load_tickets(tickets(spark, ("NY", "05/01/2015", "1"), ("NY", "n/a", "1"), ("NJ", "05/02/2015", "")), scratch, 1)
    before = {name: {tuple(r)[1:]: r.key for r in dimension(spark, scratch, name).collect()} for name in DIMENSIONS}
    assert set(before["date"]) == {(2015, 5), (None, None)} and set(before["location"]) == {("1",), ("",)}
    more = tickets(spark, ("NY", "06/01/2015", "01"), ("CT", "05/09/2015", "1"))
    for _ in range(2):  # the second run repeats the load
        load_tickets(more, scratch, 2)
    rows = facts(spark, scratch).collect()
    assert len(rows) == 5
    for name in DIMENSIONS:
        members = dimension(spark, scratch, name).collect()
        now = {tuple(r)[1:]: r.key for r in members}
        assert now.items() >= before[name].items()
        assert len(members) == len(now) == len({r.key for r in members})
        assert {r[f"{name}_key"] for r in rows} <= {r.key for r in members}
        assert sum(r.tickets for r in member_counts(spark, scratch).where(f"dimension = '{name}'").collect()) == 5
