"""Summaries of irregular JSON messages, compared with tickets that Python's own JSON parser reads."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType, StructType

from ticketflow.operators.summaries import all_summaries
from ticketflow.plans import jobs
from ticketflow.schemas import OPTIONAL_RECORDS, REQUIRED_RECORDS, TICKET


def whole(number, bits):
    """Cut the fraction and keep the lowest bits, as a signed integer."""
    half = 2 ** (bits - 1)
    return (int(number) + half) % (2 * half) - half


def member(value, dtype, optional):
    """A member as the ticket has it; ValueError when its JSON type is wrong."""
    if value is None and optional:
        return None
    if isinstance(dtype, StringType) and isinstance(value, str):
        return value
    if not isinstance(dtype, StringType) and isinstance(value, int | Decimal) and not isinstance(value, bool):
        return whole(value, 32 if dtype.simpleString() == "int" else 64)
    raise ValueError(value)


def ticket(payload):
    """The ticket in a payload, or None when the payload does not fit."""
    try:
        found = json.loads((payload or b"").decode("utf-8"), parse_float=Decimal)
        if not isinstance(found, dict):
            return None
        row = []
        for f in TICKET.fields:
            value = found.get(f.name)
            if not isinstance(f.dataType, StructType):
                row.append(member(value, f.dataType, f.name not in ("summonsNumber", "plateID")))
            elif value is None and f.name not in REQUIRED_RECORDS:
                row.append(None)
            elif isinstance(value, dict):
                row.append(tuple(member(value.get(x.name), x.dataType, f.name not in OPTIONAL_RECORDS) for x in f.dataType.fields))
            else:
                return None
        return tuple(row)
    except ValueError:  # no UTF-8, no JSON, or a wrong type
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relayed_summaries_count_what_a_json_parser_reads(spark, data_dir, scale):
    folder = data_dir / scale
    payloads = [r.value for r in spark.read.parquet(f"{folder}/relayed_messages.parquet").select("value").collect()]
    tickets = [t for t in map(ticket, payloads) if t]
    assert 0 < len(tickets) < len(payloads)
    got = Counter(map(tuple, jobs.relayed_summaries(spark, str(folder)).collect()))
    want = Counter(map(tuple, all_summaries(spark.createDataFrame(tickets, TICKET)).collect()))
    assert got == want, (list((got - want))[:5], list((want - got))[:5])
