"""Compaction laws on generated tickets and batch splits.

Compacting a compacted table changes nothing, and for any split of the
tickets into micro-batches, compacting the union of per-batch summaries
equals the summary of all tickets. The tickets are made up for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ticketflow import schemas as s
from ticketflow.operators.summaries import SUMMARIES, all_summaries, compact, compact_all, split_summary
from tests.test_summaries import ticket

TICKET = st.builds(
    ticket,
    date=st.sampled_from([None, (2014, 3), (2015, 7), (1990, 12), (2015, 13)]),
    time=st.sampled_from([None, (10, 5), (12, 99), (-1, 30)]),
    state=st.sampled_from([None, "", "NY", "ny", " "]),
    location=st.sampled_from([None, "", "0014", "14"]),
    description=st.sampled_from([None, "", "Hydrant", "Hydrant "]),
    precinct=st.sampled_from([None, 0, 102]),
    squad=st.sampled_from([None, "", "0", "0000"]),
    make=st.sampled_from([None, "", "FORD", "ford"]),
    color=st.sampled_from([None, "", "WH", "wht", "GREY"]),
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TICKET, min_size=1, max_size=120), st.lists(st.integers(0, 4), min_size=120, max_size=120))
def test_compaction_laws(spark, tickets, batch_of):
    schema = StructType([*s.TICKET.fields, StructField("batch", IntegerType())])
    df = spark.createDataFrame([{**t, "batch": batch_of[i]} for i, t in enumerate(tickets)], schema)
    partials = None
    for b in sorted(set(batch_of[: len(tickets)])):
        part = all_summaries(df.where(F.col("batch") == b)).withColumn("batch_id", F.lit(b))
        partials = part if partials is None else partials.unionByName(part)
    everything = all_summaries(df)
    merged = compact_all(partials)
    assert rows(merged) == rows(everything)
    assert rows(compact_all(merged)) == rows(merged)
    for name in SUMMARIES:
        once = compact(split_summary(partials, name), name)
        assert rows(compact(once, name)) == rows(once)
