"""Steps over one lasting base folder, merging of old batches, and rejected lines of files.

All tickets and lines are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from ticketflow.__main__ import main
from ticketflow.operators.summaries import compact_all
from ticketflow.plans.consolidate import consolidate_partials
from ticketflow.plans.operation import refresh, report, stream_new
from ticketflow.schemas import MESSAGE, SUMMARIES
from ticketflow.sources.messages import publish_messages
from ticketflow.sources.tables import append_summaries_batch, new_merge_path, read_summaries_partials


def deliver(spark, path, makes):
    ticket = (
        '{{"summonsNumber":"1","plateID":"P","vehicle":{{"make":"{}"}},"addressData":{{}},'
        '"violationData":{{}},"issueData":{{}},"hoursInEffect":{{}}}}'
    )
    rows = [("P", ticket.format(make)) for make in makes]
    publish_messages(spark.createDataFrame(rows, "key string, value string"), path=path)


def makes_of(rows):
    return [(r.car_make, r["count"]) for r in rows.collect() if r.car_make]


def test_runs_continue_over_one_base_folder(spark, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    deliver(spark, log, ["FORD", "FORD", "KIA"])
    stream_new(spark, base, path=log)
    refresh(spark, base)
    assert makes_of(report(spark, base)) == [("FORD", 2), ("KIA", 1)]
    deliver(spark, log, ["KIA", "KIA"])
    for command in (["stream", base, "--messages", log], ["refresh", base], ["report", base, "--k", "1", "--output", f"{scratch}/top"]):
        main(command)
    assert makes_of(spark.read.parquet(f"{scratch}/top")) == [("KIA", 3)]
    stream_new(spark, base, path=log)  # nothing new
    refresh(spark, base)
    assert makes_of(report(spark, base)) == [("KIA", 3), ("FORD", 2)]


def store(spark, base, batch_id, **makes):
    empty = {f.name: None for f in SUMMARIES.fields}
    rows = [tuple((empty | {"summary": "make", "car_make": m, "count": n}).values()) for m, n in makes.items()]
    append_summaries_batch(spark.createDataFrame(rows, SUMMARIES), base, batch_id)


def stored(spark, base):
    return sorted((r.batch_id, r.car_make, r["count"]) for r in read_summaries_partials(spark, base).collect())


def test_old_batches_are_merged_once(spark, scratch):
    for batch_id in range(5):
        store(spark, scratch, batch_id, FORD=1, KIA=batch_id + 1)
    store(spark, scratch, -1, FORD=10)  # a backfill
    before = sorted(map(str, compact_all(read_summaries_partials(spark, scratch)).collect()))
    assert consolidate_partials(spark, scratch, keep=3)
    merged = [(-1, "FORD", 10), (1, "FORD", 2), (1, "KIA", 3), *[(b, m, n) for b in (2, 3, 4) for m, n in (("FORD", 1), ("KIA", b + 1))]]
    assert stored(spark, scratch) == merged
    assert sorted(map(str, compact_all(read_summaries_partials(spark, scratch)).collect())) == before
    assert not consolidate_partials(spark, scratch, keep=3)
    store(spark, scratch, 0, FORD=1, KIA=1)  # a merged batch delivered again
    Path(new_merge_path(spark, scratch)).mkdir()  # a merge that was interrupted
    assert stored(spark, scratch) == merged
    store(spark, scratch, 5, KIA=7)
    assert consolidate_partials(spark, scratch, keep=3)
    assert stored(spark, scratch)[:3] == [(-1, "FORD", 10), (2, "FORD", 3), (2, "KIA", 6)]


def test_few_batches_stay(spark, scratch):
    assert not consolidate_partials(spark, scratch)
    store(spark, scratch, 0, FORD=1)
    assert not consolidate_partials(spark, scratch)
