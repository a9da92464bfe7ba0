"""Output tables kept current batch by batch, and the stream that runs until it is told to stop.

All counts and messages are made up for the tests.
"""

from __future__ import annotations

import random
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticketflow.__main__ import main
from ticketflow.operators.summaries import SUMMARIES as SPECS
from ticketflow.operators.summaries import compact_all, output_rows
from ticketflow.plans.consolidate import consolidate_partials
from ticketflow.plans.operation import stream_new
from ticketflow.plans.versions import current_tables, refresh_new_batches
from ticketflow.schemas import SUMMARIES
from ticketflow.sources.messages import publish_messages
from ticketflow.sources.tables import append_summaries_batch, message_accounts, partials_path, read_quarantine, read_summaries_partials
from ticketflow.streaming.summaries import write_message_batch

KEYS = [f.name for f in SUMMARIES.fields]
TICKET = (
    '{{"summonsNumber":"1","plateID":"P","vehicle":{{"make":"{}"}},"addressData":{{}},'
    '"violationData":{{}},"issueData":{{}},"hoursInEffect":{{}}}}'
)


def store(spark, base, batch_id, rows):
    filled = [tuple(({k: None for k in KEYS} | r).values()) for r in rows]
    append_summaries_batch(spark.createDataFrame(filled, SUMMARIES), base, batch_id)


def some_rows(rnd):
    rows = [{"summary": "make", "car_make": rnd.choice("abc"), "count": rnd.randint(1, 5)} for _ in range(3)]
    return rows + [{"summary": "location_reason", "location": rnd.choice("12"), "reason": rnd.choice("xy"), "count": 1}]


def tables(spark, base):
    rows = spark.read.parquet(current_tables(spark, base)).drop("previous_count")
    return {tuple(r[k] for k in sorted(rows.columns) if k != "count"): r["count"] for r in rows.collect()}


def rebuilt(spark, base):
    rows = output_rows(read_summaries_partials(spark, base))
    return {tuple(r[k] for k in sorted(rows.columns) if k != "count"): r["count"] for r in rows.collect()}


def test_each_refresh_adds_only_what_is_new(spark, scratch):
    rnd = random.Random(6)
    assert refresh_new_batches(spark, scratch).count() == 0 and current_tables(spark, scratch) is None
    for batch_id in (0, 1, 2, -1):
        store(spark, scratch, batch_id, some_rows(rnd))
    assert refresh_new_batches(spark, scratch).where("previous_count IS NOT NULL").count() == 0
    before, folder = tables(spark, scratch), current_tables(spark, scratch)
    assert before == rebuilt(spark, scratch)
    assert refresh_new_batches(spark, scratch).count() == 0 and current_tables(spark, scratch) == folder

    store(spark, scratch, 3, some_rows(rnd))
    changed = refresh_new_batches(spark, scratch).collect()
    after = tables(spark, scratch)
    assert after == rebuilt(spark, scratch)
    columns = sorted(c for c in changed[0].asDict() if c not in ("count", "previous_count"))
    got = {tuple(r[c] for c in columns): (r.previous_count, r["count"]) for r in changed}
    assert got == {k: (before.get(k), n) for k, n in after.items() if before.get(k) != n}


def test_merged_replaced_unfinished_and_archived_batches(spark, scratch):
    rnd = random.Random(7)
    for batch_id in range(6):
        store(spark, scratch, batch_id, some_rows(rnd))
    store(spark, scratch, -1, some_rows(rnd))
    refresh_new_batches(spark, scratch)
    for batch_id in (6, 7):
        store(spark, scratch, batch_id, some_rows(rnd))
    consolidate_partials(spark, scratch, keep=1)  # merges batch 6, which no refresh has counted
    refresh_new_batches(spark, scratch)
    assert tables(spark, scratch) == rebuilt(spark, scratch)

    store(spark, scratch, 8, some_rows(rnd))
    marker = Path(partials_path(scratch), "batch_id=8", "_SUCCESS")
    marker.rename(marker.with_name("_writing"))  # as if the batch were still being written
    assert refresh_new_batches(spark, scratch).count() == 0
    marker.with_name("_writing").rename(marker)
    assert refresh_new_batches(spark, scratch).count() > 0
    time.sleep(0.01)
    store(spark, scratch, -1, [{"summary": "make", "car_make": "new", "count": 9}])  # the backfill is made anew
    Path(scratch, "versions", "version=99").mkdir()  # an interrupted refresh
    refresh_new_batches(spark, scratch)
    assert tables(spark, scratch) == rebuilt(spark, scratch)

    for batch_id in (9, 10):
        store(spark, scratch, batch_id, some_rows(rnd))
    consolidate_partials(spark, scratch, keep=1)
    archive = Path(scratch, "archive")
    archive.mkdir()
    for batch_id in range(10):
        Path(partials_path(scratch), f"batch_id={batch_id}").rename(archive / str(batch_id))
    refresh_new_batches(spark, scratch)
    assert tables(spark, scratch) == rebuilt(spark, scratch)


def test_keeping_more_batches_than_before_changes_nothing(spark, scratch):
    rnd = random.Random(8)
    for batch_id in range(8):
        store(spark, scratch, batch_id, some_rows(rnd))
    assert consolidate_partials(spark, scratch, keep=3)
    merged = sorted(map(str, read_summaries_partials(spark, scratch).collect()))
    assert not consolidate_partials(spark, scratch, keep=6)
    assert sorted(map(str, read_summaries_partials(spark, scratch).collect())) == merged


def store_whole_batches(spark, base, batches):
    """Store batches with `summary` as a column, one file for a whole batch."""
    rows = [tuple(({k: None for k in KEYS} | {"summary": name, "count": b + 1}).values()) + (b,) for b in batches for name in SPECS]
    stored = spark.createDataFrame(rows, StructType([*SUMMARIES.fields, StructField("batch_id", LongType())]))
    stored.repartition(2, "batch_id").write.mode("append").partitionBy("batch_id").parquet(partials_path(base))


def spoil(base, batch_id):
    """Replace the files of a batch by text, so that opening them fails."""
    for file in Path(partials_path(base), f"batch_id={batch_id}").glob("*.parquet"):
        file.write_text("made up for the test")


def test_merged_batches_are_not_opened_where_summaries_have_no_folders(spark, scratch):
    store_whole_batches(spark, scratch, range(5))
    assert consolidate_partials(spark, scratch, keep=2)
    spoil(scratch, 1)
    rows = read_summaries_partials(spark, scratch).groupBy("batch_id").agg(F.sum("count")).collect()
    assert sorted(map(tuple, rows)) == [(2, 6 * len(SPECS)), (3, 4 * len(SPECS)), (4, 5 * len(SPECS))]


def test_counted_batches_are_not_opened_where_summaries_have_no_folders(spark, scratch):
    store_whole_batches(spark, scratch, range(3))
    refresh_new_batches(spark, scratch)
    spoil(scratch, 1)
    store_whole_batches(spark, scratch, [3])
    changed = refresh_new_batches(spark, scratch).collect()
    assert {(r.previous_count, r["count"]) for r in changed} == {(6, 10)} and len(changed) == len(SPECS) + 1


def deliver(spark, log, makes, partition):
    rows = [("P", TICKET.format(m) if m else "{broken", "t", partition, i) for i, m in enumerate(makes)]
    publish_messages(spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long"), path=log)


def test_a_running_stream_takes_what_arrives_until_it_is_stopped(spark, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    deliver(spark, log, ["FORD", None, "KIA"], 0)
    running = threading.Thread(target=main, args=(["stream", base, "--messages", log, "--every", "10 milliseconds"],))
    running.start()

    def read(messages):
        for _ in range(600):
            if sum(r.messages for r in message_accounts(spark, base).collect()) == messages:
                return True
            time.sleep(0.1)

    try:
        assert read(3)
        deliver(spark, log, ["KIA", None], 1)
        assert read(5) and running.is_alive()
    finally:
        main(["stop", base])
        running.join(60)
    assert not running.is_alive()
    deliver(spark, log, ["KIA"], 2)
    stream_new(spark, base, path=log)  # goes on where the other stopped
    makes = compact_all(read_summaries_partials(spark, base)).where("summary = 'make'").collect()
    assert {r.car_make: r["count"] for r in makes} == {"FORD": 1, "KIA": 3}
    account = message_accounts(spark, base).collect()
    assert (sum(r.counted for r in account), sum(r.quarantined for r in account)) == (4, 2)
    assert {bytes(r.value) for r in read_quarantine(spark, base).collect()} == {b"{broken"}


@pytest.mark.parametrize("replays", [1, 2])
def test_counts_and_quarantine_are_replayed_together(spark, scratch, replays):
    rows = [("t", 0, 5, TICKET.format("FORD")), ("t", 0, 6, "{broken"), ("t", 0, 7, None), ("t", 1, 3, TICKET.format("KIA"))]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value string").withColumn("value", F.col("value").cast("binary"))
    for _ in range(replays):
        write_message_batch(messages, 0, scratch)
    assert sorted(map(tuple, message_accounts(spark, scratch).collect())) == [("t", 0, 3, 1, 2, 7), ("t", 1, 1, 1, 0, 3)]
    aside = [(r.offset, r.value and bytes(r.value)) for r in read_quarantine(spark, scratch).collect()]
    assert sorted(aside) == [(6, b"{broken"), (7, None)]

