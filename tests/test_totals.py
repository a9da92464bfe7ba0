"""Running totals: equal to one batch over all messages so far, after every micro-batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import diff, duck, rows_of, same_rows
from ticketflow.__main__ import main
from ticketflow.operators.messages import admitted_tickets
from ticketflow.operators.summaries import all_summaries, output_rows
from ticketflow.plans import expected_sql as sql
from ticketflow.plans import jobs
from ticketflow.sources.messages import read_message_stream
from ticketflow.streaming import drain, read_totals, start_totals_stream


def rows(df):
    return sorted(map(str, df.collect()))


def test_totals_are_current_after_every_micro_batch(spark, data_dir, scratch):
    messages = spark.read.parquet(str(data_dir / "sf0.001" / "ticket_messages.parquet"))
    log, base = f"{scratch}/log", f"{scratch}/base"
    for n in range(5):  # the last delivery repeats the first
        messages.where(F.col("offset") % 4 == n % 4).coalesce(1).write.mode("append").parquet(log)
        stream = read_message_stream(spark, path=log)
        drain(start_totals_stream(spark, stream, base, trigger={"availableNow": True}, whole_every=2))
    for n in range(5):
        so_far = messages.where(F.col("offset") % 4 <= n)
        if n == 4:
            so_far = messages.unionByName(messages.where(F.col("offset") % 4 == 0))
        assert rows(read_totals(spark, base, upto=n)) == rows(all_summaries(admitted_tickets(so_far))), n
    assert rows(read_totals(spark, base)) == rows(read_totals(spark, base, upto=4))


def test_totals_from_the_command_line(spark, data_dir, scratch):
    log = str(data_dir / "sf0.001" / "ticket_messages.parquet")
    main(["totals", f"{scratch}/base", "--output", f"{scratch}/none"])
    assert spark.read.parquet(f"{scratch}/none").isEmpty()
    main(["stream", f"{scratch}/base", "--messages", log, "--totals"])
    main(["totals", f"{scratch}/base", "--output", f"{scratch}/totals"])
    want = output_rows(all_summaries(admitted_tickets(spark.read.parquet(log))))
    assert rows(spark.read.parquet(f"{scratch}/totals")) == rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_match_sql(spark, data_dir, scale):
    got = rows_of(jobs.live_totals(spark, str(data_dir / scale)))
    want = [tuple(r) for r in duck(data_dir / scale).execute(sql.LIVE_TOTALS_SQL).fetchall()]
    assert same_rows(got, want), diff(got, want)
