"""Streaming summaries: micro-batches, restarts, replays and equality with batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.operators.messages import admitted_tickets
from ticketflow.operators.summaries import all_summaries, compact_all
from ticketflow.sources.messages import read_message_stream
from ticketflow.sources.tables import read_summaries_partials
from ticketflow.streaming import drain, start_summary_stream, write_summary_batch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def messages(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "ticket_messages.parquet"))


def write_log(messages, folder, partitions, mode="append"):
    """Store messages of some broker partitions as files of a message folder."""
    part = messages.where(F.col("partition").isin(*partitions))
    part.repartition(len(partitions), "partition").write.mode(mode).parquet(folder)


def run(spark, log, base, **kw):
    stream = read_message_stream(spark, path=log, max_files_per_trigger=1)
    drain(start_summary_stream(spark, stream, base, trigger={"availableNow": True}, **kw))


def test_stream_equals_batch_over_several_micro_batches(spark, messages, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    write_log(messages, log, [0, 1, 2, 3, 4, 5])
    run(spark, log, base)
    partials = read_summaries_partials(spark, base)
    assert partials.select("batch_id").distinct().count() > 1
    assert rows(compact_all(partials)) == rows(all_summaries(admitted_tickets(messages)))


def test_restart_resumes_without_loss_or_double_counting(spark, messages, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    write_log(messages, log, [0, 1, 2])
    run(spark, log, base)
    first = read_summaries_partials(spark, base).select("batch_id").distinct().count()
    write_log(messages, log, [3, 4, 5])
    run(spark, log, base)
    partials = read_summaries_partials(spark, base)
    assert partials.select("batch_id").distinct().count() > first
    assert rows(compact_all(partials)) == rows(all_summaries(admitted_tickets(messages)))
    # A third start with nothing new adds nothing.
    run(spark, log, base)
    assert rows(compact_all(read_summaries_partials(spark, base))) == rows(
        all_summaries(admitted_tickets(messages))
    )


def test_replayed_batch_replaces_its_rows(spark, messages, scratch):
    base = f"{scratch}/base"
    tickets = admitted_tickets(messages)
    first = tickets.where(F.col("registrationState") == "NY")
    rest = tickets.where(~(F.col("registrationState") == "NY") | F.col("registrationState").isNull())
    write_summary_batch(first, 0, base)
    write_summary_batch(rest, 1, base)
    write_summary_batch(rest, 1, base)
    assert rows(compact_all(read_summaries_partials(spark, base))) == rows(all_summaries(tickets))


def test_start_without_checkpoint_over_existing_partials_is_refused(spark, messages, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    write_log(messages, log, [0])
    run(spark, log, base)
    with pytest.raises(RuntimeError):
        run(spark, log, base, checkpoint=f"{scratch}/another-checkpoint")


def test_single_summary_stream(spark, messages, scratch):
    log, base = f"{scratch}/log", f"{scratch}/base"
    write_log(messages, log, [0, 1])
    run(spark, log, base, names=["month"])
    partials = read_summaries_partials(spark, base)
    assert {r.summary for r in partials.select("summary").distinct().collect()} == {"month"}
    some = messages.where(F.col("partition").isin(0, 1))
    assert rows(compact_all(partials)) == rows(all_summaries(admitted_tickets(some), ["month"]))


def test_a_very_late_ticket_still_counts(spark, messages, scratch):
    # A ticket from 1990 arriving after the others, made up for the test.
    log, base = f"{scratch}/log", f"{scratch}/base"
    write_log(messages, log, [0])
    run(spark, log, base)

    def count_1990():
        totals = compact_all(read_summaries_partials(spark, base))
        got = totals.where("summary = 'state' AND year = 1990 AND state = 'NY'").collect()
        return sum(r["count"] for r in got)

    before = count_1990()
    late = (
        '{"summonsNumber": "9", "plateID": "OLD1", "registrationState": "NY", "vehicle": {}, '
        '"addressData": {}, "violationData": {}, "issueData": {}, "hoursInEffect": {}, '
        '"violationDate": {"year": 1990, "month": 1}}'
    )
    spark.createDataFrame(
        [(b"OLD1", late.encode(), "parking-tickets", 9, 0)],
        "key binary, value binary, topic string, partition int, offset long",
    ).write.mode("append").parquet(log)
    run(spark, log, base)
    assert count_1990() == before + 1


def test_export_folder_stream_equals_batch(spark, data_dir, scratch):
    import os

    from ticketflow.operators.parse import parse_tickets
    from ticketflow.sources.lines import export_lines, read_export_files, read_export_stream
    from ticketflow.streaming import start_ticket_summary_stream

    # Export files written from the test table's lines, one per source file,
    # landing in two waves.
    lines = export_lines(spark.read.parquet(str(data_dir / "sf0.001" / "ticket_lines.parquet")))
    landing, base = f"{scratch}/landing", f"{scratch}/base"
    os.makedirs(landing)
    sources = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = len(sources) // 2 or 1
    for wave in (sources[:half], sources[half:]):
        for source in wave:
            body = [
                r.line
                for r in lines.where(F.col("source_file") == source).orderBy("line_no").collect()
            ]
            with open(f"{landing}/export_{sources.index(source)}.csv", "w", encoding="utf-8") as fh:
                fh.write("Summons Number,Plate ID\n" + "\n".join(body) + "\n")
        stream = parse_tickets(read_export_stream(spark, landing, max_files=1))
        drain(start_ticket_summary_stream(spark, stream, base, trigger={"availableNow": True}))

    batch = all_summaries(parse_tickets(read_export_files(spark, landing)))
    assert rows(compact_all(read_summaries_partials(spark, base))) == rows(batch)


def test_message_batches_run_as_generated_code(spark, data_dir, scratch):
    """Without the fallback, a plan whose code does not compile fails."""
    messages = read_message_stream(spark, path=str(data_dir / "sf0.001" / "ticket_messages.parquet"))
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        drain(start_summary_stream(spark, messages, scratch, trigger={"availableNow": True}))
        admitted_tickets(spark.read.parquet(str(data_dir / "sf0.001" / "ticket_messages.parquet"))).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
