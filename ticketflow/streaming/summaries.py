"""Streaming summaries: ticket messages to per-micro-batch partial tables.

One streaming query reads the message log once. Inside `foreachBatch` it checks
every payload against the ticket schema and, in a single aggregation over the
micro-batch, counts all requested summaries and sets the other messages aside.
Everything is stored under the micro-batch id with one write (see
`sources.tables`), so counts and quarantine are replayed together. The summaries are
stateless per batch (no watermark, no window, no cross-batch state), so late
tickets are never dropped: compaction later sums the partials.

Exactly once: `foreachBatch` may run a batch id again after a failure, and a
batch id rewrites only its own `batch_id=<n>` partitions, so a replay
replaces instead of adding. The query's checkpoint records which offsets
each batch id covers, so a restart resumes where the last committed batch
ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketflow.operators.messages import tagged_tickets
from ticketflow.operators.summaries import accounted_summaries, all_summaries
from ticketflow.session import path_exists
from ticketflow.sources.tables import append_summaries_batch, partials_path


def write_summary_batch(
    tickets: DataFrame, batch_id: int, base: str, names: list[str] | None = None
) -> None:
    """Append one micro-batch's summary rows to the partial tables under `base`.

    All requested summaries are counted in one aggregation and stored with
    one write, so the micro-batch's tickets are read once.
    """
    append_summaries_batch(all_summaries(tickets, names), base, batch_id)


def write_message_batch(
    messages: DataFrame,
    batch_id: int,
    base: str,
    names: list[str] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append one micro-batch of messages: its summaries, and what became of every message.

    `transform` may rewrite the tickets; it must keep the number of rows and the
    columns it does not know.
    """
    tagged = tagged_tickets(messages)
    if transform is not None:
        tagged = transform(tagged)
    append_summaries_batch(accounted_summaries(tagged, names), base, batch_id)


def start_ticket_summary_stream(
    spark: SparkSession,
    tickets: DataFrame,
    base: str,
    *,
    names: list[str] | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming summaries over a stream of tickets (the ticket schema).

    `names` selects summaries (all eight by default). `trigger` is passed to
    `DataStreamWriter.trigger`, e.g. `{"processingTime": "10 seconds"}` or
    `{"availableNow": True}` to drain what is there and stop.

    The checkpoint defaults to `<base>/_checkpoints/summaries`, beside the
    tables it guards: a new checkpoint restarts batch ids at 0 and would
    overwrite older partials, so starting without one over existing partial
    tables is refused.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_summary_batch(batch, batch_id, base, names)

    checkpoint = checkpoint or f"{base}/_checkpoints/summaries"
    return start_batches(spark, tickets, write_batch, partials_path(base), checkpoint, trigger, query_name)


def start_batches(
    spark: SparkSession,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    tables: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that stores every micro-batch under its id in `tables`, which `checkpoint` guards."""
    if not path_exists(spark, checkpoint) and path_exists(spark, tables):
        raise RuntimeError(
            f"tables exist at {tables} but checkpoint {checkpoint} does not; "
            "batch ids would restart and overwrite them"
        )

    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_summary_stream(
    spark: SparkSession,
    messages: DataFrame,
    base: str,
    *,
    names: list[str] | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the streaming summaries over a message stream.

    `messages` is a streaming DataFrame of broker records (see
    `read_message_stream`). Each valid one counts as the ticket it decodes to,
    repeats included; the others are set aside (`sources.tables.read_quarantine`).
    `transform` may rewrite the tickets before counting, as in
    `write_message_batch`; the other arguments are those of
    `start_ticket_summary_stream`.
    """
    # The stream carries raw messages. Each batch is planned on its own, so it
    # parses and decodes only the members that its summaries need.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_message_batch(batch, batch_id, base, names, transform)

    checkpoint = checkpoint or f"{base}/_checkpoints/summaries"
    return start_batches(spark, messages, write_batch, partials_path(base), checkpoint, trigger, query_name)


def drain(query: StreamingQuery) -> None:
    """Wait until a started query has processed everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
