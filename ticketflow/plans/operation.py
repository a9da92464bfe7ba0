"""Running the streaming flow over one lasting base folder, again and again or without end.

The base folder holds the partial tables, the stream's checkpoint and the
output tables. Each step continues where its last run stopped, so the steps can
be scheduled apart: stream often or all the time, refresh and report when reports
are wanted, consolidate now and then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators.reports import DEFAULT_K, DEFAULT_YEAR
from ticketflow.operators.summaries import output_rows
from ticketflow.plans.report_set import report_set
from ticketflow.plans.versions import current_tables, refresh_new_batches
from ticketflow.session import create_file, keep_last_members, matching_paths
from ticketflow.sources.messages import read_message_stream
from ticketflow.streaming.summaries import drain, start_summary_stream
from ticketflow.streaming.totals import read_totals, start_totals_stream

#: How often a running stream looks for new messages.
EVERY = "10 milliseconds"


def stream_new(spark: SparkSession, base: str, totals: bool = False, **source) -> None:
    """Count the messages that came since the last run; `source` says where they are, as in `read_message_stream`.

    With `totals` they are added to the running totals instead of the partial tables.
    """
    keep_last_members(spark)
    start = start_totals_stream if totals else start_summary_stream
    drain(start(spark, read_message_stream(spark, **source), base, trigger={"availableNow": True}))


def stream_until_stopped(spark: SparkSession, base: str, every: str = EVERY, totals: bool = False, **source) -> None:
    """Keep counting messages as they arrive, looking for new ones at the interval `every`.

    Returns once `stop_stream` is called for the base folder, from any machine; a
    stop that was asked for before does not count. A batch that is cut short is
    counted again by the next run, as a whole. `totals` as in `stream_new`.
    """
    keep_last_members(spark)
    before = matching_paths(spark, f"{base}/_stops/*")
    start = start_totals_stream if totals else start_summary_stream
    query = start(spark, read_message_stream(spark, **source), base, trigger={"processingTime": every})
    try:
        while not query.awaitTermination(1) and matching_paths(spark, f"{base}/_stops/*") == before:
            pass
    finally:
        query.stop()


def stop_stream(spark: SparkSession, base: str) -> None:
    """Tell the stream that runs over `base` to stop."""
    create_file(spark, f"{base}/_stops/{uuid.uuid4().hex}")


def live_tables(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the nine output tables as the running totals have them now."""
    return output_rows(read_totals(spark, base))


def refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the nine output tables up to date with the batches that are new; returns the changed rows."""
    return refresh_new_batches(spark, base)


def report(spark: SparkSession, base: str, k: int = DEFAULT_K, year: int = DEFAULT_YEAR) -> DataFrame:
    """The nine reports from the last refresh, with k rows in the top lists and the months of `year`."""
    return report_set(spark, current_tables(spark, base) or f"{base}/versions", k=k, year=year)
