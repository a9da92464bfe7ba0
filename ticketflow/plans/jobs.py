"""Runnable jobs over a folder of ticket tables.

Each job takes a SparkSession and a folder holding the input tables as
`<folder>/<table>.parquet`:

* `ticket_lines` - raw CSV export lines (`source_file`, `line_no`, `line`);
* `ticket_messages` - the keyed JSON message log, broker-shaped;
* `relayed_messages` - another such log, with less regular JSON;
* `<summary>_partials` - per-micro-batch count tables written by the
  streaming summaries (`state_partials`, `month_partials`, ...).

Jobs that write (messages, partial tables, compacted outputs, quarantines,
checkpoints) do so in a fresh folder under the session's checkpoint folder
and return what they wrote, read back, as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow import schemas as s
from ticketflow.operators import messages as msg
from ticketflow.operators import parse
from ticketflow.operators import reports as rep
from ticketflow.operators.audit import audit_fields
from ticketflow.operators.profiles import location_profiles as profile_locations
from ticketflow.operators.summaries import SUMMARIES, all_summaries, compact, compact_all, summarize
from ticketflow.operators.summaries import rollup_reasons as rollup
from ticketflow.plans.operation import live_tables, stream_new
from ticketflow.plans.refresh import partial_paths, read_outputs
from ticketflow.plans.refresh import refresh_all as refresh_outputs
from ticketflow.plans.refresh import refresh_table as refresh_one
from ticketflow.plans.pipelines import admit_messages, backfill_lines, backfill_messages, ingest_lines
from ticketflow.plans.report_set import report_set as stored_report_set
from ticketflow.plans.star import load_tickets, member_counts
from ticketflow.session import keep_last_members, table, work_folder
from ticketflow.sources.lines import export_lines
from ticketflow.sources.messages import (
    message_text,
    publish_messages as publish,
    read_message_log,
    read_message_stream as message_stream,
)
from ticketflow.sources.tables import read_summaries_partials, read_summary_partials
from ticketflow.sources.tables import read_summary as read_stored_summary
from ticketflow.streaming.summaries import drain, start_summary_stream


# ---------------------------------------------------------------- inputs

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines(table(spark, folder, "ticket_lines"))


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_tickets(_lines(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    keep_last_members(spark)
    return table(spark, folder, "ticket_messages")


def _partials(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, SUMMARIES[name].partial_table)


def _messages_path(folder: str) -> str:
    return f"{folder}/ticket_messages.parquet"


# ---------------------------------------------------------------- lines

def read_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Body lines of every export file, text untouched, headers and empty lines dropped."""
    return _lines(spark, folder).select("line")


def parse_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The nested ticket table: one row per accepted export line, every leaf typed."""
    return _tickets(spark, folder)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Body lines that cannot become tickets, with their file and line number."""
    return parse.rejected_lines(_lines(spark, folder))


def derive_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Issue and expiry dates of every ticket, read with end-of-month clamping."""
    return parse.derive_dates(_tickets(spark, folder))


def derive_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Violation times of every ticket read as hour and minutes."""
    return parse.derive_clock_times(_tickets(spark, folder))


def normalize_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Color text of every ticket with its canonical color."""
    return parse.normalize_colors(_tickets(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket as a JSON message keyed by plate id."""
    return msg.encode_messages(_tickets(spark, folder))


def _summary_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return summarize(_tickets(spark, folder), name)

    job.__name__ = f"{name}_summary"
    job.__doc__ = f"The {name} summary over every ticket of the export lines."
    return job


state_summary = _summary_job("state")
month_summary = _summary_job("month")
time_summary = _summary_job("time")
location_reason_summary = _summary_job("location_reason")
location_summary = _summary_job("location")
precinct_squad_summary = _summary_job("precinct_squad")
make_summary = _summary_job("make")
color_summary = _summary_job("color")


def location_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, plates, main reason and busiest hour of every violation location."""
    return profile_locations(_tickets(spark, folder))


def audit_ticket_exports(spark: SparkSession, folder: str) -> DataFrame:
    """What each typed field of every export file loses because it cannot be read."""
    return audit_fields(_lines(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store all tickets as facts with six dimension tables, and count the facts of every member."""
    base = work_folder(spark, "star")
    load_tickets(_tickets(spark, folder), base, 1)
    return member_counts(spark, base)


def monthly_counts_from_files(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Tickets per month of one year straight from the export lines, in calendar order."""
    months = summarize(_tickets(spark, folder), "month")
    return rep.monthly_counts(months, year)


def _summaries_table(spark: SparkSession, base: str) -> DataFrame:
    """The partial tables under `base`, summed per summary and key, as one table."""
    partials = read_summaries_partials(spark, base)
    if partials is None:
        return spark.createDataFrame([], s.SUMMARIES)
    return compact_all(partials)


def backfill_summaries_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all export lines and write the eight summary tables, without a broker.

    Rejected lines go to a quarantine table beside the summaries. Returns the
    eight summaries as one table read back from what was written.
    """
    base = work_folder(spark, "backfill-files")
    backfill_lines(_lines(spark, folder), base, quarantine=f"{base}/rejected_lines")
    return _summaries_table(spark, base)


def backfill_summaries_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The eight summaries over every valid message of the log, as one batch."""
    base = work_folder(spark, "backfill-messages")
    backfill_messages(_messages(spark, folder), base)
    return _summaries_table(spark, base)


def ingest_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse export lines and publish each ticket as a JSON message keyed by plate.

    Rejected lines are quarantined with their file and line number. Returns
    the published messages read back as text.
    """
    base = work_folder(spark, "ingest")
    ingest_lines(
        _lines(spark, folder), quarantine=f"{base}/rejected_lines", path=f"{base}/messages"
    )
    return message_text(read_message_log(spark, f"{base}/messages")).select("key", "value")


# ---------------------------------------------------------------- messages

def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each message's payload fits the ticket schema."""
    return msg.validate_messages(_messages(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The nested ticket of every message whose payload fits the ticket schema."""
    return msg.admitted_tickets(_messages(spark, folder))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payloads fail validation, with partition, offset and raw value."""
    return msg.quarantined_messages(_messages(spark, folder))


def admit_ticket_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Republish valid payloads as clean tickets keyed by plate; quarantine the rest."""
    base = work_folder(spark, "admit")
    admit_messages(_messages(spark, folder), quarantine=f"{base}/rejected", path=f"{base}/messages")
    return message_text(read_message_log(spark, f"{base}/messages")).select("key", "value")


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every message's key and value to a folder and read them back as text."""
    base = work_folder(spark, "publish")
    publish(_messages(spark, folder).select("key", "value"), path=f"{base}/messages")
    return message_text(read_message_log(spark, f"{base}/messages")).select("key", "value")


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log from its earliest record into a checkpointed copy.

    The copy is a Parquet file sink, exactly once through its own commit log;
    the result reads it back once the stream is drained.
    """
    base = work_folder(spark, "message-stream")
    stream = message_text(message_stream(spark, path=_messages_path(folder)))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/messages")
        .option("checkpointLocation", f"{base}/_checkpoints/copy")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return spark.read.parquet(f"{base}/messages").select("key", "value", "partition", "offset")


def stream_summaries_into(spark: SparkSession, messages_path: str, base: str, names=None) -> None:
    """Drain the message log at `messages_path` into partial tables under `base`."""
    keep_last_members(spark)
    query = start_summary_stream(
        spark,
        message_stream(spark, path=messages_path),
        base,
        names=names,
        trigger={"availableNow": True},
    )
    drain(query)


def stream_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every valid message into the eight partial tables, then sum them per key."""
    base = work_folder(spark, "stream")
    stream_summaries_into(spark, _messages_path(folder), base)
    return _summaries_table(spark, base)


def _stream_partials_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        base = work_folder(spark, f"stream-{name}")
        stream_summaries_into(spark, _messages_path(folder), base, names=[name])
        spec = SUMMARIES[name]
        partials = read_summary_partials(spark, base, name, spec.schema)
        if partials is None:
            return spark.createDataFrame([], spec.schema)
        return compact(partials, name)

    job.__name__ = f"stream_{name}_partials"
    job.__doc__ = (
        f"Stream valid messages into the {name} partial table alone, with its own "
        "checkpoint, and sum the partials per key."
    )
    return job


stream_state_partials = _stream_partials_job("state")
stream_month_partials = _stream_partials_job("month")
stream_time_partials = _stream_partials_job("time")
stream_location_reason_partials = _stream_partials_job("location_reason")
stream_location_partials = _stream_partials_job("location")
stream_precinct_squad_partials = _stream_partials_job("precinct_squad")
stream_make_partials = _stream_partials_job("make")
stream_color_partials = _stream_partials_job("color")


def stream_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the message log into partial tables, then compact them into the nine outputs."""
    base = work_folder(spark, "stream-refresh")
    stream_summaries_into(spark, _messages_path(folder), base)
    refresh_outputs(spark, base, f"{base}/output")
    return read_outputs(spark, f"{base}/output")


def live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into running totals, and return them as the nine output tables."""
    base = work_folder(spark, "live-totals")
    stream_new(spark, base, totals=True, path=_messages_path(folder))
    return live_tables(spark, base)


def relayed_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The eight summaries of the messages that other makers' devices relayed, in one pass over their log."""
    keep_last_members(spark)
    return all_summaries(msg.admitted_tickets(table(spark, folder, "relayed_messages")))


# ---------------------------------------------------------------- partials

def _compact_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return compact(_partials(spark, folder, name), name)

    job.__name__ = f"compact_{name}"
    job.__doc__ = f"The {name} partial table merged to one row per key."
    return job


compact_states = _compact_job("state")
compact_months = _compact_job("month")
compact_times = _compact_job("time")
compact_location_reasons = _compact_job("location_reason")
compact_locations = _compact_job("location")
compact_precinct_squads = _compact_job("precinct_squad")
compact_makes = _compact_job("make")
compact_colors = _compact_job("color")


def rollup_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Location and reason partial counts totalled per reason."""
    return rollup(_partials(spark, folder, "location_reason"))


def monthly_counts(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Tickets per month of one year from the month partials, in calendar order."""
    return rep.monthly_counts(compact(_partials(spark, folder, "month"), "month"), year)


def peak_times(spark: SparkSession, folder: str) -> DataFrame:
    """Times of day with the most tickets, ties kept, from the time partials."""
    return rep.peak_times(compact(_partials(spark, folder, "time"), "time"))


def ranked_location_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """All location and reason pairs ranked by count."""
    return rep.ranked_location_reasons(
        compact(_partials(spark, folder, "location_reason"), "location_reason")
    )


def ranked_precinct_squads(spark: SparkSession, folder: str) -> DataFrame:
    """All precinct and squad pairs ranked by count."""
    return rep.ranked_precinct_squads(
        compact(_partials(spark, folder, "precinct_squad"), "precinct_squad")
    )


def top_reasons(spark: SparkSession, folder: str, k: int = rep.DEFAULT_K) -> DataFrame:
    """The k most common violation descriptions."""
    return rep.top_reasons(rollup(_partials(spark, folder, "location_reason")), k)


def top_colors(spark: SparkSession, folder: str, k: int = rep.DEFAULT_K) -> DataFrame:
    """The k most common canonical colors."""
    return rep.top_colors(compact(_partials(spark, folder, "color"), "color"), k)


def top_makes(spark: SparkSession, folder: str, k: int = rep.DEFAULT_K) -> DataFrame:
    """The k most common makes."""
    return rep.top_makes(compact(_partials(spark, folder, "make"), "make"), k)


def top_states(spark: SparkSession, folder: str, k: int = rep.DEFAULT_K) -> DataFrame:
    """The k registration states with the most tickets over all years."""
    return rep.top_states(_partials(spark, folder, "state"), k)


def top_locations(spark: SparkSession, folder: str, k: int = rep.DEFAULT_K) -> DataFrame:
    """The k violation locations with the most tickets over all years."""
    return rep.top_locations(_partials(spark, folder, "location"), k)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored state partials read with the state table's fixed schema."""
    df = read_stored_summary(spark, f"{folder}/state_partials.parquet", s.STATE_TABLE)
    if df is None:
        raise FileNotFoundError(f"no state partials under {folder}")
    return df


def refresh_table(spark: SparkSession, folder: str, output: str = "state-table") -> DataFrame:
    """Rebuild the state table from the state partials and read it back."""
    base = work_folder(spark, "refresh-table")
    path = f"{base}/output/{output}"
    refresh_one(spark, f"{folder}/state_partials.parquet", path, output)
    return read_stored_summary(spark, path, s.STATE_TABLE)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the eight partial tables into the nine outputs and read them back."""
    base = work_folder(spark, "refresh")
    refresh_outputs(spark, partial_paths(folder, ".parquet"), f"{base}/output")
    return read_outputs(spark, f"{base}/output")


def report_set(spark: SparkSession, folder: str) -> DataFrame:
    """The nine reports from the outputs that `refresh_all` builds from the partials."""
    base = work_folder(spark, "reports")
    refresh_outputs(spark, partial_paths(folder, ".parquet"), f"{base}/output")
    return stored_report_set(spark, f"{base}/output")


def reports_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The nine reports straight from the export lines, in one batch job.

    Parses the lines, writes the eight summaries as partial tables, compacts
    them into the nine outputs and reports on those.
    """
    base = work_folder(spark, "reports-files")
    backfill_lines(_lines(spark, folder), base, quarantine=f"{base}/rejected_lines")
    refresh_outputs(spark, base, f"{base}/output")
    return stored_report_set(spark, f"{base}/output")


def reports_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The nine reports straight from the message log, in one batch job.

    Counts every valid message as the streaming job does, writes the eight
    summaries as one batch of partials, compacts them and reports on the
    outputs: the batch counterpart of streaming, compaction and reports.
    """
    base = work_folder(spark, "reports-messages")
    backfill_messages(_messages(spark, folder), base)
    refresh_outputs(spark, base, f"{base}/output")
    return stored_report_set(spark, f"{base}/output")


def end_to_end_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed flow: files to messages, stream to partials, compaction, reports."""
    base = work_folder(spark, "end-to-end")
    ingest_lines(
        _lines(spark, folder), quarantine=f"{base}/rejected_lines", path=f"{base}/messages"
    )
    stream_summaries_into(spark, f"{base}/messages", base)
    refresh_outputs(spark, base, f"{base}/output")
    return stored_report_set(spark, f"{base}/output")

