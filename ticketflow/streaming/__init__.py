"""Structured Streaming jobs over the ticket message log."""

from ticketflow.streaming.summaries import (
    drain,
    start_summary_stream,
    start_ticket_summary_stream,
    write_summary_batch,
)
from ticketflow.streaming.totals import read_totals, start_totals_stream

__all__ = [
    "drain",
    "read_totals",
    "start_summary_stream",
    "start_ticket_summary_stream",
    "start_totals_stream",
    "write_summary_batch",
]
