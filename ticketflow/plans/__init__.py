"""Multi-step jobs: compaction of partial tables, the report set, and runnable jobs."""

from ticketflow.plans.refresh import (
    OUTPUT_TABLES,
    partial_paths,
    read_output,
    read_outputs,
    refresh_all,
    refresh_table,
)
from ticketflow.plans.report_set import REPORT_NAMES, report_set, reports

__all__ = [
    "OUTPUT_TABLES",
    "REPORT_NAMES",
    "partial_paths",
    "read_output",
    "read_outputs",
    "refresh_all",
    "refresh_table",
    "report_set",
    "reports",
]
