"""Sources and sinks: export lines, the message log and stored summary tables."""

from ticketflow.sources.lines import export_lines, read_export_files, read_export_stream
from ticketflow.sources.messages import (
    message_text,
    publish_messages,
    read_message_log,
    read_message_stream,
)
from ticketflow.sources.tables import (
    append_partials,
    overwrite_summary,
    read_partials,
    read_summary,
)

__all__ = [
    "append_partials",
    "export_lines",
    "message_text",
    "overwrite_summary",
    "publish_messages",
    "read_export_files",
    "read_export_stream",
    "read_message_log",
    "read_message_stream",
    "read_partials",
    "read_summary",
]
