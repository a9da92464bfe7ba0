"""Table-to-table operators: parsing, message codecs, summaries and reports.

Every operator takes and returns DataFrames and works on batch and
streaming input alike where the operation allows it.
"""

from ticketflow.operators.messages import (
    admitted_tickets,
    decode_messages,
    encode_messages,
    quarantined_messages,
    valid_payload,
    validate_messages,
)
from ticketflow.operators.parse import (
    accepted_line,
    derive_clock_times,
    derive_dates,
    normalize_colors,
    parse_tickets,
    rejected_lines,
    with_canonical_color,
    with_clamped_date,
    with_clock_time,
)
from ticketflow.operators.reports import (
    monthly_counts,
    peak_times,
    ranked_location_reasons,
    ranked_precinct_squads,
    top_colors,
    top_locations,
    top_makes,
    top_reasons,
    top_states,
)
from ticketflow.operators.summaries import (
    REASON_OUTPUT,
    SUMMARIES,
    all_summaries,
    compact,
    rollup_reasons,
    split_summary,
    summarize,
)

__all__ = [
    "REASON_OUTPUT",
    "SUMMARIES",
    "accepted_line",
    "admitted_tickets",
    "all_summaries",
    "compact",
    "decode_messages",
    "derive_clock_times",
    "derive_dates",
    "encode_messages",
    "monthly_counts",
    "normalize_colors",
    "parse_tickets",
    "peak_times",
    "quarantined_messages",
    "ranked_location_reasons",
    "ranked_precinct_squads",
    "rejected_lines",
    "rollup_reasons",
    "split_summary",
    "summarize",
    "top_colors",
    "top_locations",
    "top_makes",
    "top_reasons",
    "top_states",
    "valid_payload",
    "validate_messages",
    "with_canonical_color",
    "with_clamped_date",
    "with_clock_time",
]
