"""Column expressions shared by the ticket jobs.

Every function here builds a built-in Spark expression, so parsing, date and
clock reading, color mapping and month naming all stay inside whole-stage
codegen, with no Python evaluation per row.
"""

from ticketflow.functions.colors import canonical_color
from ticketflow.functions.dates import clamped_date, clock_time, year_month
from ticketflow.functions.fields import field, present, split_fields, strict_int
from ticketflow.functions.months import month_name, month_position

__all__ = [
    "canonical_color",
    "clamped_date",
    "clock_time",
    "field",
    "month_name",
    "month_position",
    "present",
    "split_fields",
    "strict_int",
    "year_month",
]
