"""Reading issue dates, expiry dates and clock times from export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.functions.fields import strict_int

# Each supported date layout: the exact shape of the text, and the 1-based
# (start, length) of its year, month and day digits.
DATE_LAYOUTS = {
    "MM/dd/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", (7, 4), (1, 2), (4, 2)),
    "yyyyMMdd": (r"^[0-9]{8}\z", (1, 4), (5, 2), (7, 2)),
}


def _date_parts(text: Column, layout: str) -> tuple[Column, Column, Column, Column]:
    """Whether the text is a date in the layout, and its year, month and day."""
    shape, (ys, yl), (ms, ml), (ds, dl) = DATE_LAYOUTS[layout]
    year = F.substring(text, ys, yl).try_cast("int")
    month = F.substring(text, ms, ml).try_cast("int")
    day = F.substring(text, ds, dl).try_cast("int")
    valid = (
        text.rlike(shape)
        & month.between(1, 12)
        & day.between(1, 31)
        & (year >= 1)
    )
    return valid, year, month, day


def year_month(text: Column, layout: str = "MM/dd/yyyy") -> Column:
    """The year and month of date text as struct<year: int, month: int>.

    Reads the same texts as `clamped_date`; clamping never changes the month.
    """
    valid, year, month, _ = _date_parts(text, layout)
    return F.when(valid, F.struct(year.alias("year"), month.alias("month")))


def clamped_date(text: Column, layout: str = "MM/dd/yyyy") -> Column:
    """Read fixed-width date text, clamping a day past the month's end.

    The text must match the layout exactly, with ASCII digits, month 1-12,
    day 1-31 and year 0001-9999. A day past the end of its month becomes the
    month's last day (02/30/2015 is 2015-02-28). Anything else gives NULL.
    """
    valid, year, month, day = _date_parts(text, layout)
    first = F.make_date(year, month, F.lit(1))
    clamped = F.least(day, F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.date_add(first, clamped - 1))


def clock_time(text: Column) -> Column:
    """Read `hhmm` + `A`/`P` text as a struct<hour: int, minutes: int>.

    The last character must be A or P in either case. Characters 1-2 and 3-4
    must each be an integer (sign allowed); the first is the hour and must be
    at most 12, with no lower bound, the second is the minutes, unchecked.
    Anything between position 4 and the suffix is ignored. P adds 12 to an
    hour below 12; A changes nothing, so 1215A stays hour 12. Any other text
    gives NULL.
    """
    suffix = F.upper(F.right(text, F.lit(1)))
    hour = strict_int(F.substring(text, 1, 2))
    minutes = strict_int(F.substring(text, 3, 2))
    valid = suffix.isin("A", "P") & (hour <= 12) & minutes.isNotNull()
    hour24 = F.when((suffix == "P") & (hour < 12), hour + 12).otherwise(hour)
    return F.when(valid, F.struct(hour24.alias("hour"), minutes.alias("minutes")))
