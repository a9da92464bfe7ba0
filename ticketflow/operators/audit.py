"""What typed fields lose: text of export files that cannot be read as its type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.functions import clock_time, field, present, split_fields, strict_int, year_month
from ticketflow.operators.materialize import select_once
from ticketflow.operators.parse import accepted_line

#: How each typed field is read, by its position in a line.
_READERS = {
    **dict.fromkeys(
        (
            s.VIOLATION_CODE, s.STREET_CODE_1, s.STREET_CODE_2, s.STREET_CODE_3, s.VIOLATION_PRECINCT, s.ISSUER_PRECINCT,
            s.ISSUER_CODE, s.LAW_SECTION, s.VEHICLE_YEAR, s.FEET_FROM_CURB,
        ),
        strict_int,
    ),
    s.ISSUE_DATE: year_month,
    s.VIOLATION_TIME: clock_time,
}


def audit_fields(lines: DataFrame) -> DataFrame:
    """One row per export file and typed field: how many of its values are lost, and the most frequent such text.

    `lines` has source_file and line; lines that become no ticket are left out.
    Returns source_file, position, lines, filled (neither absent nor ''),
    unreadable, main_text and main_lines; of equally frequent texts the first in
    code point order. Values are counted per text first, so a file of any size is
    spread over tasks.
    """
    split = select_once(lines.where(accepted_line(F.col("line"))), "source_file", split_fields(F.col("line")).alias("fields"))
    values = []
    for position, read in sorted(_READERS.items()):
        text = field(F.col("fields"), position)
        filled = present(text)
        lost = F.when(filled & read(text).isNull(), text)
        values.append(F.struct(F.lit(position).alias("position"), F.coalesce(filled, F.lit(False)).alias("filled"), lost.alias("lost")))
    counts = split.select("source_file", F.inline(F.array(*values))).groupBy("source_file", "position", "filled", "lost").agg(F.count(F.lit(1)).alias("n"))
    unreadable = F.col("lost").isNotNull()
    # The smallest of (-count, text) is the most frequent text, the first one on ties.
    main = F.min(F.when(unreadable, F.struct((-F.col("n")).alias("n"), F.col("lost").alias("text")))).alias("main")
    found = counts.groupBy("source_file", "position").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).alias("filled"),
        F.sum(F.when(unreadable, F.col("n")).otherwise(0)).alias("unreadable"), main,
    )
    return found.select(
        "source_file", "position", "lines", "filled", "unreadable",
        F.col("main.text").alias("main_text"), F.coalesce(-F.col("main.n"), F.lit(0)).alias("main_lines"),
    )
