"""The nine ticket reports over stored output tables, as one result.

Reports run on the compacted tables that `refresh_all` writes. The four
whole-table reports keep their first rows up to a display cap (20 by
default); the five top-k reports keep k rows (5 by default). Every row
carries its 1-based position in its report's order. A report whose table is
absent has no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.operators import reports as r
from ticketflow.plans.refresh import OUTPUT_TABLES, read_outputs

DISPLAY_CAP = 20

# A report: (output table it reads, report function, order of its rows,
# whether the display cap applies). Top-k reports are bounded by k instead.
Definition = tuple[str, Callable[..., DataFrame], Callable[[], list[Column]], bool]

_REPORTS: dict[str, Definition] = {
    "monthly_counts": ("year-month-table", r.monthly_counts, r.monthly_order, True),
    "peak_times": ("violation-time-table", r.peak_times, r.peak_order, True),
    "ranked_location_reasons": (
        "location-reason-table", r.ranked_location_reasons,
        lambda: [F.col("count").desc(), F.col("location"), F.col("reason")], True,
    ),
    "ranked_precinct_squads": (
        "precinct-squad-table", r.ranked_precinct_squads,
        lambda: [F.col("count").desc(), F.col("precinct"), F.col("squad")], True,
    ),
    "top_reasons": (
        "reason-table", r.top_reasons,
        lambda: [F.col("count").desc(), F.col("description")], False,
    ),
    "top_colors": (
        "car-color-table", r.top_colors,
        lambda: [F.col("count").desc(), F.col("car_color")], False,
    ),
    "top_makes": (
        "car-make-table", r.top_makes,
        lambda: [F.col("count").desc(), F.col("car_make")], False,
    ),
    "top_states": (
        "state-table", r.top_states,
        lambda: [F.col("count").desc(), F.col("state")], False,
    ),
    "top_locations": (
        "year-location-table", r.top_locations,
        lambda: [F.col("count").desc(), F.col("location")], False,
    ),
}

REPORT_NAMES = tuple(_REPORTS)


def _padded(name: str, df: DataFrame) -> DataFrame:
    df = df.withColumnRenamed("violations", "count")
    cols = []
    for f in s.REPORTS.fields:
        if f.name == "report":
            src = F.lit(name)
        elif f.name in df.columns:
            src = F.col(f.name)
        else:
            src = F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _stored_tables(spark: SparkSession, output_base: str) -> dict[str, DataFrame]:
    """Each stored output table, from one listing of the outputs dataset."""
    stored = read_outputs(spark, output_base)
    present = {
        m.group(1)
        for f in stored.inputFiles()
        if (m := re.search(r"/output_table=([^/]+)/", f))
    }
    tables = {}
    for name in present & set(OUTPUT_TABLES):
        schema = OUTPUT_TABLES[name].stored_schema
        # A filter on the partition column: Spark reads only that table's folder.
        rows = stored.where(F.col("output_table") == name)
        tables[name] = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return tables


def reports(
    spark: SparkSession,
    output_base: str,
    *,
    k: int = r.DEFAULT_K,
    year: int = r.DEFAULT_YEAR,
    cap: int = DISPLAY_CAP,
    definitions: dict[str, Definition] | None = None,
) -> dict[str, DataFrame]:
    """Each report as its own DataFrame with a `position` column.

    A report whose output table is absent is an empty DataFrame of its schema.

    `definitions` replaces or adds reports: name -> (output table it reads,
    report function, its row order, whether the display cap applies). A
    capped report function takes the table (and the year, for
    `monthly_counts`); an uncapped one takes the table and k.
    """
    tables = _stored_tables(spark, output_base)
    out: dict[str, DataFrame] = {}
    for name, (table, report, order, capped) in {**_REPORTS, **(definitions or {})}.items():
        source = tables.get(table)
        if source is None:
            source = spark.createDataFrame([], OUTPUT_TABLES[table].stored_schema)
        if name == "monthly_counts":
            rows = report(source, year)
        elif capped:
            rows = report(source)
        else:
            rows = report(source, k)
        if capped:
            rows = rows.limit(cap)
        # At most `cap` or k rows remain, so numbering them in one task is free.
        out[name] = rows.withColumn("position", F.row_number().over(Window.orderBy(*order())))
    return out


def report_set(
    spark: SparkSession,
    output_base: str,
    *,
    k: int = r.DEFAULT_K,
    year: int = r.DEFAULT_YEAR,
    cap: int = DISPLAY_CAP,
    definitions: dict[str, Definition] | None = None,
) -> DataFrame:
    """All reports in one table: `report`, `position` and the report columns.

    Report columns fill the columns of the same name (the peak count fills
    `count`); the others are NULL.
    """
    found = reports(spark, output_base, k=k, year=year, cap=cap, definitions=definitions)
    parts = [_padded(name, df) for name, df in found.items()]
    if not parts:
        return spark.createDataFrame([], s.REPORTS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
