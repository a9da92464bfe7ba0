"""Stored tables: typed reads, absence, overwrites, per-batch appends, refresh and reports.

The rows written here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.plans import refresh_all, refresh_table, report_set
from ticketflow.plans.refresh import partial_paths, read_output, read_outputs
from ticketflow.plans.report_set import reports
from ticketflow.sources.tables import (
    append_partials,
    append_summaries_batch,
    overwrite_summary,
    read_partials,
    read_summaries_partials,
    read_summary,
)


def test_read_summary_absent_and_present(spark, scratch):
    assert read_summary(spark, f"{scratch}/missing", s.STATE_TABLE) is None
    os.makedirs(f"{scratch}/empty")
    assert read_summary(spark, f"{scratch}/empty", s.STATE_TABLE) is None
    df = spark.createDataFrame([(2015, "NY", 3, 7)], "year long, state string, count int, batch_id long")
    df.write.parquet(f"{scratch}/t")
    got = read_summary(spark, f"{scratch}/t", s.STATE_TABLE)
    assert got.schema.simpleString() == s.STATE_TABLE.simpleString()
    assert [tuple(r) for r in got.collect()] == [(2015, "NY", 3)]


def test_read_summary_raises_other_errors(spark, scratch):
    with open(f"{scratch}/not-parquet", "w") as fh:
        fh.write("plain text")
    try:
        df = read_summary(spark, f"{scratch}/not-parquet", s.STATE_TABLE)
        if df is not None:
            df.collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_overwrite_replaces_old_rows(spark, scratch):
    path = f"{scratch}/state-table"
    spark.createDataFrame([(1999, "OLD", 1)], s.STATE_TABLE).write.parquet(path)
    new = spark.createDataFrame([(2015, "NY", 2), (2015, "NY", 2)], s.STATE_TABLE)
    overwrite_summary(new, path)
    assert sorted(tuple(r) for r in read_summary(spark, path, s.STATE_TABLE).collect()) == [
        (2015, "NY", 2), (2015, "NY", 2),
    ]


def test_append_replaces_a_replayed_batch(spark, scratch):
    path = f"{scratch}/state_partials"
    b0 = spark.createDataFrame([(2015, "NY", 1)], s.STATE_TABLE)
    b1 = spark.createDataFrame([(2015, "NJ", 2), (2015, "NJ", 2)], s.STATE_TABLE)
    append_partials(b0, path, 0)
    append_partials(b1, path, 1)
    append_partials(b1, path, 1)
    rows = sorted(tuple(r) for r in read_partials(spark, path, s.STATE_TABLE).collect())
    assert rows == [(2015, "NJ", 2, 1), (2015, "NJ", 2, 1), (2015, "NY", 1, 0)]
    append_partials(b1.limit(0), path, 1)
    assert [tuple(r) for r in read_partials(spark, path, s.STATE_TABLE).collect()] == [(2015, "NY", 1, 0)]


def _batch(spark, rows):
    """All-summary rows of states and makes: (summary, state, make, count)."""
    df = spark.createDataFrame(rows, "summary string, state string, car_make string, count long")
    columns = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in s.SUMMARIES.fields]
    return df.select(*columns)


def test_a_replayed_batch_leaves_nothing_of_its_earlier_rows(spark, scratch):
    append_summaries_batch(_batch(spark, [("state", "NY", None, 3), ("make", None, "FORD", 3)]), scratch, 0)
    append_summaries_batch(_batch(spark, [("state", "NJ", None, 1)]), scratch, 1)
    append_summaries_batch(_batch(spark, [("state", "NY", None, 2)]), scratch, 0)
    rows = read_summaries_partials(spark, scratch).select("summary", "state", "count", "batch_id")
    assert sorted(tuple(r) for r in rows.collect()) == [("state", "NJ", 1, 1), ("state", "NY", 2, 0)]


def test_refresh_keeps_the_output_when_partials_have_no_rows(spark, scratch):
    out = f"{scratch}/output/state-table"
    overwrite_summary(spark.createDataFrame([(2015, "NY", 3)], s.STATE_TABLE), out)
    _write_partials(spark, scratch, "state_partials", s.STATE_TABLE, [])
    assert refresh_table(spark, f"{scratch}/state_partials", out) is False
    assert read_summary(spark, out, s.STATE_TABLE).count() == 1


def test_month_outputs_pass_the_32_bit_range(spark, scratch):
    _write_partials(spark, f"{scratch}/parts", "month_partials", s.MONTH_TABLE, [(2015, "May", 2**31 - 1)] * 2)
    refresh_all(spark, partial_paths(f"{scratch}/parts"), f"{scratch}/output")
    assert [tuple(r) for r in read_output(spark, f"{scratch}/output", "year-month-table").collect()] == [(2015, "May", 2**32 - 2)]
    assert reports(spark, f"{scratch}/output")["monthly_counts"].collect()[0]["count"] == 2**32 - 2


def _write_partials(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_refresh_table_keeps_output_when_partials_absent(spark, scratch):
    out = f"{scratch}/output/state-table"
    assert refresh_table(spark, f"{scratch}/none", out) is False
    _write_partials(spark, scratch, "state_partials", s.STATE_TABLE, [(2015, "NY", 1)] * 3)
    assert refresh_table(spark, f"{scratch}/state_partials", out) is True
    assert [tuple(r) for r in read_summary(spark, out, s.STATE_TABLE).collect()] == [(2015, "NY", 3)]
    assert refresh_table(spark, f"{scratch}/none", out) is False
    assert [tuple(r) for r in read_summary(spark, out, s.STATE_TABLE).collect()] == [(2015, "NY", 3)]
    # Partials are never changed.
    assert read_summary(spark, f"{scratch}/state_partials", s.STATE_TABLE).count() == 3


def test_refresh_all_builds_nine_tables_and_keeps_outputs_without_input(spark, scratch):
    parts = f"{scratch}/parts"
    _write_partials(spark, parts, "state_partials", s.STATE_TABLE, [(2015, "NY", 1)] * 2)
    _write_partials(spark, parts, "location_reason_partials", s.LOCATION_REASON_TABLE,
                    [("1", "A", 2), ("2", "A", 3), ("1", "B", 1)])
    out = f"{scratch}/output"
    refresh_all(spark, partial_paths(parts), out)
    assert [tuple(r) for r in read_output(spark, out, "state-table").collect()] == [(2015, "NY", 2)]
    assert sorted(tuple(r) for r in read_output(spark, out, "reason-table").collect()) == [
        ("A", 5), ("B", 1),
    ]
    assert read_output(spark, out, "car-make-table") is None
    # Without state partials the state table keeps its previous version.
    _write_partials(spark, parts, "make_partials", s.MAKE_TABLE, [("FORD", 4)])
    paths = partial_paths(parts)
    paths["state_partials"] = f"{scratch}/no_state_partials"
    refresh_all(spark, paths, out)
    assert [tuple(r) for r in read_output(spark, out, "state-table").collect()] == [(2015, "NY", 2)]
    assert [tuple(r) for r in read_output(spark, out, "car-make-table").collect()] == [("FORD", 4)]
    tables = {r.output_table for r in read_outputs(spark, out).select("output_table").collect()}
    assert tables == {"state-table", "location-reason-table", "reason-table", "car-make-table"}


def test_report_set_caps_positions_and_absent_tables(spark, scratch):
    parts = f"{scratch}/parts"
    _write_partials(spark, parts, "location_reason_partials", s.LOCATION_REASON_TABLE,
                    [(str(i), "R", i) for i in range(30)])
    _write_partials(spark, parts, "color_partials", s.COLOR_TABLE,
                    [("WHITE", 5), ("BLACK", 5), ("RED", 1)])
    out = f"{scratch}/output"
    refresh_all(spark, partial_paths(parts), out)
    by_name = reports(spark, out)
    assert by_name["top_states"].collect() == []
    assert by_name["top_states"].columns == ["state", "count", "position"]
    ranked = by_name["ranked_location_reasons"].collect()
    assert len(ranked) == 20 and [r.position for r in ranked] == list(range(1, 21))
    assert ranked[0].location == "29"
    rows = report_set(spark, out).collect()
    colors = sorted((r.position, r.car_color, r["count"]) for r in rows if r.report == "top_colors")
    assert colors == [(1, "BLACK", 5), (2, "WHITE", 5), (3, "RED", 1)]
    top_reasons = [r for r in rows if r.report == "top_reasons"]
    assert [(r.description, r["count"]) for r in top_reasons] == [("R", sum(range(30)))]
    assert {r.report for r in rows} == {"ranked_location_reasons", "top_reasons", "top_colors"}
