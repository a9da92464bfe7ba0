"""Plan shape: no Python evaluation, partial aggregation, pruned and filtered scans."""

from __future__ import annotations

import pytest

from ticketflow.operators import messages as msg
from ticketflow.operators import parse
from ticketflow.operators.summaries import all_summaries, compact, summarize
from ticketflow.plans import jobs
from ticketflow.sources.lines import export_lines


def plan_of(df) -> str:
    """The physical plan as text, with no field lists cut short."""
    conf = df.sparkSession.conf
    saved = conf.get("spark.sql.debug.maxToStringFields")
    conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.debug.maxToStringFields", saved)


@pytest.fixture()
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_no_python_evaluation_anywhere(spark, folder):
    lines = export_lines(spark.read.parquet(f"{folder}/ticket_lines.parquet"))
    messages = spark.read.parquet(f"{folder}/ticket_messages.parquet")
    for df in [
        all_summaries(parse.parse_tickets(lines)),
        all_summaries(msg.admitted_tickets(messages)),
        msg.encode_messages(parse.parse_tickets(lines)),
        msg.validate_messages(messages),
    ]:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_summaries_aggregate_before_the_shuffle(spark, folder):
    lines = export_lines(spark.read.parquet(f"{folder}/ticket_lines.parquet"))
    for df in [summarize(parse.parse_tickets(lines), "state"), all_summaries(parse.parse_tickets(lines))]:
        plan = plan_of(df)
        assert "partial_count" in plan
        assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_count")


def test_line_is_split_once_per_row(spark, folder):
    lines = export_lines(spark.read.parquet(f"{folder}/ticket_lines.parquet"))
    plan = plan_of(summarize(parse.parse_tickets(lines), "month"))
    assert plan.count("split(") == 1
    assert "Generate" in plan


def test_payload_is_parsed_once_per_row(spark, folder):
    messages = spark.read.parquet(f"{folder}/ticket_messages.parquet")
    plan = plan_of(all_summaries(msg.admitted_tickets(messages)))
    assert plan.count("parseJson") == 1


def test_compaction_scans_only_its_columns_and_pushes_filters(spark, folder):
    partials = spark.read.parquet(f"{folder}/state_partials.parquet")
    df = compact(partials, "state").where("year = 2015")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2015)]" in plan
    assert "ReadSchema: struct<year:int,state:string,count:bigint>" in plan


def test_top_k_is_a_take_ordered(spark, folder):
    plan = plan_of(jobs.top_colors(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_peak_times_broadcasts_only_the_single_row_maximum(spark, folder):
    plan = plan_of(jobs.peak_times(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
