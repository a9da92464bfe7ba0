"""Every job with a DuckDB statement of its result matches it on the test tables."""

from __future__ import annotations

import pytest

from tests.conftest import diff, duck, rows_of, same_rows
from ticketflow.plans import expected_sql as sql
from ticketflow.plans import jobs

CASES = {
    "read_ticket_lines": (jobs.read_ticket_lines, sql.READ_TICKET_LINES_SQL),
    "rejected_lines": (jobs.rejected_lines, sql.REJECTED_LINES_SQL),
    "derive_dates": (jobs.derive_dates, sql.DERIVE_DATES_SQL),
    "derive_clock_times": (jobs.derive_clock_times, sql.DERIVE_CLOCK_TIMES_SQL),
    "normalize_colors": (jobs.normalize_colors, sql.NORMALIZE_COLORS_SQL),
    "validate_messages": (jobs.validate_messages, sql.VALIDATE_MESSAGES_SQL),
    "quarantined_messages": (jobs.quarantined_messages, sql.QUARANTINED_MESSAGES_SQL),
    "read_message_stream": (jobs.read_message_stream, sql.READ_MESSAGE_STREAM_SQL),
    "publish_messages": (jobs.publish_messages, sql.PUBLISH_MESSAGES_SQL),
    "read_summary": (jobs.read_summary, sql.READ_SUMMARY_SQL),
    "state_summary": (jobs.state_summary, sql.STATE_SUMMARY_SQL),
    "month_summary": (jobs.month_summary, sql.MONTH_SUMMARY_SQL),
    "time_summary": (jobs.time_summary, sql.TIME_SUMMARY_SQL),
    "location_reason_summary": (jobs.location_reason_summary, sql.LOCATION_REASON_SUMMARY_SQL),
    "location_summary": (jobs.location_summary, sql.LOCATION_SUMMARY_SQL),
    "precinct_squad_summary": (jobs.precinct_squad_summary, sql.PRECINCT_SQUAD_SUMMARY_SQL),
    "make_summary": (jobs.make_summary, sql.MAKE_SUMMARY_SQL),
    "color_summary": (jobs.color_summary, sql.COLOR_SUMMARY_SQL),
    "audit_ticket_exports": (jobs.audit_ticket_exports, sql.AUDIT_TICKET_EXPORTS_SQL),
    "build_star_schema": (jobs.build_star_schema, sql.BUILD_STAR_SCHEMA_SQL),
    "location_profiles": (jobs.location_profiles, sql.LOCATION_PROFILES_SQL),
    "compact_states": (jobs.compact_states, sql.COMPACT_STATES_SQL),
    "compact_months": (jobs.compact_months, sql.COMPACT_MONTHS_SQL),
    "compact_times": (jobs.compact_times, sql.COMPACT_TIMES_SQL),
    "compact_location_reasons": (jobs.compact_location_reasons, sql.COMPACT_LOCATION_REASONS_SQL),
    "compact_locations": (jobs.compact_locations, sql.COMPACT_LOCATIONS_SQL),
    "compact_precinct_squads": (jobs.compact_precinct_squads, sql.COMPACT_PRECINCT_SQUADS_SQL),
    "compact_makes": (jobs.compact_makes, sql.COMPACT_MAKES_SQL),
    "compact_colors": (jobs.compact_colors, sql.COMPACT_COLORS_SQL),
    "rollup_reasons": (jobs.rollup_reasons, sql.ROLLUP_REASONS_SQL),
    "monthly_counts": (jobs.monthly_counts, sql.MONTHLY_COUNTS_SQL),
    "peak_times": (jobs.peak_times, sql.PEAK_TIMES_SQL),
    "ranked_location_reasons": (jobs.ranked_location_reasons, sql.RANKED_LOCATION_REASONS_SQL),
    "ranked_precinct_squads": (jobs.ranked_precinct_squads, sql.RANKED_PRECINCT_SQUADS_SQL),
    "top_reasons": (jobs.top_reasons, sql.TOP_REASONS_SQL),
    "top_colors": (jobs.top_colors, sql.TOP_COLORS_SQL),
    "top_makes": (jobs.top_makes, sql.TOP_MAKES_SQL),
    "top_states": (jobs.top_states, sql.TOP_STATES_SQL),
    "top_locations": (jobs.top_locations, sql.TOP_LOCATIONS_SQL),
    "stream_state_partials": (jobs.stream_state_partials, sql.STREAM_STATE_PARTIALS_SQL),
    "stream_color_partials": (jobs.stream_color_partials, sql.STREAM_COLOR_PARTIALS_SQL),
    "stream_summaries": (jobs.stream_summaries, sql.STREAM_SUMMARIES_SQL),
    "refresh_table": (jobs.refresh_table, sql.REFRESH_TABLE_SQL),
    "refresh_all": (jobs.refresh_all, sql.REFRESH_ALL_SQL),
    "backfill_summaries_from_files": (
        jobs.backfill_summaries_from_files, sql.BACKFILL_SUMMARIES_FROM_FILES_SQL,
    ),
    "backfill_summaries_from_messages": (
        jobs.backfill_summaries_from_messages, sql.BACKFILL_SUMMARIES_FROM_MESSAGES_SQL,
    ),
    "monthly_counts_from_files": (jobs.monthly_counts_from_files, sql.MONTHLY_COUNTS_FROM_FILES_SQL),
    "report_set": (jobs.report_set, sql.REPORT_SET_SQL),
    "reports_from_files": (jobs.reports_from_files, sql.REPORTS_FROM_FILES_SQL),
    "reports_from_messages": (jobs.reports_from_messages, sql.REPORTS_FROM_MESSAGES_SQL),
    "end_to_end_reports": (jobs.end_to_end_reports, sql.END_TO_END_REPORTS_SQL),
    "stream_and_refresh": (jobs.stream_and_refresh, sql.STREAM_AND_REFRESH_SQL),
}

ORDERED = {
    "monthly_counts", "peak_times", "ranked_location_reasons", "ranked_precinct_squads",
    "top_reasons", "top_colors", "top_makes", "top_states", "top_locations",
    "monthly_counts_from_files",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = data_dir / scale
    job, query = CASES[name]
    got = rows_of(job(spark, str(folder)))
    want = [tuple(r) for r in duck(folder).execute(query).fetchall()]
    assert same_rows(got, want), diff(got, want)
    if name in ORDERED and name != "peak_times":
        # The order is part of the result; keys break every tie.
        assert got == want
