"""The command-line entry lists the jobs and runs one."""

from __future__ import annotations

from ticketflow.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    names = set(available_jobs())
    assert {"reports_from_files", "stream_summaries", "top_states", "parse_tickets"} <= names
    main(["--list"])
    assert "reports_from_files" in capsys.readouterr().out


def test_a_job_writes_its_result(spark, data_dir, scratch):
    main(["top_colors", str(data_dir / "sf0.001"), "--output", f"{scratch}/out"])
    assert len(spark.read.parquet(f"{scratch}/out").collect()) == 5
