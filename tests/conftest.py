"""Shared fixtures: a local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from ticketflow.session import keep_last_members

PROJECT_TABLES = (
    "ticket_lines", "ticket_messages", "state_partials", "month_partials", "time_partials",
    "location_reason_partials", "location_partials", "precinct_squad_partials",
    "make_partials", "color_partials",
)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ticketflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    keep_last_members(session)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketflow-test-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own writes."""
    return tempfile.mkdtemp(prefix="ticketflow-case-")


def duck(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every project table of `folder` registered as a view by name."""
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return Counter(got) == Counter(want)


def diff(got: list[tuple], want: list[tuple], n: int = 8) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).items())[:n]
    missing = list((w - g).items())[:n]
    return f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
