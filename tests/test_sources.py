"""Export files and the message folder transport.

The CSV files written here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ticketflow.operators import parse
from ticketflow.sources.lines import read_export_files
from ticketflow.sources.messages import message_text, publish_messages, read_message_log


def test_export_files_drop_each_header_and_keep_lines_whole(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write('Summons Number,Plate ID  \n1,A\n\n1,"A,B",,\n,,,\n')
    with open(f"{scratch}/b.csv", "w") as fh:
        fh.write("Summons Number,Plate ID\n2,B,,,\n")
    lines = read_export_files(spark, scratch)
    got = sorted(r.line for r in lines.collect())
    assert got == sorted(["1,A", '1,"A,B",,', ",,,", "2,B,,,"])
    assert {r.source_file.rsplit("/", 1)[-1] for r in lines.collect()} == {"a.csv", "b.csv"}
    tickets = parse.parse_tickets(lines)
    assert sorted(r.plateID for r in tickets.collect()) == ['"A', "A", "B"]


def test_control_characters_do_not_cut_a_line(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("Summons Number,Plate ID\n2,B\x01C,x\x02,\x03y\n")
    assert [r.line for r in read_export_files(spark, scratch).collect()] == ["2,B\x01C,x\x02,\x03y"]


@pytest.mark.parametrize("split", ["128m", "40b"])
@pytest.mark.parametrize("first", ["", "   ", "Summons,Plate"])
def test_only_the_first_line_is_the_header_and_lines_keep_their_numbers(spark, scratch, first, split):
    """Whole files and files cut into blocks smaller than a line."""
    want = []
    for name in "ab":
        lines = [first, *("x" * (i * 7 % 60) + f",{name}{i}" if i % 5 else "" for i in range(2, 90))]
        Path(scratch, f"{name}.csv").write_text("\n".join(lines) + "\n", newline="")
        want += [(f"{name}.csv", i, line) for i, line in enumerate(lines, 1) if i > 1 and line]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = read_export_files(spark, scratch, numbered=True).collect()
        plain = read_export_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.source_file.rsplit("/", 1)[1], r.line_no, r.line) for r in rows) == sorted(want)
    assert sorted(r.line for r in plain) == sorted(line for _, _, line in want)


def test_publish_to_folder_and_read_back(spark, data_dir, scratch):
    messages = spark.read.parquet(str(data_dir / "odd" / "ticket_messages.parquet"))
    publish_messages(messages.select("key", "value"), path=f"{scratch}/log")
    back = message_text(read_message_log(spark, f"{scratch}/log")).select("key", "value")
    want = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert back.where(F.col("key").isNull()).count() == want.where(F.col("key").isNull()).count()
