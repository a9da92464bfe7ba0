"""The plan helpers: evaluate-once selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from ticketflow.operators.materialize import select_once


def test_select_once_keeps_rows_and_values(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (2, "c")], "n int, s string")
    out = select_once(df, F.col("n"), F.split("s", ",").alias("parts"))
    assert out.columns == ["n", "parts"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, ["a", "b"]), (2, None), (2, ["c"])], key=repr
    )
