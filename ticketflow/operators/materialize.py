"""Evaluating costly per-row expressions once, whatever filters follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, each computed once per row even under later filters.

    Catalyst moves a filter below the projection that computes the columns it
    tests, copying the projected expression into the filter once per
    reference. For a costly expression (splitting and parsing a line, parsing
    a JSON payload) that repeats the work many times per row. A generator is a
    boundary that filters on its output do not cross, so the columns are built
    in one struct and unpacked with `inline`: one evaluation per row, still
    inside generated code, and no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))

