"""Compaction jobs: partial tables to one-row-per-key output tables.

Eight partial tables feed nine outputs; the location and reason partials feed
both the location-reason table and the reason table. Each output is rebuilt
from all of its partials and replaces the previous version. Partial tables
are only read, never changed or deleted. An absent or empty partial table
leaves its previous output in place.

The nine outputs are stored as one dataset partitioned by `output_table`, so
a refresh is one read, one aggregation and one write, and a report reads
only its own table's folder.

Overwrites are not atomic across tables: run reports after a refresh, not
during one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketflow import schemas as s
from ticketflow.operators.summaries import (
    REASON_OUTPUT,
    SUMMARIES,
    compact,
    output_rows,
    rollup_reasons,
    to_summary_rows,
)
from ticketflow.sources.tables import overwrite_summary, read_summaries_partials, read_summary


@dataclass(frozen=True)
class OutputTable:
    """A compacted output: its name, the partial table it reads and how it merges."""

    name: str
    partial_table: str
    partial_schema: StructType
    schema: StructType
    compaction: Callable[[DataFrame], DataFrame]

    @property
    def stored_schema(self) -> StructType:
        """The schema as stored by a refresh, where every count is a BIGINT."""
        keys = [f for f in self.schema.fields if f.name != "count"]
        return StructType(keys).add("count", "long")


def _compaction(name: str) -> Callable[[DataFrame], DataFrame]:
    return lambda partials: compact(partials, name)


OUTPUT_TABLES: dict[str, OutputTable] = {
    t.name: t
    for t in [
        *[
            OutputTable(
                spec.output_table, spec.partial_table, spec.schema, spec.schema,
                _compaction(spec.name),
            )
            for spec in SUMMARIES.values()
        ],
        OutputTable(
            REASON_OUTPUT, "location_reason_partials", s.LOCATION_REASON_TABLE,
            s.REASON_TABLE, rollup_reasons,
        ),
    ]
}


def partial_paths(folder: str, suffix: str = "") -> dict[str, str]:
    """Paths of eight separate partial tables stored as `<folder>/<table><suffix>`."""
    return {
        spec.partial_table: f"{folder}/{spec.partial_table}{suffix}"
        for spec in SUMMARIES.values()
    }


def refresh_table(
    spark: SparkSession,
    partials_path: str,
    output_path: str,
    output: str = "state-table",
    compaction: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Rebuild one output table from all of its partials and replace it.

    `output` names the table definition (schema and default compaction);
    `compaction` may replace the merge step. Returns False, writing nothing,
    when the partial table is absent or empty.
    """
    table = OUTPUT_TABLES[output]
    partials = read_summary(spark, partials_path, table.partial_schema)
    if partials is None or partials.isEmpty():
        return False
    merged = partials.transform(compaction or table.compaction)
    overwrite_summary(merged, output_path)
    return True


def _long_partials(spark: SparkSession, partials: str | dict[str, str]) -> DataFrame | None:
    """Partial rows in the all-summary layout, from one dataset or separate tables."""
    if isinstance(partials, str):
        return read_summaries_partials(spark, partials)
    by_table = {spec.partial_table: spec for spec in SUMMARIES.values()}
    parts = []
    for table_name, path in partials.items():
        spec = by_table[table_name]
        rows = read_summary(spark, path, spec.schema)
        if rows is not None:
            parts.append(to_summary_rows(rows, spec.name))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all(
    spark: SparkSession,
    partials: str | dict[str, str],
    output_base: str,
    outputs: list[str] | None = None,
) -> None:
    """Rebuild the output tables at `output_base/output_table=<name>`.

    `partials` is either a base folder whose `partials` dataset the streaming
    or backfill jobs wrote, or a mapping from partial table name to the path
    of a separate partial table. All outputs come from one read of the
    partials, one aggregation and one write; the write replaces exactly the
    tables that have rows, so an output whose partials are absent or empty
    keeps its previous version. Partials are only read.
    """
    rows = _long_partials(spark, partials)
    if rows is None:
        return
    merged = output_rows(rows)
    if outputs is not None:
        merged = merged.where(F.col("output_table").isin(*outputs))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("output_table")
        .parquet(output_base)
    )


def read_output(spark: SparkSession, output_base: str, name: str) -> DataFrame | None:
    """One stored output table with BIGINT counts, or None when absent."""
    return read_summary(spark, f"{output_base}/output_table={name}", OUTPUT_TABLES[name].stored_schema)


def read_outputs(spark: SparkSession, output_base: str) -> DataFrame:
    """All stored output tables as one table keyed by `output_table`.

    Key columns a table lacks are NULL; absent tables contribute no rows.
    """
    rows = read_summary(spark, output_base, s.OUTPUTS)
    if rows is None:
        return spark.createDataFrame([], s.OUTPUTS)
    return rows
