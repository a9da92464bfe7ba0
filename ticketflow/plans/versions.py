"""Output tables that are kept current by adding new micro-batches only.

Every refresh writes all nine tables to a folder of its own, with the batches they
hold beside them. The newest folder whose tables are complete is the current
version: the marker that Spark writes last switches all tables at once, so a
reader sees either the old or the new ones, and an interrupted refresh is never
seen. Earlier versions are no longer read and can be removed by whoever runs the
refreshes; nothing is deleted here. Run one refresh at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas as s
from ticketflow.operators.summaries import output_rows
from ticketflow.session import matching_paths, modified_at, path_exists
from ticketflow.sources.tables import after_batches, last_merge, partials_path, read_batches, read_summaries_partials

_BATCHES = "summary string, batch_id long, written long"
_CHANGES = ", ".join(f"{k} {t.simpleString()}" for k, t in s.OUTPUT_KEYS)


def _versions(spark: SparkSession, base: str, inside: str = "") -> list[int]:
    return [int(re.search(r"/version=(\d+)", p)[1]) for p in matching_paths(spark, f"{base}/versions/version=*{inside}")]


def current_tables(spark: SparkSession, base: str) -> str | None:
    """The folder of the current version of the output tables; None before the first refresh.

    Its content never changes, so all that is read from it belongs together.
    """
    complete = _versions(spark, base, "/tables/_SUCCESS")
    return f"{base}/versions/version={max(complete)}/tables" if complete else None


def unfinished_batches(spark: SparkSession, base: str) -> list[int]:
    """Batches that are still being written, or whose writing was interrupted.

    A batch is finished by the marker in its folder, or by the one of the whole
    dataset where batches were written together.
    """
    folder = partials_path(base)
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return []
    ids = [{re.search(r"/batch_id=(-?\d+)", p)[1] for p in matching_paths(spark, f"{folder}/batch_id=*{x}")} for x in ("", "/_SUCCESS")]
    return sorted(map(int, ids[0] - ids[1]))


def _backfills(spark: SparkSession, base: str) -> dict[int, int]:
    """When each backfill was written last; a backfill can be replaced, a stream's batch cannot."""
    found = modified_at(spark, f"{partials_path(base)}/batch_id=-*")
    return {int(re.search(r"/batch_id=(-\d+)", path)[1]): at for path, at in found.items()}


def _new_rows(rows: DataFrame, counted: list) -> DataFrame:
    """The rows of batches that `counted` (summary, batch_id) does not cover. Conditions on folder names alone."""
    for summary in {c.summary for c in counted}:
        backfills = [c.batch_id for c in counted if c.summary == summary and c.batch_id < 0]
        rows = rows.where((F.col("summary") != summary) | ~F.col("batch_id").isin(backfills))
    return after_batches(rows, {c.summary: c.batch_id for c in counted if c.batch_id >= 0})


def refresh_new_batches(spark: SparkSession, base: str) -> DataFrame:
    """Add the micro-batches under `base` that no earlier refresh counted, and return what changed.

    Returns one row per output table and key that was added or whose count
    changed: the columns of the output tables with `previous_count` (NULL for an
    added key) before `count`. Only new batches are read, and without any nothing
    is written. The tables are rebuilt from all batches when there is no version
    yet, when a backfill was replaced, or when batches were merged and archived
    before they were counted.
    """
    current = current_tables(spark, base)
    counted = spark.read.schema(_BATCHES).parquet(f"{current[: -len('/tables')]}/batches").collect() if current else []  # a row per summary and backfill
    backfills = _backfills(spark, base)
    last = {c.summary: c.batch_id for c in counted if c.batch_id >= 0}
    archived = any(
        upto > last.get(summary, -1) and not path_exists(spark, f"{partials_path(base)}/batch_id={upto}")
        for summary, upto in last_merge(spark, base)[1].items()
    )
    replaced = any(c.batch_id < 0 and backfills.get(c.batch_id, c.written) != c.written for c in counted)
    rebuilt = current is None or archived or replaced

    empty = spark.createDataFrame([], f"output_table string, {_CHANGES}, previous_count long, count long")
    rows = read_summaries_partials(spark, base) if rebuilt else read_batches(spark, base)
    if rows is None:
        return empty
    rows = rows.where(~F.col("batch_id").isin(unfinished_batches(spark, base)))
    new = rows if rebuilt else _new_rows(rows, counted)
    backfill = F.when(F.col("batch_id") < 0, F.col("batch_id")).alias("backfill")
    batches = new.groupBy("summary", backfill).agg(F.max("batch_id").alias("batch_id")).collect()
    if not batches:
        return empty

    keys = ["output_table", *dict(s.OUTPUT_KEYS)]
    both = output_rows(new).select(*keys, F.lit(None).cast("long").alias("before"), F.col("count").alias("added"))
    if current:
        both = both.unionByName(spark.read.parquet(current).select(*keys, F.col("count").alias("before"), F.lit(None).cast("long").alias("added")))
    merged = both.groupBy(*keys).agg(F.sum("before").alias("previous_count"), F.sum("added").alias("added"))
    if rebuilt:
        merged = merged.where("added IS NOT NULL").withColumn("count", F.col("added"))
    else:
        merged = merged.withColumn("count", F.coalesce("previous_count", F.lit(0)) + F.coalesce("added", F.lit(0)))

    version = f"{base}/versions/version={max([0, *_versions(spark, base)]) + 1}"
    known = {} if rebuilt else {(c.summary, min(c.batch_id, 0)): (c.summary, c.batch_id, c.written) for c in counted}
    known |= {(b.summary, min(b.batch_id, 0)): (b.summary, b.batch_id, backfills.get(b.batch_id)) for b in batches}
    spark.createDataFrame(list(known.values()), _BATCHES).coalesce(1).write.parquet(f"{version}/batches")
    merged.select(*keys, "previous_count", "count").write.partitionBy("output_table").parquet(f"{version}/tables")
    written = spark.read.parquet(f"{version}/tables").where(~F.col("previous_count").eqNullSafe(F.col("count")))
    return written.select(*keys, "previous_count", "count")
