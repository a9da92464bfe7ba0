"""Stored summary tables: typed reads, overwrites and per-batch appends.

A partial table is a Parquet folder partitioned by `batch_id`; writing a
batch replaces only that batch's partition, so a replayed micro-batch
overwrites its earlier rows instead of adding to them. A compacted table is a
plain Parquet folder replaced as a whole.

The streaming and backfill jobs keep all eight partial tables in one dataset,
`<base>/partials`, partitioned by `batch_id` and then `summary`: a micro-batch
is one distributed write of one folder, and writing it again replaces all that
it wrote before, also where it now has fewer rows or none. The partial table of
one summary is the dataset filtered on `summary`, which Spark prunes to its
folders. Batches stored in bulk may keep `summary` as a column instead, one file
for a whole batch, if all of the dataset does.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketflow.operators.summaries import SUMMARIES as SPECS
from ticketflow.schemas import ACCOUNTS, COUNTED, QUARANTINED, SUMMARIES
from ticketflow.session import matching_paths

# Read errors that mean "there is no table here yet".
_ABSENT = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Read a stored summary with its fixed schema, or None when there is none.

    A missing path or an empty folder gives None (absent, which differs from
    zero rows); other read errors propagate. Columns outside the schema, such
    as the `batch_id` partition column, are dropped and the rest cast to the
    schema's types.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _ABSENT:
            return None
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_summary(df: DataFrame, path: str) -> None:
    """Replace the whole content of a stored table with `df`."""
    df.write.mode("overwrite").parquet(path)


def append_partials(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch of summary rows under its batch id, exactly once.

    Writing the same batch id again replaces all of that batch's rows, even by
    none; other batches are untouched.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_partials(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A partial table with its `batch_id`, or None when absent."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _ABSENT:
            return None
        raise
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, F.col("batch_id").cast("bigint").alias("batch_id"))


def partials_path(base: str) -> str:
    """The dataset holding every summary's partial rows under `base`."""
    return f"{base}/partials"


def append_summaries_batch(summaries: DataFrame, base: str, batch_id: int) -> None:
    """Store one micro-batch of all-summary rows (`summary`, keys, `count`) at once.

    The batch's folder is replaced as a whole, so a replayed batch id leaves
    nothing of its earlier rows. The rows are written straight from the
    aggregation's tasks: adaptive execution merges small post-shuffle partitions
    and keeps large ones apart, so no summary is forced into a single task.
    """
    folder = f"{partials_path(base)}/batch_id={batch_id}"
    summaries.write.mode("overwrite").partitionBy("summary").parquet(folder)


def _read_accounts(spark: SparkSession, base: str, kind: str) -> DataFrame:
    rows = f"{partials_path(base)}/batch_id=*/summary={kind}"
    if not matching_paths(spark, rows):
        return spark.createDataFrame([], ACCOUNTS)
    return spark.read.schema(ACCOUNTS).parquet(rows)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages that a stream under `base` set aside: topic, partition, offset, value, and how often each was read."""
    return _read_accounts(spark, base, QUARANTINED).select("topic", "partition", "offset", "value", "count")


def message_accounts(spark: SparkSession, base: str) -> DataFrame:
    """What became of the messages read under `base`, per topic partition.

    Returns topic, partition, messages, counted, quarantined and last_offset.
    Batches whose folders were archived are no longer accounted for.
    """
    counted = _read_accounts(spark, base, COUNTED).withColumn("valid", F.lit(True))
    rows = counted.unionByName(_read_accounts(spark, base, QUARANTINED).withColumn("valid", F.lit(False)))
    return rows.groupBy("topic", "partition").agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(F.col("valid"), F.col("count")).otherwise(0)).alias("counted"),
        F.sum(F.when(F.col("valid"), 0).otherwise(F.col("count"))).alias("quarantined"),
        F.max("last_offset").alias("last_offset"),
    )


def _merges(spark: SparkSession, base: str, inside: str = "") -> list[re.Match]:
    paths = matching_paths(spark, f"{base}/merged/generation=*{inside}")
    return [re.search(r"/generation=(\d+)(?:/batch_id=(\d+)/summary=(\w+))?", path) for path in paths]


def new_merge_path(spark: SparkSession, base: str) -> str:
    """Where the next merge of old batches goes; unfinished merges keep their numbers."""
    return f"{base}/merged/generation={max([0, *(int(m[1]) for m in _merges(spark, base))]) + 1}"


def last_merge(spark: SparkSession, base: str) -> tuple[int, dict[str, int]]:
    """The newest finished merge (0 when there is none) and the last batch in it, per summary."""
    number = max([0, *(int(m[1]) for m in _merges(spark, base, "/_SUCCESS"))])
    found = _merges(spark, base, "/batch_id=*/summary=*")
    return number, {m[3]: int(m[2]) for m in found if int(m[1]) == number}


def read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """Every summary's rows of all batches whose folders are there, merged ones too; None when absent."""
    rows = read_partials(spark, partials_path(base), SUMMARIES)
    return rows if rows is None else rows.where(~F.col("summary").isin(COUNTED, QUARANTINED))


def after_batches(rows: DataFrame, upto: dict[str, int]) -> DataFrame:
    """Leave out each summary's stream batches up to the given one.

    Conditions on folder names, so these batches are not even opened.
    """
    # The batches that no summary needs are left out by their id alone, as summaries may have no folders.
    first = min(upto.get(name, -1) for name in SPECS)
    rows = rows.where((F.col("batch_id") > first) | (F.col("batch_id") < 0))
    for summary, last in upto.items():
        rows = rows.where((F.col("summary") != summary) | (F.col("batch_id") > last) | (F.col("batch_id") < 0))
    return rows


def read_summaries_partials(spark: SparkSession, base: str) -> DataFrame | None:
    """Every summary's partial rows under `base`, with `batch_id`; None when absent.

    Batches that `consolidate_partials` merged are read from the merge alone.
    """
    rows = read_batches(spark, base)
    number, upto = last_merge(spark, base)
    if not number:
        return rows
    merged = read_partials(spark, f"{base}/merged/generation={number}", SUMMARIES)
    if rows is None:
        return merged
    return after_batches(rows, upto).unionByName(merged)


def read_summary_partials(
    spark: SparkSession, base: str, summary: str, schema: StructType
) -> DataFrame | None:
    """The partial rows of one summary under `base`, with `batch_id`; None when absent."""
    rows = read_summaries_partials(spark, base)
    if rows is None:
        return None
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.where(F.col("summary") == summary).select(*cols, "batch_id")
