"""Merging old micro-batches of the stored partial tables.

A stream leaves a folder per micro-batch, and every refresh reads them all.
Consolidation sums the older batches into one merged table and records, per
summary, the last batch in it. Readers take the newest finished merge and only
the batches after it, so a merge that was interrupted is never seen, and a
merged batch that is delivered again is not counted again. Nothing is deleted:
folders of merged batches and earlier merges are no longer read and can be
archived or removed by whoever runs the stream.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.schemas import SUMMARY_KEYS
from ticketflow.sources.tables import last_merge, new_merge_path, read_summaries_partials

KEEP = 3


def consolidate_partials(spark: SparkSession, base: str, keep: int = KEEP) -> bool:
    """Merge all but the `keep` latest stream batches of every summary under `base`.

    The merged batches become one row per key, whose `batch_id` is the latest of
    them; compacting gives the same tables before and after. Backfills
    (negative ids) stay as they are. Returns False, writing nothing, when there
    is nothing new to merge. Run one consolidation at a time.
    """
    partials = read_summaries_partials(spark, base)
    if partials is None:
        return False
    streamed = partials.where("batch_id >= 0")
    latest_first = Window.partitionBy("summary").orderBy(F.desc("batch_id"))
    batches = streamed.select("summary", "batch_id").distinct().withColumn("age", F.row_number().over(latest_first))
    # One row per summary comes to the driver.
    upto = {r.summary: r.batch_id for r in batches.where(F.col("age") == keep + 1).collect()}
    # A batch that was merged stays merged, also where more batches are kept than before.
    before = last_merge(spark, base)[1]
    upto = before | {summary: last for summary, last in upto.items() if last > before.get(summary, -1)}
    if upto == before:
        return False
    marks = F.create_map(*[F.lit(x) for pair in upto.items() for x in pair])
    old = streamed.withColumn("mark", F.try_element_at(marks, F.col("summary")).cast("bigint"))
    merged = (
        old.where(F.col("batch_id") <= F.col("mark"))
        .groupBy("summary", F.col("mark").alias("batch_id"), *[name for name, _ in SUMMARY_KEYS])
        .agg(F.sum("count").alias("count"))
    )
    merged.write.partitionBy("batch_id", "summary").parquet(new_merge_path(spark, base))
    return True
