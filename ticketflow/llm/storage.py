"""Intermediate tables of multi-step jobs, and numbering of rows at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs at most the
    tasks it was running, and a value drawn while writing (a row number, a
    generated id) never changes.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def chunk_of(order: list[str], chunks: int) -> F.Column:
    """Deal rows into `chunks` parts by a hash of the columns that identify them."""
    return F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int")


def chunk_offsets(sizes: DataFrame, groups: list[str], count: str = "count") -> DataFrame:
    """Turn row counts per (group, chunk) into the first number of each chunk in its group."""
    before = Window.partitionBy(*groups).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *groups, "chunk", F.coalesce(F.sum(count).over(before), F.lit(0)).alias("chunk_start")
    )


def number_within(
    df: DataFrame, groups: list[str], order: list[str], name: str, rows_per_chunk: int = 20_000
) -> DataFrame:
    """Number the rows of every group from 0 without a gap, in a column `name`.

    A group of any size is dealt into chunks of about `rows_per_chunk` rows by
    a hash of `order`; rows are numbered within their chunk, and chunks start
    where the earlier ones of the group end. So no task holds a whole group.
    `df` is read three times and should be a stored table. Rows equal in
    `order` take their numbers in any order.
    """
    chunks = df.count() // rows_per_chunk + 1
    dealt = df.withColumn("chunk", chunk_of(order, chunks))
    offsets = chunk_offsets(dealt.groupBy(*groups, "chunk").count(), groups)
    place = F.row_number().over(Window.partitionBy(*groups, "chunk").orderBy(*order)) - 1
    return (
        dealt.withColumn("place", place)
        .join(offsets, [*groups, "chunk"])
        .withColumn(name, F.col("chunk_start") + F.col("place"))
        .drop("chunk", "place", "chunk_start")
    )
