"""Raw ticket export lines, from CSV files or from a table of lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.session import work_folder


def export_lines(ticket_lines: DataFrame) -> DataFrame:
    """Body lines of export files held as a table of lines.

    `ticket_lines` has one row per physical line: `source_file`, `line_no`
    (1-based within the file) and `line`. Line 1 of each file is its header
    and is dropped, as are empty lines; a line of spaces is kept. The text is
    untouched. A filter only, so it streams through without a shuffle.
    """
    return ticket_lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "source_file", "line_no", "line"
    )


def place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of every block of a file from 0, as `place`.

    A task reads whole blocks, each from its first line to its last, so a line's
    place needs neither a shuffle nor its neighbours' text.
    """
    last, held = None, 0
    for batch in batches:
        if not len(batch):
            continue
        file, block = batch["source_file"], batch["block"]
        turns = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        first = np.flatnonzero(np.append(True, turns.to_numpy(zero_copy_only=False)))
        runs = np.diff(np.append(first, len(batch)))
        place = np.arange(len(batch)) - np.repeat(first, runs)
        if (file[0].as_py(), block[0].as_py()) == last:
            place[: runs[0]] += held
        last, held = (file[-1].as_py(), block[-1].as_py()), int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([file, block, pa.array(place), batch["line"]], ["source_file", "block", "place", "line"])


def _blocks(text: DataFrame) -> DataFrame:
    """Lines of text files with the block that they were read from, named by its first byte."""
    return text.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def _body(text: DataFrame) -> DataFrame:
    placed = _blocks(text).mapInArrow(place_lines, "source_file string, block long, place long, line string")
    return placed.where(((F.col("block") != 0) | (F.col("place") != 0)) & (F.col("line") != ""))


def read_export_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Body lines of CSV export files as they land in `folder`, as a stream.

    Each new file is read once, with the same rules as `read_export_files`
    (header dropped, lines unsplit, no numbers); the consuming query's checkpoint
    records which files it has read.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _body(reader.text(folder)).select("source_file", F.lit(None).cast("bigint").alias("line_no"), "line")


def read_export_files(spark: SparkSession, paths: str | list[str], numbered: bool = False) -> DataFrame:
    """Body lines of CSV export files, read as whole unsplit lines.

    The first line of every file is its header, whatever it holds, and is
    dropped, as are empty lines; a line of spaces is kept. Each line comes back
    exactly as written, quotes and trailing commas included. Files are split
    across tasks like any text input. Columns: `source_file`, `line_no` and `line`.

    With `numbered`, `line_no` is the line's number in its file, from 1, however
    the file was split: the files are first read once to count the lines of every
    block. Otherwise it is NULL.
    """
    body = _body(spark.read.text(paths))
    if not numbered:
        return body.select("source_file", F.lit(None).cast("bigint").alias("line_no"), "line")
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = _blocks(spark.read.text(paths)).groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("lines"))
    folder = work_folder(spark, "block-starts")
    counts.select("source_file", "block", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before")).write.parquet(folder)
    # Stored, so that Spark knows the size of this small table and need not shuffle the lines.
    numbers = body.join(spark.read.parquet(folder), ["source_file", "block"], "left")
    moved = F.raise_error(F.lit("the files were split anew while they were read; read them again"))
    line_no = F.when(F.col("before").isNull(), moved.cast("bigint")).otherwise(F.col("before") + F.col("place") + 1)
    return numbers.select("source_file", line_no.alias("line_no"), "line")
