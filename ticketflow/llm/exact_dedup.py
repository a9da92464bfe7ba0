"""Exact duplicates found by naming blocks of text with integers.

Every text is cut into blocks of a fixed size. Distinct blocks are sorted and
numbered, so equal blocks, and only those, share a name. Then adjacent names
are paired and distinct pairs numbered in turn, until every document is left
with a single name. Two documents have the same name after the same number of
steps exactly when their texts are equal: no hash is trusted on the way.

Only DataFrame functions are used. Texts cross the network once, to compare
blocks; everything after that moves integers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Bytes in a block. Most documents are one block.
BLOCK = 4096
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: F.Column) -> F.Column:
    """Null as empty, and A to Z in lower case; other letters stay as they are."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def blocks_of(text: F.Column, size: int) -> F.Column:
    """The text's bytes as an array of blocks; an empty text is one empty block."""
    data = text.cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))


def number_distinct(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sort the distinct values of `keys` and give each an integer `name`."""
    names = rows.select(*keys).distinct().orderBy(*keys).withColumn("name", F.monotonically_increasing_id())
    return stored(names, "names")


def cut_into_blocks(docs: DataFrame, size: int, key: Callable[[F.Column], F.Column]) -> DataFrame:
    """Store one row per block: row, doc_id, text_sha256, n (blocks of the row), at, key, tie.

    Blocks travel as integer keys. A first pass compares all distinct blocks by
    content; should two of them share a key, the blocks with that key carry
    their content as `tie`, so (key, tie) always means one content.
    """
    text = normalised(F.col("text"))
    contents = docs.select(F.explode(blocks_of(text, size)).alias("block"))
    distinct = contents.select(key(F.col("block")).alias("key"), "block").distinct()
    shared = stored(distinct.groupBy("key").count().where("count > 1").select("key"), "shared-keys")

    rows = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
        .select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), blocks_of(F.col("text"), size).alias("blocks"))
        .select("row", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "block"))
        .withColumn("key", key(F.col("block")).cast("long"))
    )
    if shared.isEmpty():
        rows = rows.withColumn("tie", F.lit(b""))
    else:
        known = shared.select(F.col("key").cast("long").alias("key"), F.lit(True).alias("is_shared"))
        rows = rows.join(known, "key", "left").withColumn("tie", F.when(F.col("is_shared"), F.col("block")).otherwise(F.lit(b"")))
    return stored(rows.select("row", "doc_id", "text_sha256", "n", "at", "key", "tie"), "blocks")


def name_texts(blocks: DataFrame) -> DataFrame:
    """Reduce each row's blocks to one identity: row, doc_id, text_sha256, level, name.

    Rows are equal in (level, name) exactly when their texts are equal.
    """
    columns = ["row", "doc_id", "text_sha256", "n", "at"]
    keys = ["key", "tie"]
    named = stored(blocks.join(number_distinct(blocks, keys), keys).select(*columns, "name"), "named-blocks")
    most = blocks.agg(F.max("n")).first()[0] or 1
    level, done = 0, [named.where("n = 1").withColumn("level", F.lit(0))]
    while most > 1:
        level, most = level + 1, -(-most // 2)
        odd = F.col("at") % 2 == 1
        pairs = named.where("n > 1").groupBy("row", "doc_id", "text_sha256", "n", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),  # -1: nothing follows
        )
        names = number_distinct(pairs, ["left", "right"])
        joined = pairs.join(names, ["left", "right"]).withColumn("n", F.ceil(F.col("n") / 2).cast("int"))
        named = stored(joined.select(*columns, "name"), "named-pairs")
        done.append(named.where("n = 1").withColumn("level", F.lit(level)))
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole.drop("n", "at")


def exact_groups(docs: DataFrame, size: int = BLOCK, key: Callable[[F.Column], F.Column] = F.xxhash64) -> DataFrame:
    """Group documents of equal text: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Of each group the row with the largest doc_id stays; of rows that
    repeat a doc_id too, one. Columns other than doc_id and text are ignored.
    """
    named = name_texts(cut_into_blocks(docs, size, key))
    last = F.max(F.struct("doc_id", "row"))
    groups = stored(named.groupBy("level", "name").agg(last.alias("last"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def document_exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-duplicate group of every document."""
    return exact_groups(table(spark, folder, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """Drop all but one document of every group of equal texts; all columns stay.

    Rows are told apart by doc_id and text, so an id that repeats with another text
    is another document. Rows that repeat a doc_id with the same text count as
    copies of each other.
    """
    groups = exact_groups(docs)
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_text"))
    again = groups.where("NOT kept AND doc_id <=> keep_id")
    marked = docs.withColumn("kept_text", F.unhex(F.sha2(normalised(F.col("text")), 256)))
    if not again.isEmpty():
        marked = marked.dropDuplicates(["doc_id", "kept_text"])
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (marked["kept_text"] == kept["kept_text"])
    return marked.join(kept, same, "left_semi").select(*docs.columns)
