"""Benchmark leaks found with spaced seeds.

A seed reads five of up to nine neighbouring words through a mask that ignores some of them,
so a passage is still found where a word was replaced, as long as one mask
skips it. Seeds of the benchmark and of the corpus meet in a join; around every
hit the aligned words are compared, and a leak is a stretch where most agree.
An item too short for that is found by one seed over all its words.

Only DataFrame functions are used. The benchmark travels to the documents, so
no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import stored
from ticketflow.operators.materialize import select_once
from ticketflow.session import table

#: Positions that each mask reads. Wherever the replaced words of a leak stand, one of the masks fits between them.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8), (0, 4, 5, 6, 7))
#: Neighbouring words that the shortest mask reaches over.
SPAN = min(mask[-1] for mask in MASKS) + 1
#: A leak agrees in SHARED of WINDOW aligned words, or in the same share of a shorter item.
WINDOW, SHARED = 15, 12
#: Items of fewer words leak only word for word; with one replaced, too many other sentences would match.
SHORT = 10
#: A character of a script written without spaces, and its marks. The range spares most texts the look-up of scripts.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]\p{M}*"
#: Seeds broadcast at once; a larger benchmark is matched in several parts.
SEEDS_PER_PART = 1_000_000
#: Words of an item for which documents are dropped, at least.
LEAST_WORDS = 8


def words_of(text: F.Column) -> F.Column:
    """Runs of letters, their marks and digits in lower case; the first and the last may be empty.

    In scripts without spaces every character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.split(spaced, r"[^\p{L}\p{M}\p{N}][^\p{L}\p{N}]*")


def with_seeds(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per position `at` of `words` and mask, and per run of `lengths` words from there, with its hashed `seed`.

    What does not fit before the end has no seed.
    """
    left = F.size("words") - F.col("at")
    placed = rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - min([SPAN, *lengths]))))
    seeds = [F.when(left > mask[-1], F.xxhash64(F.lit(m), *(F.get("words", F.col("at") + i) for i in mask))) for m, mask in enumerate(MASKS)]
    runs = [F.when(left >= n, F.xxhash64(F.slice("words", F.col("at") + 1, n))) for n in lengths]
    return placed.withColumn("seed", F.explode(F.array(*seeds, *runs)))


def agreement() -> F.Column:
    """The most words that agree in any window around a hit, of `window` aligned words.

    Reads `near` (the document's words from position `near_from`), `item_words`,
    and the positions `at` and `item_at` of the seed.
    """
    return F.expr(f"""
        aggregate(
          sequence(greatest(0, item_at + least({SPAN}, window) - window), least(item_at, size(item_words) - window)), 0,
          (best, first) -> greatest(best, size(filter(sequence(0, window - 1), k ->
            at - item_at + first + k >= near_from
            AND get(near, at - item_at + first + k - near_from) = get(item_words, first + k)))))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The leaked items in every document: doc_id, item_id, shared_words.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are
    ignored. Documents without a leak give no row. Repeated rows of a document
    or an item give one. Null and empty texts leak nothing. Items of fewer than
    ten words leak wherever all their words stand in a row, even a single one.
    """
    items = stored(
        benchmark.select("item_id", F.array_remove(words_of(F.col("text")), "").alias("words")).where(F.size("words") > 0),
        "benchmark-words",
    )
    n = F.size("words")
    seeds, lengths = items.agg(F.sum(n * len(MASKS)), F.collect_set(F.when(n < SHORT, n))).first()
    parts = (seeds or 0) // SEEDS_PER_PART + 1
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part)
        hits = _hits(docs, chosen, sorted(lengths))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("shared_words").alias("shared_words"))


def _hits(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Verified hits of some items whose seeds fit a broadcast; `lengths` holds the numbers of words of short items."""
    long = with_seeds(items.where(F.size("words") >= SHORT), [])
    short = items.where(F.size("words") < SHORT).select("*", F.lit(0).alias("at"), F.xxhash64("words").alias("seed"))
    item_seeds = long.unionByName(short).select("seed", "item_id", F.col("words").alias("item_words"), F.col("at").alias("item_at"))
    known = item_seeds.select("seed").distinct()
    margin = WINDOW - SPAN
    near_from = F.greatest(F.col("at") - margin, F.lit(0))
    hits = (
        with_seeds(select_once(docs, F.col("doc_id"), words_of(F.col("text")).alias("words")).where(F.size("words") >= min([SPAN, *lengths])), lengths)
        .join(F.broadcast(known), "seed")  # at most SEEDS_PER_PART numbers
        .select("doc_id", "seed", "at", near_from.alias("near_from"), F.slice("words", near_from + 1, margin + WINDOW).alias("near"))
    )
    window = F.least(F.lit(WINDOW), F.size("item_words"))
    return (
        hits.join(item_seeds, "seed")
        .withColumn("window", window)
        .withColumn("shared_words", agreement())
        .where(F.col("shared_words") * WINDOW >= F.col("window") * F.when(F.col("window") < SHORT, WINDOW).otherwise(SHARED))
        .select("doc_id", "item_id", "shared_words")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Drop the documents that leak an item; all columns and other rows stay.

    Items of fewer than `least_words` words say too little to drop a document for.
    """
    benchmark = benchmark.where(F.size(F.array_remove(words_of(F.col("text")), "")) >= least_words)
    leaking = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct(), "leaking")
    return docs.join(leaking, F.col("doc_id") == F.col("leaking_id"), "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document leaks."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
