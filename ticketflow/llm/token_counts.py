"""Token counts of documents, with a lasting cache keyed by content and tokenizer.

A count depends only on a text and on the vocabulary, so it is stored once
under the digests of both. Counting a table encodes only the distinct texts
that the cache lacks, appends them, and reads every document's count from the
cache. Copies, later snapshots of a crawl and re-runs cost no encoding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import stored
from ticketflow.llm.tokenizing import spaced_tokens, tokenizer_file
from ticketflow.session import path_exists, table, work_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
#: Documents above this many tokens do not fit the context they are meant for.
TOKEN_LIMIT = 1024


def normalised(text: F.Column) -> F.Column:
    """The text that is counted: a null text counts as empty, all else as it is."""
    return F.coalesce(text, F.lit(""))


def content_digest(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(normalised(text), 256))


def tokenizer_digest(path: str) -> str:
    """Names a vocabulary by its content, so a changed file starts afresh."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def add_missing_counts(texts: DataFrame, tokenizer: str, cache: str) -> None:
    """Encode the distinct texts whose counts `cache` lacks, and append them.

    `texts` has one column, `text`. One job may append to a cache at a time;
    a failed job appends nothing.
    """
    spark, version = texts.sparkSession, tokenizer_digest(tokenizer)
    wanted = texts.select(content_digest(F.col("text")).alias("digest"), normalised(F.col("text")).alias("text"))
    missing = wanted.distinct()
    if path_exists(spark, cache):
        missing = missing.join(cached_counts(spark, tokenizer, cache), "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = spaced_tokens(tokenizer)
        for batch in batches:
            counts = [len(tokens.encode(text.as_py())) // 4 for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), batch["digest"], pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)


def cached_counts(spark: SparkSession, tokenizer: str, cache: str) -> DataFrame:
    """The stored counts of one vocabulary: digest, n_tokens."""
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    return counts.where(F.col("tokenizer") == tokenizer_digest(tokenizer)).select("digest", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_tokens, over_limit.

    `docs` has doc_id and text; other columns are ignored. A null or empty text
    has 0 bytes and 0 tokens; repeated rows are all returned. `tokenizer` is a
    vocabulary file present on every node, `cache` a shared folder.
    """
    add_missing_counts(docs.select("text"), tokenizer, cache)
    keyed = docs.select(
        "doc_id",
        F.octet_length(normalised(F.col("text"))).cast("long").alias("n_bytes"),
        content_digest(F.col("text")).alias("digest"),
    )
    return keyed.join(cached_counts(docs.sparkSession, tokenizer, cache), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, from a cache that this run starts."""
    return count_tokens(
        table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        work_folder(spark, "token-counts"),
    )


#: Longest runs of characters without the Unicode property White_Space.
WORD = r"[^\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def count_words(docs: DataFrame, cache: str, word: str = WORD) -> DataFrame:
    """Count the tokens of every text where a token is what the pattern `word` matches.

    Returns one row per row of `docs` (doc_id, text): doc_id, tokens, and
    from_cache, which tells whether an earlier run over the same `cache` had
    counted the same text, under whatever id. Other texts are counted once and
    added to the cache. A null text has null tokens.
    """
    spark, version = docs.sparkSession, hashlib.sha256(word.encode()).hexdigest()
    texts = docs.where("text IS NOT NULL").select(content_digest(F.col("text")).alias("digest"), "text").distinct()
    known = spark.createDataFrame([], CACHE_SCHEMA)
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    tokens = F.coalesce("n_tokens", F.regexp_count("text", F.lit(word)).cast("long")).alias("tokens")
    counts = stored(texts.join(known, "digest", "left").select("digest", tokens, F.col("n_tokens").isNotNull().alias("from_cache")), "word-counts")
    new = counts.where("NOT from_cache").select(F.lit(version).alias("tokenizer"), "digest", F.col("tokens").alias("n_tokens"))
    new.write.mode("append").parquet(cache)
    keyed = docs.select("doc_id", F.when(F.col("text").isNotNull(), content_digest(F.col("text"))).alias("digest"))
    return keyed.join(counts, "digest", "left").select("doc_id", "tokens", F.coalesce("from_cache", F.lit(False)).alias("from_cache"))


def recounted_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the second delivery of documents, reusing those of the first."""
    deliveries, cache = table(spark, folder, "document_deliveries"), work_folder(spark, "word-counts-cache")
    count_words(deliveries.where("delivery = 1"), cache)
    return count_words(deliveries.where("delivery = 2"), cache)
