"""Toxicity: a linear classifier over character n-grams with naive Bayes scaling.

An n-gram counts once per text, scaled by the logarithm of how much more often
it occurs in toxic texts than in others. Logistic regression then learns how
far to trust each. N-grams are hashed into a table of fixed size, so the model
does not grow with the corpus, and few n-grams matter: those whose ratio is
clear are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.learning import SAMPLE_TASKS, fold, labelled_sample
from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Labelled documents per label value that a model is fitted on, at most.
SAMPLE_PER_LABEL = 4_000
LENGTHS = (4, 5, 6, 7)
TABLE_BITS = 20
#: N-grams kept by the model, those with the clearest ratio first.
KEPT = 20_000
#: Texts are hashed in slices of about so many bytes.
SLICE = 1 << 21
TOXIC = 0.7


def slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join texts into byte arrays of bounded size, with the number of the text of each byte.

    Texts are lower-cased and set apart by more spaces than any n-gram has. A
    longer text comes in overlapping parts, which together hold all its n-grams.
    """
    gap, overlap = " " * max(LENGTHS), max(LENGTHS) - 1
    waiting, size = [], 0

    def joined(parts: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.array([i for i, _ in parts], np.int32), [len(p) for _, p in parts])
        return np.frombuffer(b"".join(p for _, p in parts), np.uint8), owner

    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), SLICE):
            ends = at + SLICE >= len(text)
            part = text[at : at + SLICE + (0 if ends else overlap)].lower()
            part = f"{'' if at else gap}{part}{gap if ends else ''}".replace("\n", " ").encode("utf-8", "replace")
            if len(text) > SLICE:
                yield joined([(i, part)])
                continue
            waiting.append((i, part))
            size += len(part)
            if size >= SLICE:
                yield joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield joined(waiting)


def ngram_slots(data: np.ndarray) -> Iterator[np.ndarray]:
    """The table slots of all n-grams of each length, by their first byte."""
    hashed = data.astype(np.uint32)
    for n in range(2, max(LENGTHS) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + data[n - 1 :]
        if n in LENGTHS:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield mixed >> np.uint32(32 - TABLE_BITS)


def found_slots(texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs among the slots that `wanted` marks."""
    pairs = []
    for data, owner in slices(texts):
        for slots in ngram_slots(data):
            at = np.flatnonzero(wanted[slots])
            pairs.append(np.unique(owner[at].astype(np.int64) << TABLE_BITS | slots[at]))
    joined = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return joined >> TABLE_BITS, joined & ((1 << TABLE_BITS) - 1)


@dataclass
class NgramScorer:
    """A fitted model: a weight per table slot, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for every text."""
        owner, slot = found_slots(texts, self.weights != 0)
        total = np.bincount(owner, self.weights[slot], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch["text"].to_pylist()]


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Per table slot, how much likelier it occurs in texts of label 1, as a logarithm.

    Every task counts its own texts; the driver adds up one table per task, of
    which there are SAMPLE_TASKS at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << TABLE_BITS), np.int32)
        rows = np.zeros(2, np.int64)
        everything = np.ones(1 << TABLE_BITS, bool)
        for batch in batches:
            texts, labels = _texts(batch), batch["label"].to_numpy(zero_copy_only=False).astype(int)
            for at in range(0, len(texts), 200):
                owner, slot = found_slots(texts[at : at + 200], everything)
                for label in (0, 1):
                    total[label] += np.bincount(slot[labels[at + owner] == label], minlength=1 << TABLE_BITS).astype(np.int32)
            rows += np.bincount(labels, minlength=2)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([rows.tobytes()])], ["counts", "rows"])

    parts = sample.coalesce(SAMPLE_TASKS).mapInArrow(count, "counts binary, rows binary").collect()
    counts = sum(np.frombuffer(p["counts"], np.int32).reshape(2, -1) for p in parts)
    rows = sum(np.frombuffer(p["rows"], np.int64) for p in parts)
    ratios = np.log((counts[1] + 1) / (rows[1] + 2)) - np.log((counts[0] + 1) / (rows[0] + 2))
    clear = np.abs(ratios) * np.sqrt(counts.sum(axis=0))
    clear[counts.sum(axis=0) < 4] = 0
    if KEPT < len(clear):
        ratios = np.where(clear >= max(np.partition(clear, -KEPT)[-KEPT], 1e-9), ratios, 0)
    return ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, rounds: int = 300) -> NgramScorer | None:
    """Fit on a sample of labelled texts (`labels`: doc_id, label 0 or 1); None unless both labels occur."""
    sample = stored(labelled_sample(docs, labels, per_label), "toxicity-sample")
    if sample.select("label").distinct().count() < 2:
        return None
    ratios = log_count_ratios(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, slot = found_slots(_texts(batch), ratios != 0)
            ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["label"].cast(pa.int32()), pa.ListArray.from_arrays(ends, slot.astype(np.int32))], ["label", "slots"]
            )

    rows = sample.mapInArrow(features, "label int, slots array<int>").toArrow().combine_chunks()  # KEPT slots a row at most
    y = rows["label"].to_numpy().astype(float)
    lists = rows["slots"].combine_chunks()
    slot = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    x = ratios[slot]
    slots, column = np.unique(slot, return_inverse=True)
    weight, bias, step = np.full(len(slots), 0.05), 0.0, np.full(len(slots) + 1, 1e-8)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())  # both labels weigh the same, however few texts have one
    for _ in range(rounds):  # logistic regression with steps scaled by past gradients
        p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weight[column] * x, len(y)) + bias, -30, 30)))
        error = (p - y) * share
        gradient = np.append(np.bincount(column, error[owner] * x, len(slots)) + 1e-5 * weight, error.sum())
        step += gradient**2
        change = 0.1 * gradient / np.sqrt(step)
        weight, bias = weight - change[:-1], bias - change[-1]
    weights = np.zeros(1 << TABLE_BITS)
    weights[slots] = weight * ratios[slots]
    return NgramScorer(weights, bias)


def score_toxicity(docs: DataFrame, model: NgramScorer | None) -> DataFrame:
    """One row per row of `docs`: doc_id, score. Without a model every score is 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_texts(batch)) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """Learn from the labels outside fold `held` and score every document.

    Returns doc_id, held_out, score and predicted. Null texts score as empty.
    """
    known = labels.where(fold(F.col("doc_id"), folds) != held).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, fit_toxicity(docs, known)).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
