"""Quality scores: a kernel classifier over plain document statistics.

A dozen statistics describe a text's shape: how much of it is letters, capitals
or symbols, how often words and lines repeat, how long they are. Random Fourier
features turn ridge regression on them into an approximate Gaussian-kernel
machine. Its normal equations are sums over rows, so every partition adds up
its own part. Isotonic calibration turns the ridge output into a probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.learning import SAMPLE_TASKS, fold, isotonic, labelled_sample
from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Labelled documents per label value that a model is fitted on, at most.
SAMPLE_PER_LABEL = 8_000
FOURIER_FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Documents with at least this probability of being good pass.
GOOD = 0.7


@cache
def _kinds() -> np.ndarray:
    """Per code point of the basic plane: 0 other, 1 lower letter, 2 capital, 3 digit, 4 space, 5 symbol."""
    kinds = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        category = unicodedata.category(chr(code))
        if chr(code).isspace():
            kinds[code] = 4
        elif category[0] == "L":
            kinds[code] = 2 if category == "Lu" else 1
        elif category[0] == "N":
            kinds[code] = 3
        elif category[0] in "PS":
            kinds[code] = 5
    return kinds


def statistics(text: str) -> list[float]:
    """Describe the shape of a text; an empty one gives all zeros."""
    words = text.split()
    if not words:
        return [0.0] * 12
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.bincount(_kinds()[np.minimum(codes, 0xFFFF)], minlength=6) / len(codes)
    n, distinct = len(words), len(set(words))
    pairs = len(set(zip(words, words[1:]))) / max(n - 1, 1)
    same = sum(map(str.__eq__, words, words[1:])) / n
    lines = text.split("\n")
    plain = sum(map(str.isalpha, words)) / n
    return [
        np.log1p(n), len(codes) / n, *kinds[1:].tolist(), np.log(distinct) / np.log(n + 1), pairs, same,
        len(set(lines)) / len(lines), plain,
    ]


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics of every text as an array column `x`, beside the columns `keep`."""
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py() or "") for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), x], [*keep, "x"])

    return docs.select(*keep, "text").mapInArrow(describe, f"{kinds}, x array<double>")


@dataclass
class KernelScorer:
    """A fitted model; all arrays have a fixed size."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of statistics."""
        return np.interp(self.features(x) @ self.weights, *self.steps)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return x, batch["label"].to_numpy(zero_copy_only=False).astype(float)


def fit_scorer(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> KernelScorer | None:
    """Fit on a sample of labelled texts (`labels`: doc_id, label 0 or 1); None without labels.

    A quarter of the sample is kept for calibration.
    """
    sample = stored(text_statistics(labelled_sample(docs, labels, per_label), ["doc_id", "label"]), "quality-sample")
    moments = sample.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).orderBy("i").collect()
    if not moments:
        return None
    random = np.random.default_rng(7)
    model = KernelScorer(
        np.array([m[1] for m in moments]),
        np.array([m[2] or 1.0 for m in moments]),
        random.normal(size=(len(moments), FOURIER_FEATURES)) / KERNEL_WIDTH,
        random.uniform(0, 2 * np.pi, FOURIER_FEATURES),
        np.zeros(FOURIER_FEATURES + 1),
        (np.array([0.0]), np.array([0.5])),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            x, y = _arrays(batch)
            z = model.features(x)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    calibrates = fold(F.col("doc_id"), 20) % 5 == 0
    parts = sample.where(~calibrates).coalesce(SAMPLE_TASKS).mapInArrow(sums, "part binary").collect()  # one small matrix per task
    total = sum(np.frombuffer(r["part"]).reshape(FOURIER_FEATURES + 1, -1) for r in parts)
    rows = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(rows, 1) / FOURIER_FEATURES * np.eye(FOURIER_FEATURES + 1), total[:, -1])
    held = sample.where(calibrates).select("x", "label").toArrow()
    if held.num_rows:
        x = np.array(held["x"].to_pylist())
        model.steps = isotonic(model.features(x) @ model.weights, held["label"].to_numpy().astype(float))
    else:
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_quality(docs: DataFrame, model: KernelScorer | None) -> DataFrame:
    """One row per row of `docs`: doc_id, score. Null texts score as empty ones.

    Without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py() or "") for t in batch["text"]]).reshape(len(batch), -1)
            scores = model.score(x) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def training_labels(labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """The quality labels outside the fold that is held out for evaluation."""
    return labels.where(fold(F.col("doc_id"), folds) != held).select("doc_id", F.col("quality").alias("label"))


def without_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that score below GOOD; all columns stay and no row moves."""
    model = fit_scorer(docs, training_labels(labels))
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.array([statistics(t.as_py() or "") for t in batch["text"]])
                yield batch.filter(pa.array(model.score(x) >= GOOD))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Learn from the labels outside fold `held` and score every document.

    Returns doc_id, held_out, score and predicted.
    """
    return score_quality(docs, fit_scorer(docs, training_labels(labels, folds, held))).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
