"""Bounded training samples, and small pieces of model fitting they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that read a training sample, however many files it came from.
SAMPLE_TASKS = 6


def fold(doc_id: F.Column, folds: int) -> F.Column:
    """A fixed fold of every document, from the digits of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most `most` labelled documents per label value.

    `labels` has doc_id and label; rows without a label are left out, and the
    smallest label counts where an id has several. The choice follows a hash of
    the id, so it is the same in every run. Only the sample is broadcast.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    by_label = []
    for value in sorted(r["label"] for r in known.select("label").distinct().collect()):
        rows = known.where(F.col("label") == F.lit(value))
        by_label.append(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    if not by_label:
        return docs.select("doc_id", "text", F.lit(None).alias("label")).limit(0)
    chosen = by_label[0]
    for more in by_label[1:]:
        chosen = chosen.unionByName(more)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(SAMPLE_TASKS, "doc_id")


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function from scores to label rates that fits best.

    Returns the mean score and the label rate of every step, for interpolation.
    """
    order = np.argsort(scores, kind="stable")
    steps: list[list[float]] = []  # sum of labels, count, sum of scores
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        steps.append([label, 1.0, score])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    total = np.array(steps)
    return total[:, 2] / total[:, 1], total[:, 0] / total[:, 1]
