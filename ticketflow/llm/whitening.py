"""Whitened embeddings from contour integrals over the covariance spectrum.

Whitening turns vectors so that their components are uncorrelated and have unit
variance. The components are the leading eigenvectors of the covariance. They are
found interval by interval: a contour in the complex plane around an interval is
replaced by a few quadrature points, and solving shifted systems there projects
random vectors onto the eigenvectors inside. A Rayleigh-Ritz step then separates
these. Inertia counts say how many eigenvalues an interval holds, so that none is
missed.

Spark sums the covariance and applies the components; only the covariance, whose
size depends on the length of a vector alone, is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Components that are kept.
COMPONENTS = 32
#: Steps per unit that entries are rounded down to, and what is added to them.
STEPS, SHIFT = 64, 1_000_000
#: Eigenvalues that an interval holds at most, unless they cannot be told apart.
PER_INTERVAL = 8
#: Quadrature points on the upper half of a contour.
POINTS = 8
#: Eigenvalues below this share of the largest are rounding errors: no variance.
NO_VARIANCE = 1e-12
#: Larger entries are cut here, so that whole numbers stay exact.
LARGEST = 2.0**52


def inertia(matrix: np.ndarray, at: float) -> int:
    """The number of eigenvalues above `at`, from the signs of the pivots of an elimination."""
    rest = matrix - at * np.eye(len(matrix))
    least = np.finfo(float).eps * (np.abs(matrix).max() + abs(at))
    above = 0
    for i in range(len(rest)):
        pivot = rest[i, i] if abs(rest[i, i]) > least else -least
        above += pivot > 0
        column = rest[i + 1 :, i]
        rest[i + 1 :, i + 1 :] -= np.outer(column, column / pivot)
    return above


def split_spectrum(matrix: np.ndarray, wanted: int, per_interval: int = PER_INTERVAL) -> list[tuple[float, float, int]]:
    """Disjoint intervals (low, high, eigenvalues) from the top that hold the `wanted` largest eigenvalues."""
    top = np.abs(matrix).sum(axis=1).max() * 1.01  # no eigenvalue lies above
    waiting, found, held = [(-top * 1e-3, top, len(matrix))], [], 0
    while waiting and held < wanted:
        low, high, count = waiting.pop()
        if count > per_interval and high - low > 1e-10 * top:
            middle = (low + high) / 2
            above = inertia(matrix, middle) - held
            waiting += [(low, middle, count - above), (middle, high, above)]
        elif count:
            found.append((low, high, count))
            held += count
    return found


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues in an interval, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    size = min(n, count + max(count // 2, 4))
    basis = np.random.default_rng(11).normal(size=(n, size))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (1 - nodes)
    centre, radius = (low + high) / 2, (high - low) / 2
    scale = np.abs(matrix).max()
    for _ in range(40):
        projected = np.zeros((n, size))
        for angle, weight in zip(angles, weights):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + turn) * np.eye(n) - matrix, basis.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        # Eigenvalues at an end of the interval may fall outside by rounding.
        nearest = np.argsort(np.abs(values - centre), kind="stable")[:count]
        nearest = nearest[np.argsort(-values[nearest], kind="stable")]
        error = np.abs(matrix @ basis[:, nearest] - basis[:, nearest] * values[nearest]).max()
        if error <= 1e-14 * n * scale:
            break
    return values[nearest], basis[:, nearest]


def leading_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their eigenvectors as columns; those without variance are left out."""
    found = [inside(matrix, *interval) for interval in split_spectrum(matrix, wanted)] if matrix.any() else []
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([f[0] for f in found]), np.hstack([f[1] for f in found])
    vectors, mixing = np.linalg.qr(vectors)  # intervals are solved apart; this removes what is left between them
    vectors = vectors * np.sign(np.diag(mixing))
    kept = np.flatnonzero(values > NO_VARIANCE * values[0])[:wanted]
    return values[kept], vectors[:, kept]


def _rows(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims)


def _symmetric_sum(rows: DataFrame, dims: int, centre: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The sum over all rows of y y', where y is the centred row, turned to components with `turn`."""
    size = dims if turn is None else turn.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = _rows(batch, dims) - centre
            y = y if turn is None else y @ turn
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["at", "part"])

    sums = rows.select("x").mapInArrow(products, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).toArrow()
    whole = np.zeros((size, size))
    if len(sums):
        at = sums["at"].to_numpy()
        whole[upper[0][at], upper[1][at]] = sums["total"].to_numpy()
    return whole + np.triu(whole, 1).T


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vectors have values throughout, with the entries as whole numbers: vec_id, x.

    Of vectors of several lengths those of the most frequent length are kept, the
    longer one if two are as frequent.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    cut = F.transform(entries, lambda c: F.greatest(F.least(F.floor(c * STEPS), F.lit(int(LARGEST))), F.lit(-int(LARGEST))) + SHIFT)
    rows = stored(vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", cut.alias("x")), "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all usable rows of `vectors` (vec_id, embedding).

    Returns vec_id, component, n, deviation, whitened, explained and
    identity_error, the largest entry by which the covariance of the result
    differs from the identity. Vectors that are null or hold nulls or values that
    are not finite are left out, and so are components without variance: equal
    vectors, a single one or an empty table give no rows. Repeated rows count
    each time. `deviation` is null where it does not fit 64 bits.
    """
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = usable_vectors(vectors)
    totals = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    totals = totals.orderBy("i").collect()  # one row per dimension
    if not totals:
        return vectors.sparkSession.createDataFrame([], out)
    n, sums = totals[0].n, [int(t.s) for t in totals]
    dims, mean = len(sums), np.array([s / n for s in sums])
    covariance = _symmetric_sum(rows, dims, mean) / n
    values, axes = leading_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], out)
    turn = axes / np.sqrt(values)
    error = float(np.abs(_symmetric_sum(rows, dims, mean, turn) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for whole in batches:
            for at in range(0, len(whole), 2_000):
                batch = whole.slice(at, 2_000)
                x = _rows(batch, dims)
                far = np.square((x - mean) * float(n)).sum(axis=1) > 2.0**62
                if far.any() or max(map(abs, sums)) >= 2**62 or np.abs(x).max() * float(n) >= 2.0**62:
                    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
                    exact = [d if d < 2**63 else None for d in exact]
                else:
                    exact = np.square(x * n - np.array(sums)).sum(axis=1).tolist()
                deviation = pa.array(exact, pa.int64()).take(pa.array(np.repeat(np.arange(len(batch)), k)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(pa.array(np.repeat(np.arange(len(batch)), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                        pa.array(np.full(len(batch) * k, n)),
                        deviation,
                        pa.array(((x - mean) @ turn).ravel()),
                        pa.array(np.tile(explained, len(batch))),
                        pa.array(np.full(len(batch) * k, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whiten(table(spark, folder, "embeddings"))
