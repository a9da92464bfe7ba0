"""Whitening against a direct eigenvalue solution. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ticketflow.llm.whitening import inertia, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x int"


def whole(vector):
    return [math.floor(64 * np.float32(c).item()) + 1_000_000 for c in vector]


def test_whitened_components_match_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 12)) * np.linspace(5, 0.5, 12)).astype(np.float32).tolist()
    rows = [(i, v, 0) for i, v in enumerate(base)] + [(7, base[7], 1)]
    odd = [None, [None] + base[0][1:], [math.nan] + base[0][1:], [math.inf] + base[0][1:], [], base[0][:5]]
    vectors = spark.createDataFrame(rows + [(900 + i, v, 0) for i, v in enumerate(odd)], SCHEMA).repartition(3)
    got = whiten(vectors, 8).collect()

    x = [whole(v) for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, axes = (a[..., ::-1][..., :8] for a in np.linalg.eigh(covariance))
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for (i, _, _), v in zip(rows, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    want = dict(zip([r[0] for r in rows], centred @ axes / np.sqrt(values)))
    signs = {r.component: np.sign(r.whitened * want[0][r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        k = r.component - 1
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id][k], abs=1e-9)
        assert r.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)


def test_tables_without_variance_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert whiten(vectors).count() == whiten(vectors.limit(1)).count() == whiten(vectors.limit(0)).count() == 0
    line = whiten(vectors.unionByName(spark.createDataFrame([(3, [5.0, 2.0], 0)], SCHEMA))).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_very_large_entries_stay_exact_or_have_no_deviation(spark):
    vectors = spark.createDataFrame([(1, [1e30, 0.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 0.0], 0)], SCHEMA)
    assert {(r.vec_id, r.deviation) for r in whiten(vectors).collect()} == {(1, None), (2, None), (3, None)}


@pytest.mark.parametrize("spectrum", [[3.0] * 20 + [1.0] * 30, np.logspace(3, -6, 40), [1.0, 0.0, 0.0], [0.0, 0.0], 5 + np.arange(30) * 1e-7])
def test_contours_find_every_eigenvalue(spectrum):
    values = np.sort(np.array(spectrum, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_components(matrix)
    want = values[values > 1e-12 * values[0]][:32]
    assert np.allclose(found, want, atol=1e-12 * max(values[0], 1), rtol=0)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-11 * max(values[0], 1)) and np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    for at in (0.5, 2.0, 100.0):
        assert inertia(matrix, at) == np.count_nonzero(values > at)
