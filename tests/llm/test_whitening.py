"""Whitening against exact sums and a full eigenvalue solver, also with eigenvalues that nearly agree."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyline.llm.whitening import refined_eigenvectors, whitened_embeddings


def with_eigenvalues(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q, (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 20), np.geomspace(1e6, 1e-3, 30), np.array([3.0, 3 - 1e-6, 3 - 2e-6, 1, 0.5]),
    np.array([2, 2 - 1e-9, 1, 1 - 1e-8, 1 - 2e-8, 0.1]), np.array([1.0, 1, 1, 0, 0]), np.zeros(4), np.array([7.0])])
def test_eigenvectors_reach_double_precision(values):
    _, matrix = with_eigenvalues(values)
    found, vectors = refined_eigenvectors(matrix)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - values).max() <= 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 3e-15 * scale


def test_close_eigenvalues_get_their_own_vectors():
    # A diagonal matrix has exact eigenvectors, however close its eigenvalues are.
    found = refined_eigenvectors(np.diag([1.0, 1 + 1e-10, 1 + 3e-10, 0.5]))[1]
    assert np.abs(np.abs(found) - np.eye(4)[:, [2, 1, 0, 3]]).max() < 1e-14


def save(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_rows_equal_direct_computation(spark, scratch):
    """Made-up vectors with repeated, missing, broken and short ones among them."""
    draw = np.random.default_rng(3)
    good = [(i, [float(c) for c in np.float32(draw.normal(size=6) * [1, .8, .6, .4, .2, .1])], "") for i in range(300)]
    good += [(1000 + i, good[5][1], "") for i in range(400)] + [(None, good[6][1], "")]
    bad = [(2000, None, ""), (2001, [], ""), (2002, [1.0] * 5 + [None], ""), (2003, [math.nan] * 6, ""), (2004, [math.inf] * 6, ""), (2005, [1.0], "")]
    rows = whitened_embeddings(spark, save(spark, scratch, good + bad)).collect()
    x = np.floor(256 * np.array([v for _, v, _ in good])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(rows) == 4 * len(good) and {r.n for r in rows} == {n}
    expected = (x - total / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((n * x - total) ** 2).sum(axis=1)
    by_key = {(r.vec_id, r.component): r for r in rows}
    signs = np.sign([by_key[0, c].whitened * expected[0, c - 1] for c in range(1, 5)])
    for i, (vec_id, _, _) in enumerate(good):
        for c in range(1, 5):
            r = by_key[vec_id, c]
            assert r.deviation == deviation[i] and abs(r.whitened - signs[c - 1] * expected[i, c - 1]) < 1e-10
            assert abs(r.explained - values[-c] / np.trace(covariance)) < 1e-12 and r.identity_error < 1e-10


def test_tables_without_spread(spark, scratch):
    assert whitened_embeddings(spark, save(spark, scratch / "none", [])).collect() == []
    alone = whitened_embeddings(spark, save(spark, scratch / "one", [(1, [0.5, -0.5], ""), (2, [0.5, -0.5], "")])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 1, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)] * 2
