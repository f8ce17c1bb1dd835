"""Embedding whitening against a dense eigensolver on small, made-up vectors."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import whitening

ROWS = "vec_id long, embedding array<float>, id string, n int, block int, component string"


def plain_product(a: np.ndarray):
    return lambda directions: a @ directions


def check(values: np.ndarray, vectors: np.ndarray, a: np.ndarray) -> None:
    exact = np.linalg.eigvalsh(a)[::-1][:len(values)]
    assert np.allclose(values, exact, rtol=0, atol=1e-12 * max(1e-300, exact[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() <= 1e-13 * max(1e-300, exact[0])


@pytest.mark.parametrize("size", [1, 3, 9, 30, 200])
def test_solver_reaches_double_precision(size):
    rng = np.random.default_rng(size)
    x = rng.standard_normal((3 * size, size)) * np.linspace(1, 4, size)
    check(*whitening.leading_eigenvectors(plain_product(x.T @ x), size, 8, whitening.WhiteningParams()), x.T @ x)


def test_solver_with_equal_and_zero_eigenvalues():
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    for spectrum in (np.repeat([5.0, 2.0], 20), np.r_[np.full(3, 9.0), np.zeros(37)], np.r_[1e6, np.ones(39)]):
        a = (q * spectrum) @ q.T
        check(*whitening.leading_eigenvectors(plain_product(a), 40, 8, whitening.WhiteningParams()), a)


def test_corrections_solve_the_projected_equations():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((25, 25))
    a = a + a.T
    away = np.linalg.qr(rng.standard_normal((25, 4)))[0]
    r, shifts = rng.standard_normal((25, 3)), np.array([0.3, -1.0, 2.0])
    t = whitening.corrections(plain_product(a), shifts, r, away, 60)
    off = np.eye(25) - away @ away.T
    assert np.allclose(off @ (a @ t - t * shifts), -off @ r, atol=1e-8) and np.allclose(away.T @ t, 0, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, [float(np.float32(c)) for c in rng.standard_normal(12) * np.arange(1, 13)]) for k in range(300)]
    rows += [(3, rows[3][1]), (None, rows[4][1])]  # a repeated row and one without an id
    bad = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [math.nan] * 12), (904, [math.inf] + [0.0] * 11), (905, [1.0, 2.0])]
    got = whitening.whiten(spark.createDataFrame([(k, v, "x", 1, 2, "y") for k, v in rows + bad], ROWS).repartition(4)).collect()

    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows])
    n, total = len(x), x.sum(0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert Counter((r.vec_id, r.component, r.n, int(r.deviation)) for r in got) == Counter(
        (k, c, n, sum(int(d) ** 2 for d in n * v - total)) for (k, _), v in zip(rows, x) for c in range(1, 9))
    by_id = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 9):
        want = centred @ axes[:, c - 1] / np.sqrt(values[c - 1])
        have = np.array([by_id[k, c].whitened for k, _ in rows])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-10
        assert by_id[0, c].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-12)
    assert got[0].identity_error < 1e-12


def test_large_deviations_stay_exact():
    d = np.array([[3_000_000_001, -4], [0, 1]])
    assert [int(v) for v in whitening._deviations(d).to_pylist()] == [3_000_000_001 ** 2 + 16, 1]


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame([(k, v, "x", 1, 2, "y") for k, v in rows], ROWS)).collect() == []
    flat = whitening.whiten(spark.createDataFrame([(k, [float(k), 2.0 * k, 1.0], "x", 1, 2, "y") for k in range(5)], ROWS)).collect()
    assert sorted((r.vec_id, r.component) for r in flat) == [(k, 1) for k in range(5)]
