"""Whitening against exact arithmetic on small made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from farelens.llm import whitening


def random_basis(size: int) -> np.ndarray:
    """An orthonormal basis to extended precision."""
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (1.5 * np.eye(size) - basis.T @ basis / 2)
    return basis


@pytest.mark.parametrize("values", [range(20, 0, -1), [5, 5 - 1e-9, 5 - 2e-9, 3, 1, 1 - 1e-12, 0.5, 1e-6], [2, 2, 2, 1, 0, 0], [0, 0, 0], [1]])
def test_eigenvectors_are_right_to_double_precision(values):
    values = np.array(values, np.longdouble)
    basis = random_basis(len(values))
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-17 * max(1, values[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    overlap = np.abs((basis * vectors).sum(axis=0))
    # The error of an eigenvector grows as its eigenvalue nears another one.
    gaps = np.array([min([abs(v - w) for j, w in enumerate(values) if j != i], default=1) for i, v in enumerate(values)])
    assert np.abs(overlap - 1)[gaps > 0].max(initial=0) < 1e-12


def test_rows_are_whitened_and_deviations_exact(spark):
    draw = np.random.default_rng(2)
    rows = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 40).round(3)
    rows[:, 5] = 7.0
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [1.0, float("inf")]), (None, rows[0].tolist()), (3, rows[3].tolist())]
    table = spark.createDataFrame([(i, row.tolist(), "clash") for i, row in enumerate(rows)] + [(*row, None) for row in odd], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(table).collect()
    used = np.concatenate([rows, rows[:1], rows[3:4]])
    x = [[int(v) for v in row] for row in np.floor(64 * used) + 1_000_000]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    assert len(found) == 5 * n and {r.component for r in found} == {1, 2, 3, 4, 5} and {r.n for r in found} == {n}
    assert {(r.vec_id, int(r.deviation)) for r in found if r.vec_id is not None} == {
        (i, sum((n * v - s) ** 2 for v, s in zip(x[i], sums))) for i in range(300)}
    assert max(r.identity_error for r in found) < 1e-9
    exact = np.array([[float(Fraction(n * v - s, n)) for v, s in zip(row, sums)] for row in x])
    values, vectors = np.linalg.eigh(exact.T @ exact / n)
    for component in range(1, 6):
        white = {r.vec_id: r.whitened for r in found if r.component == component}
        expected = exact[:300] @ vectors[:, -component] / values[-component] ** 0.5
        got = np.array([white[i] for i in range(300)])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
    assert abs(sum({r.component: r.explained for r in found}.values()) - 1) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e6, 1.0]), (2, [-1e6]), (3, [0.0, 5.0])], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(huge).collect()} == {1, 2}
