"""Whitening against eigenvectors of an exactly centred covariance, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklane.llm import whitening as W


def frame(spark, x):
    rows = [(i, None if v is None else [None if c is None else int(c) for c in v]) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def made(n, size, seed=3):
    rng = np.random.default_rng(seed)
    mix = rng.normal(size=(size, size)) * np.geomspace(200, 3, size)
    return np.floor(rng.normal(size=(n, size)) @ mix).astype(np.int64) + 10**9


def test_matches_the_eigenvectors(spark):
    x = made(500, 6)
    df = frame(spark, [*x, x[0], x[0], None, [None, *x[0][1:]], [1, 2]]).withColumns({"n": F.lit("clash"), "kept": F.lit(1)})
    fit = W.fit_whitening(df, components=4)
    rows = W.whiten(df, fit).collect()
    assert {r.vec_id for r in rows} == set(range(502)) and all(r.kept == 1 and r.n == 500 for r in rows)
    sums = [sum(int(v) for v in column) for column in x.T]
    centred = np.array([[(500 * int(v) - s) / 500 for v, s in zip(row, sums)] for row in x])
    variance, axes = np.linalg.eigh(centred.T @ centred / 500)
    for k in range(4):
        own = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == k + 1])
        true = centred @ axes[:, -1 - k] / np.sqrt(variance[-1 - k])
        assert min(np.abs(own[:500] - s * true).max() for s in (1, -1)) < 1e-8
        assert own[500] == own[0]
    assert {round(r.explained, 9) for r in rows} == {round(v / variance.sum(), 9) for v in variance[2:]}
    exact = [sum((500 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert all(r.deviation == exact[r.vec_id if r.vec_id < 500 else 0] for r in rows)
    assert rows[0].identity_error < 1e-9


def test_nearly_dependent_columns(spark):
    """The last column differs from the first in one row by one; the one before it repeats the second."""
    x = made(300, 4, 5)
    x = np.column_stack([x, x[:, 1], x[:, 0]])
    x[7, 5] += 1
    fit = W.fit_whitening(frame(spark, x))
    assert len(fit.variance) == 5 and fit.error < 1e-6
    assert abs(fit.variance[4] / (0.5 * (1 / 300 - 1 / 300**2)) - 1) < 0.05


@pytest.mark.parametrize("x", [[], [None], [[5, 5]] * 3])
def test_nothing_to_whiten(spark, x):
    df = frame(spark, x)
    out = W.whiten(df, W.fit_whitening(df))
    assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]


def test_fewer_vectors_than_dimensions(spark):
    df = frame(spark, made(3, 8))
    fit = W.fit_whitening(df)
    assert len(fit.variance) == 2 and fit.error < 1e-9
