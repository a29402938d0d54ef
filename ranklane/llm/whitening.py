"""Whitening of vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix Q. A pass over all of them adds up
the Gram matrix Q'Q in parts, its Cholesky factor R is taken, and later passes see the
rows solved against R, which brings them closer to orthogonal. The first factor is
taken of a slightly shifted matrix, so that near-dependent columns don't break it.
The product of all factors has the singular values and right vectors of the centred
rows themselves, without the squaring that a covariance matrix suffers from.

Vectors hold whole numbers (fixed-point values), so sums are exact whatever the order
of rows, and rows are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.common import stored
from ranklane.session import ship_package

PASSES = 6
EPS = np.finfo(float).eps


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _added_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``measure`` finds in a batch of them, an array of ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, np.int64 if kind == "long" else float)
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out


@dataclass
class Whitening:
    """``count`` vectors with the sums ``sums``; ``axes`` holds a unit vector in each
    column, by falling variance, ``variance`` belongs to them and ``total`` is the
    variance of all dimensions together. ``error`` is how far the whitened vectors'
    covariance is from the identity, at most, over its entries."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.count)
        return (x - whole) - rest / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variance))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """The squared distance to the mean times ``count`` squared, exactly."""
        whole, rest = np.divmod(self.sums, self.count)
        if len(x) and self.count**2 * float((self.centred(x) ** 2).sum(axis=1).max()) > 2.0**63 * 0.99:
            raise OverflowError("squared deviations of so many vectors don't fit 64 bits")
        return (((x - whole) * self.count - rest) ** 2).sum(axis=1)


def _shift(gram: np.ndarray, count: int) -> float:
    size = len(gram)
    return 11 * (count * size + size * (size + 1)) * EPS / 2 * np.trace(gram)


def fit_whitening(vectors: DataFrame, *, vector: str = "vector", components: int = 16) -> Whitening | None:
    """The ``components`` directions of the largest variance among the distinct vectors
    in ``vectors``, an array of whole numbers in each row.

    Nulls, vectors with nulls and those shorter than the longest are left out.
    Repeated vectors count once. Directions without variance are left out, so there
    can be fewer; None without any vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col(vector).cast("array<long>").alias("x")).where(F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0))
    rows = stored(usable.distinct(), "distinct_vectors")
    size = rows.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return None
    rows = rows.where(F.size("x") == size)
    count, *sums = _added_up(rows, lambda x: np.append(len(x), x.sum(axis=0)), size + 1, "long").tolist()
    fit = Whitening(count, np.array(sums), np.eye(size), np.ones(size), 0.0)
    factors: list[np.ndarray] = []
    product = np.eye(size)
    for step in range(PASSES):

        def gram_of(x: np.ndarray, factors=tuple(factors)) -> np.ndarray:
            q = fit.centred(x).T
            for r in factors:
                q = np.linalg.solve(r.T, q)
            return q @ q.T

        gram = _added_up(rows, gram_of, size * size).reshape(size, size)
        if step == 0:
            fit.total = float(np.trace(gram)) / count
            if fit.total == 0:
                break
        elif np.abs(gram - np.eye(size)).max() < 1e-12 * size:
            break
        try:
            factor = np.linalg.cholesky(gram if step else gram + _shift(gram, count) * np.eye(size)).T
        except np.linalg.LinAlgError:  # some directions have no variance at all
            factor = np.linalg.cholesky(gram + _shift(gram, size) * np.eye(size)).T
        factors.append(factor)
        product = factor @ product
    _, spread, axes = np.linalg.svd(product)
    some = spread > max(count, size) * EPS * spread[0] if fit.total else np.zeros(size, bool)
    keep = np.flatnonzero(some)[:components]
    fit.axes, fit.variance = axes[keep].T, spread[keep] ** 2 / count
    if len(keep):
        found = _added_up(rows, lambda x: _moments(fit.whitened(x)), len(keep) * (len(keep) + 1)).reshape(len(keep) + 1, -1) / count
        fit.error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(keep))).max())
    return fit


def _moments(w: np.ndarray) -> np.ndarray:
    return np.vstack([w.sum(axis=0), w.T @ w])


_OUT = [("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()), ("explained", T.DoubleType()), ("identity_error", T.DoubleType())]


def whiten(vectors: DataFrame, fit: Whitening | None, *, vector: str = "vector") -> DataFrame:
    """A row for each vector and component of ``fit``, without the vector: its
    ``whitened`` value, the component's ``explained`` share of all variance, the
    number ``n`` of vectors fitted on, the vector's ``deviation`` (its squared distance
    to their mean, times ``n`` squared) and ``identity_error``, how well the fit whitens.

    Vectors that :func:`fit_whitening` leaves out have no rows, nor has any without a
    fit. Repeated rows are kept. Other columns are kept; those named like the results
    are replaced.
    """
    rows = vectors.drop(*[n for n, _ in _OUT]).withColumn(vector, F.col(vector).cast("array<long>"))
    size = len(fit.sums) if fit else 0
    rows = rows.where(F.forall(vector, lambda c: c.isNotNull()) & (F.size(vector) == size) & (F.size(vector) > 0))
    kept = [f for f in rows.schema.fields if f.name != vector]
    schema = T.StructType([*kept, *[T.StructField(*f) for f in _OUT]])
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variance)
        for batch in batches:
            x = _matrix(batch.column(vector)) if batch.num_rows else np.zeros((0, size), np.int64)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            every = lambda values: pa.array(np.tile(values, len(x)))
            own = [every(np.arange(1, k + 1, dtype=np.int32)), every(np.full(k, fit.count)), pa.array(np.repeat(fit.deviation(x), k)),
                   pa.array(fit.whitened(x).ravel()), every(fit.variance / fit.total), every(np.full(k, fit.error))]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name).take(row) for f in kept], *own], schema.names)

    return rows.mapInArrow(run, schema)
