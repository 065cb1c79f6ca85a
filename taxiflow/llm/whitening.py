"""Whitening vectors with covariances found by polarisation.

The covariance of two dimensions follows from variances alone:

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

So tasks only sum squares of centred values, for every dimension and for the
sum of every pair of dimensions.  Vectors hold whole numbers and are centred
on the whole number next to the mean, which keeps every sum exact; what is
left of the mean is put right in exact arithmetic at the end.  The driver gets
one number for each pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums of products below this fit 64 bits; beyond it, tasks count in Python's unbounded integers.
EXACT = 1 << 62


@dataclass
class Whitening:
    """What a fit learned: means as sums over n vectors, and unit components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that each component holds."""
        return (self.variances / self.total).tolist()


def _matrix(column: pa.Array, wide: bool = False) -> np.ndarray:
    """Vectors of one length as rows; `wide` ones are unbounded integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values.astype(object) if wide else values


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals over all vectors of the whole numbers that `measure` gives for some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            if len(batch):
                found = measure(_matrix(batch.column(0))).astype(object)
                total = found if total is None else total + found
        if total is not None:
            values = [str(v) for v in total.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["at", "value"])

    parts = vectors.select("vector").mapInArrow(run, "at int, value string")
    totals = parts.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return [int(r.value) for r in totals.orderBy("at").collect()]


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums of squares of every column, then of the sum of every two columns (row by row of the upper triangle)."""
    if 4 * len(values) * int(max(abs(int(values.max())), abs(int(values.min())))) ** 2 >= EXACT:
        values = values.astype(object)
    width = values.shape[1]
    found = [(values * values).sum(axis=0)]
    for i in range(width - 1):
        both = values[:, i : i + 1] + values[:, i + 1 :]
        found.append((both * both).sum(axis=0))
    return np.concatenate(found)


def covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix (divisor n) from `pair_squares` of n vectors less a point, and their sums less it."""
    width = len(rest)
    # n * n times each variance, a whole number.
    variance = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    matrix = np.empty((width, width))
    at = width
    for i in range(width):
        matrix[i, i] = variance[i] / n**2
        for j in range(i + 1, width):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
            at += 1
    return matrix


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Whitening of `vectors` (vector) to at most `most` components; None without vectors.

    Vectors are arrays of whole numbers (long), of one length and without
    nulls.  Directions in which they don't vary give no component, since
    nothing scales them to variance one.
    """
    if vectors.isEmpty():
        return None
    n, *sums = _summed(vectors, lambda x: np.r_[len(x), x.sum(axis=0, dtype=object)])
    point = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    squares = _summed(vectors, lambda x: pair_squares(x - point))
    matrix = covariances(n, [s - n * int(p) for s, p in zip(sums, point, strict=True)], squares)
    variances, components = np.linalg.eigh(matrix)
    variances, components = variances[::-1], components[:, ::-1]
    kept = min(most, int((variances > variances[0] * len(sums) * np.finfo(float).eps).sum()))
    return Whitening(n, sums, components[:, :kept], variances[:kept], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of `vectors` (vec_id, vector).

    `whitened` has one value for each component.  `deviation` is the exact
    squared distance from the mean, times the squared number of fitted vectors.
    """
    n, sums = model.n, model.sums
    point = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * p for s, p in zip(sums, point, strict=True)]
    scale = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = _matrix(batch.column(1)) - np.array(point, np.int64)
            most = n * (int(np.abs(near).max()) + 1)
            exact = near * n - np.array(rest, np.int64) if len(sums) * most**2 < EXACT else near.astype(object) * n - np.array(rest, object)
            deviation = (exact * exact).sum(axis=1)
            white = (near - np.array([r / n for r in rest])) @ scale
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(d) for d in deviation.tolist()]), pa.ListArray.from_arrays(offsets, white.ravel())],
                ["vec_id", "deviation", "whitened"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest entry by which the covariance of `whitened` (whitened), whose mean is 0, departs from the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for batch in batches:
            values = _matrix(batch.column(0)) if len(batch) else np.zeros((0, components))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(components**2), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    parts = whitened.select("whitened").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    # Places of the diagonal are the multiples of components + 1.
    off = F.abs(F.col("value") / n - F.when(F.col("at") % (components + 1) == 0, 1.0).otherwise(0.0))
    return parts.agg(F.max(off)).first()[0]
