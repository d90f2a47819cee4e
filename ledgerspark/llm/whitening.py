"""Whitening of vectors by pivoted Cholesky and one-sided Jacobi.

The scatter matrix of the distinct vectors is summed over all tasks. Its pivoted
Cholesky factor is triangular with falling diagonal; plane rotations then make the
factor's columns orthogonal. Their squared lengths are the eigenvalues, and the
columns at unit length the components, without the matrix being formed again.

Vectors are taken in whole steps, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from ledgerspark.llm.common import stored

#: Pivots below this share of the largest are rounding errors, and end the factor.
LEAST_PIVOT = 1e-13


@dataclass
class Whitening:
    """Components of the distinct vectors, by falling eigenvalue."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension, as Python integers
    components: np.ndarray  # a row each
    eigenvalues: np.ndarray
    explained: np.ndarray  # each one's share of the whole variance
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean. The mean's whole part goes first, as an integer, so that nothing is rounded off."""
        whole, rest = np.array([divmod(int(s), self.n) for s in self.sums], object).reshape(-1, 2).T
        return (vectors - whole.astype(np.int64)) - rest.astype(float) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Sum over the dimensions of ``(n * x - sum) ** 2`` for each vector, exact."""
        largest = int(np.abs(vectors).max(initial=0)) * self.n + max(map(abs, map(int, self.sums)), default=0)
        kind = np.int64 if largest ** 2 * max(1, len(self.sums)) < 2**63 else object
        return ((vectors.astype(kind) * self.n - self.sums.astype(kind)) ** 2).sum(axis=1)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to the positive semidefinite ``matrix``, a column for each pivot.

    The largest remaining diagonal entry is the next pivot. Rows stay in the
    order of ``matrix``; in the order of the pivots the factor is triangular.
    """
    size = len(matrix)
    factor, rest = np.zeros((size, size)), np.diag(matrix).astype(float).copy()
    least = LEAST_PIVOT * rest.max(initial=0)
    for k in range(size):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0  # rows of earlier pivots are done
        factor[:, k] = column
        rest -= column ** 2
        rest[pivot] = -np.inf
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated until all are orthogonal.

    A sweep rotates every pair of columns once, half of all columns against the
    other half at a time.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))]).T.copy()
    count = len(columns)
    order = np.arange(count)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(count - 1):
            i, j = order[:count // 2], order[count // 2:][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            scale = np.sqrt(aa * bb)
            off = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            worst = max(worst, off.max(initial=0))
            turn = off > 1e-16
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[i], columns[j] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            order = np.r_[order[0], order[-1], order[1:-1]]  # the first stays, the others move on by one
        if worst < 1e-15:
            break
    return columns.T


def components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``scatter`` above zero, falling, and their unit eigenvectors as rows."""
    columns = one_sided_jacobi(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, (columns[:, order] / lengths[order]).T


def _table(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dimensions)


def scatter(vectors: DataFrame, dimensions: int, place: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``place(vectors)``; tasks send their own sums, a row for each row of the matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            placed = place(_table(batch.column(0), dimensions))
            total = total + placed.T @ placed
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": total.tolist()})

    parts = vectors.mapInArrow(run, "i int, row array<double>")
    sums = parts.select("i", F.posexplode("row").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("sum")).toPandas()
    size = int(sums["i"].max()) + 1 if len(sums) else 0
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = sums["sum"]
    return out


def fit(vectors: DataFrame, vector_col: str = "vector", most: int = 16) -> Whitening:
    """Components of the distinct vectors of whole numbers, at most ``most``.

    All vectors have the same length. Only sums of the size of a covariance
    matrix reach the driver. Directions without variance have no component, so
    an empty table and one of equal vectors have none at all.
    """
    distinct = stored(vectors.select(F.col(vector_col).alias("v")).distinct(), "distinct-vectors")
    totals = (distinct.select(F.posexplode("v").alias("i", "x")).groupBy("i")
              .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("i").collect())
    model = Whitening(totals[0]["n"] if totals else 0, np.array([int(r["sum"]) for r in totals], object),
                      np.zeros((0, len(totals))), np.zeros(0), np.zeros(0))
    covariance = scatter(distinct, len(totals), model.centred) / max(1, model.n)
    model.eigenvalues, model.components = (x[:most] for x in components(covariance))
    model.explained = model.eigenvalues / max(np.trace(covariance), np.finfo(float).tiny)
    if len(model.eigenvalues):
        check = scatter(distinct, len(totals), model.whitened) / model.n
        model.identity_error = float(np.abs(check - np.eye(len(check))).max())
    return model


def steps(vector: Column, size: int = 64, shift: int = 1_000_000) -> Column:
    """Each component in whole steps of ``1 / size``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * size) + shift)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened`` in place of ``vector_col``.

    ``whitened`` is an array with a value for each component, ``deviation`` the
    sum of ``(n * x - sum) ** 2`` over the dimensions. Columns of these names are
    replaced. Repeated rows stay.
    """
    own = [c for c in vectors.columns if c not in (vector_col, "deviation", "whitened")]
    rows = vectors.select(vector_col, *(F.col(f"`{c}`") for c in own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _table(batch.column(0), len(model.sums))
            exact = pa.array(model.deviations(points).tolist(), pa.decimal128(38, 0))
            white = model.whitened(points)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], exact, lists], names=[*own, "deviation", "whitened"])

    schema = StructType(rows.schema.fields[1:]).add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))
    return rows.mapInArrow(run, schema)
