"""Whitens vectors: rotates them to their principal components and scales each of these to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors count in whole steps of 1 / 64, so sums over them are exact in any order.
SCALE = 64


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, factor)``: a lower triangular factor of ``scatter[order][:, order]``, largest remaining pivot first.

    It has as many columns as the matrix has independent ones, to rounding.
    """
    rest, order = scatter.astype(float), np.arange(len(scatter))
    factor = np.zeros_like(rest)
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    for k in range(len(rest)):
        top = k + int(rest.diagonal()[k:].argmax())
        if rest[top, top] <= least:
            return order, factor[:, :k]
        for rows in (rest, factor, order):
            rows[[k, top]] = rows[[top, k]]
        rest[:, [k, top]] = rest[:, [top, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return order, factor


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are at right angles.

    A round rotates every column with one partner, and a sweep pairs each column with all others once.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    n = columns.shape[1]
    ring = np.arange(n)
    for _ in range(sweeps):
        turned = False
        for _ in range(n - 1):
            i, j = ring[: n // 2], ring[n // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            alpha, beta, gamma = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(gamma) > 1e-15 * np.sqrt(alpha * beta)
            zeta = (beta - alpha) / np.where(skew, 2 * gamma, 1)
            tan = np.where(skew, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, tan)
            columns[:, i], columns[:, j] = cos * a - cos * tan * b, cos * tan * a + cos * b
            turned |= bool(skew.any())
            ring[1:] = np.roll(ring[1:], 1)
        if not turned:
            break
    return columns[:, : factor.shape[1]] if n == factor.shape[1] else columns[:, np.argsort(-(columns**2).sum(0), kind="stable")[:-1]]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(values, components)`` of a symmetric matrix without negative eigenvalues, largest first, one component per row.

    The squared lengths of the rotated columns of its triangular factor are
    the eigenvalues, and the columns at unit length are the components.  There
    are as many as the matrix has eigenvalues above rounding.
    """
    order, factor = pivoted_cholesky(scatter)
    columns = jacobi_columns(factor)
    values = (columns**2).sum(0)
    falling = np.argsort(-values, kind="stable")
    components = np.empty((len(falling), len(scatter)))
    components[:, order] = (columns / np.sqrt(values)).T[falling]
    return values[falling], components


@dataclass
class Whitening:
    """How vectors are whitened: their number, sums of whole-number entries, components by row, and eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float

    def spread(self, entries: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, in whole numbers."""
        return self.n * entries - self.sums

    def apply(self, entries: np.ndarray) -> np.ndarray:
        """The whitened vectors, a row each."""
        return self.spread(entries) / self.n @ self.components.T / np.sqrt(self.values)


def _usable(vector: str, size: int | None = None):
    """Vectors that are not null or empty and hold finite numbers alone."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & finite & ((F.size(vector) > 0) if size is None else (F.size(vector) == size))


def _entries(column: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers of steps."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(SCALE * values).astype(np.int64)


def _summed(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``of`` gives for a batch of them.

    Each task sends one matrix, and Spark adds these up row by row, so what
    reaches the driver depends on the length of a vector alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = of(_entries(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    cells = vectors.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    found = cells.groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros((size, size))
    total[found["i"].to_numpy(), found["j"].to_numpy()] = found["x"].to_numpy()
    return total


def fit_whitening(vectors: DataFrame, vector: str, count: int) -> Whitening | None:
    """Fits the whitening to all usable vectors of the most common length (the longest of equally common ones).

    The covariance is summed over vectors whose mean is taken off first.
    ``count`` components are kept, or as many as there are.  None without a usable vector.
    """
    usable = vectors.where(_usable(vector))
    lengths = usable.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"))
    found = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return None
    size, n = found["size"], found["n"]
    usable = vectors.where(_usable(vector, size)).select(vector)
    whole = F.posexplode(F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("decimal(20,0)"))).alias("j", "x")
    sums = np.zeros(size, np.int64)
    for row in usable.select(whole).groupBy("j").agg(F.sum("x").alias("x")).collect():
        sums[row["j"]] = int(row["x"])
    centred = Whitening(n, sums, np.eye(size), np.ones(size), 0.0)

    def scatter(entries: np.ndarray) -> np.ndarray:
        spread = centred.apply(entries)
        return spread.T @ spread

    covariance = _summed(usable, size, scatter) / n
    values, components = principal_components(covariance)
    return Whitening(n, sums, components[:count], values[:count], float(covariance.trace()))


def whitening_error(vectors: DataFrame, vector: str, fitted: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity; 0 without components."""
    count = len(fitted.values)
    if not count:
        return 0.0

    def scatter(entries: np.ndarray) -> np.ndarray:
        white = fitted.apply(entries)
        return white.T @ white

    usable = vectors.where(_usable(vector, len(fitted.sums))).select(vector)
    return float(np.abs(_summed(usable, count, scatter) / fitted.n - np.eye(count)).max())


def whitened(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", count: int = 32) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``: a row per vector and component.

    ``whitened`` is the vector's value on the component, at unit variance over
    all ``n`` vectors, and ``explained`` the component's share of the whole
    variance.  ``deviation`` is the squared distance from the mean times ``n``
    squared, in whole numbers; null where it passes 64 bits.
    ``identity_error`` says how far the result is from being white.

    Vectors that are null or empty, hold null or non-finite entries or don't
    have the most common length take no part.  Repeated rows count each time.
    Equal vectors, or too few, have fewer components than ``count``, down to
    none; no component, like an empty table, gives no rows.
    """
    kind = vectors.schema[id].dataType.simpleString()
    schema = f"`{id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors, vector, count)
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error = whitening_error(vectors, vector, fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.values)
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, len(batch), 1024)):
                entries = _entries(part.column(1))
                spread = fitted.spread(entries)
                fits = (spread.astype(float) ** 2).sum(1) < 2.0**63 * 0.999
                rows = len(entries) * k
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(entries)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(entries))),
                        pa.array(np.full(rows, fitted.n)), pa.array(np.repeat((spread**2).sum(1), k), mask=np.repeat(~fits, k)),
                        pa.array(fitted.apply(entries).ravel()), pa.array(np.tile(fitted.values / fitted.trace, len(entries))), pa.array(np.full(rows, error)),
                    ],
                    [id, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.where(_usable(vector, len(fitted.sums))).select(id, vector).mapInArrow(run, schema)
