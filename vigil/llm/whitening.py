"""Embedding whitening: principal components found by contour integration (FEAST)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

#: Quadrature points on the upper half of the contour.
POINTS = 8
#: Components with a smaller share of the largest variance are rounding errors and left out.
LEAST_SHARE = 1e-10


@dataclass
class Whitening:
    """Mean and leading components of a set of distinct vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The share of the total variance that lies on each component."""
        return (self.values / self.total_variance).tolist()

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centre ``vectors``, project them on the components and scale each to unit variance."""
        return (vectors - self.sums / self.count) @ self.components / np.sqrt(self.values)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues over ``shift``: the positive pivots of the shifted matrix (its inertia)."""
    tiny = np.finfo(float).tiny
    pivot, above = 1.0, 0
    for d, b in zip(diagonal - shift, np.append(0.0, beside)):
        pivot = d - b * b / pivot or -tiny
        above += pivot > 0
    return above


def interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """Bounds that hold the ``wanted`` largest eigenvalues, and how many they hold.

    Eigenvalues that nearly equal the last wanted one are taken in too, so
    that the lower bound lies in a gap.
    """
    diagonal, beside = tridiagonal(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max()) * 1.01 or 1.0

    def least_of(rank: int) -> float:
        """The ``rank``-th largest eigenvalue, by bisection."""
        low, high = -reach, reach
        while high - low > 1e-12 * reach:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, beside, middle) >= rank else (low, middle)
        return low

    rank = min(wanted, len(matrix))
    last = least_of(rank)
    while rank < len(matrix):
        following = least_of(rank + 1)
        if last - following > 1e-6 * reach:
            return (last + following) / 2, reach, count_above(diagonal, beside, (last + following) / 2)
        rank, last = rank + 1, following
    return -reach, reach, rank


def feast(matrix: np.ndarray, low: float, high: float, inside: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric ``matrix`` between ``low`` and ``high``, falling, and their unit eigenvectors.

    Integrating the resolvent over a circle through both bounds projects a
    block of vectors onto the wanted eigenspace; the quadrature takes one
    complex solve for each point. Rayleigh-Ritz then gives the eigenpairs of
    the projected matrix. Both steps repeat until the residuals no longer
    shrink. ``inside`` is the number of eigenvalues between the bounds, known
    from the inertia; a different number found widens the block.
    """
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (1 - nodes) / 2)
    centre, radius = (high + low) / 2, (high - low) / 2
    width = min(size, inside + max(8, inside // 2))
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    while True:
        block = np.random.default_rng(seed).standard_normal((size, width))
        before = np.inf
        for _ in range(60):
            filtered = np.zeros_like(block)
            for t, w in zip(turn, weights):
                solved = np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, block)
                filtered += w / 2 * np.real(radius * t * solved)
            basis = np.linalg.qr(filtered)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ mix
            chosen = np.flatnonzero((values > low) & (values < high))[::-1]
            pairs = values[chosen], block[:, chosen]
            residual = np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max(initial=0.0) / scale
            if len(chosen) == inside and (residual < 1e-15 or before <= 2 * residual < 1e-11):
                return pairs
            before = residual
        if width == size:
            raise ArithmeticError(f"found {len(chosen)} of {inside} eigenvalues between {low} and {high}")
        width = min(size, 2 * width)


def usable(vectors: str) -> F.Column:
    """False for null and empty vectors and for those with a null or non-finite entry."""
    odd = F.exists(vectors, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vectors) > 0) & ~odd, F.lit(False))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def summed(table: DataFrame, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what ``compute`` gives for each batch of vectors; tasks and then Spark add, cell by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(matrix_of(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = table.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def covariance(table: DataFrame, count: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the vectors after ``change``, which they are centred by before multiplying."""
    def products(vectors: np.ndarray) -> np.ndarray:
        changed = change(vectors)
        return changed.T @ changed

    total = summed(table, products)
    side = round(len(total) ** 0.5)
    square = total.reshape(side, side) / count
    return (square + square.T) / 2


def fit(table: DataFrame, vectors: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn the whitening from every distinct vector of ``table``; None if there is none.

    Unusable vectors (see :func:`usable`) and those that are not of the most
    common length are passed over. Only sums and one matrix of the vectors'
    length reach the driver. Components without variance are left out, so
    there may be fewer than asked for.
    """
    fine = table.select(F.col(vectors).cast("array<double>").alias("v")).filter(usable("v"))
    length = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return None
    distinct = stored(fine.filter(F.size("v") == length.n).distinct(), "distinct-vectors")
    *sums, count = summed(distinct, lambda v: np.append(v.sum(axis=0), len(v)))
    sums, count = np.array(sums), int(count)
    matrix = covariance(distinct, count, lambda v: v - sums / count)
    values, found = feast(matrix, *interval(matrix, components))
    strong = np.flatnonzero(values > LEAST_SHARE * values[0])[:components]
    model = Whitening(count, sums, values[strong], found[:, strong], float(np.trace(matrix)))
    if not len(strong):
        return model
    error = covariance(distinct, count, model.project) - np.eye(len(strong))
    return replace(model, identity_error=float(np.abs(error).max()))


def whiten(table: DataFrame, model: Whitening | None, vectors: str = "embedding") -> DataFrame:
    """Add ``whitened`` to every row: its vector's coordinates on the components, each of unit variance.

    Rows that :func:`fit` passes over get null. A column of ``table`` named
    ``whitened`` is replaced, all others and all rows stay.
    """
    if model is None:
        return table.withColumn("whitened", F.lit(None).cast("array<double>"))
    length = len(model.sums)
    kept = [c for c in table.columns if c.lower() != "whitened"]
    fits = usable("v") & (F.size("v") == length)
    rows = table.select(F.struct(*kept).alias("row"), F.col(vectors).cast("array<double>").alias("v"))
    rows = rows.select("row", F.when(fits, F.col("v")).alias("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("v")
            result = np.empty((len(given), len(model.values)))
            present = ~given.is_null().to_numpy(zero_copy_only=False)
            result[present] = model.project(matrix_of(given.drop_null()).reshape(-1, length))
            offsets = np.append(0, np.cumsum(present * len(model.values))).astype(np.int32)
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(result[present].ravel()),
                                                mask=pa.array(~present))
            yield pa.RecordBatch.from_arrays([batch.column("row"), whitened], ["row", "whitened"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row}, whitened array<double>").select("row.*", "whitened")
