"""Whiten vectors along the directions in which they vary most.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration.  Every product of the covariance with a block of vectors is one pass
over the data in which tasks only send sums as large as the block; the matrix
itself is never formed.  A polynomial recurrence of such products damps all
smaller eigenvalues, then QR and a Rayleigh-Ritz step give the eigenvectors,
until their residuals certify them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging
from doorknock.llm.vectors import matrix

DEGREE = 10
# Vectors iterated beside the wanted ones: the more, the larger the gap that the filter works with.
GUARD = 16
# Residual over the largest eigenvalue at which an eigenvector counts as found, and the most that rounding may leave.
EXACT, CERTIFIED = 1e-15, 1e-10
LARGEST = 2.0 ** 63

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Spread:
    """Passes over the centred vectors of a table (vec_id, vector)."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        size, self.n = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
        self.dimensions = max(0, size or 0)
        d = self.dimensions
        self.sums = self._total(lambda x: matrix(x, d).sum(axis=0), (d,), "long")

    def _total(self, part, shape: tuple, kind: str = "double") -> np.ndarray:
        """The sum over all batches of the arrays that ``part`` makes of their vectors."""
        def run(batches):
            total = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
            for batch in batches:
                total += part(batch.column("vector"))
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "value"])
        cells = self.vectors.select("vector").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
        out = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "long" else np.float64)
        for cell, value in cells:
            out[cell] = value
        return out.reshape(shape)

    def centre(self):
        """A function from a column of vectors to n times their distance from the mean, exact."""
        n, sums = self.n, self.sums
        return lambda column: matrix(column, len(sums)) * n - sums

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``."""
        n, centre = self.n, self.centre()

        def part(column):
            x = centre(column) / n
            return x.T @ (x @ block)
        return self._total(part, block.shape) / n

    def total_variance(self) -> float:
        n, centre = self.n, self.centre()
        return float(self._total(lambda column: np.square(centre(column) / n).sum(), (1,))[0]) / n

    def covariance_of(self, basis: np.ndarray) -> np.ndarray:
        """The covariance of the vectors' coordinates along ``basis``, from these coordinates."""
        n, centre, k = self.n, self.centre(), basis.shape[1]

        def part(column):
            y = centre(column) / n @ basis
            return np.vstack([y.T @ y, y.sum(axis=0)])
        found = self._total(part, (k + 1, k)) / n
        return found[:k] - np.outer(found[k], found[k])


def smallest_eigenvalue(spread: Spread, steps: int = 12) -> float:
    """A lower bound of the covariance's eigenvalues that is close, by a few Lanczos steps."""
    d = spread.dimensions
    basis = [np.random.default_rng(9).standard_normal(d)]
    basis[0] /= np.linalg.norm(basis[0])
    table = np.zeros((min(steps, d), min(steps, d)))
    for i in range(len(table)):
        image = spread.times(basis[i][:, None])[:, 0]
        known = np.array(basis)
        table[i, :i + 1] = table[:i + 1, i] = known @ image
        image -= known.T @ (known @ image)
        image -= known.T @ (known @ image)
        rest = np.linalg.norm(image)
        if rest <= 1e-12 * abs(table[0, 0]):
            return 0.0
        basis.append(image / rest)
    values, turn = np.linalg.eigh(table)
    return max(0.0, values[0] - rest * abs(turn[-1, 0]))


def leading_eigenvectors(spread: Spread, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of the covariance, falling, and their unit eigenvectors."""
    d = spread.dimensions
    size = min(d, count + GUARD)
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((d, size)))[0]
    lowest = smallest_eigenvalue(spread) if size < d else 0.0
    before = np.inf
    while True:
        image = spread.times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:count].max(initial=0) / max(values[0], 1e-300)
        if residual <= EXACT or size == d or residual <= CERTIFIED and residual > before / 4:
            return values[:count], block[:, :count]
        before = residual
        # Chebyshev polynomials stay small on the unwanted values, from the lowest to the block's smallest, and grow fast above.
        unwanted = max(values[-1], lowest + 1e-12 * values[0])
        middle, half = (unwanted + lowest) / 2, (unwanted - lowest) / 2
        first = scale = half / (values[0] - middle)
        last, block = block, (image - middle * block) * (first / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, block = block, 2 * following / half * (spread.times(block) - middle * block) - scale * following * last
            scale = following
        block = np.linalg.qr(block)[0]


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for every row of ``vectors`` (vec_id, vector) and component.

    ``vector`` holds fixed-point numbers as longs, so sums are the same in any
    order.  Rows whose vector is missing or has missing entries take no part;
    shorter vectors are filled up with zeros.  ``whitened`` is the coordinate
    along the component's eigenvector over its standard deviation, ``explained``
    the component's share of the variance, ``deviation`` the squared distance
    from the mean times n squared (missing where it exceeds a long), and
    ``identity_error`` how far the covariance of all whitened coordinates is from
    the identity.  Directions without variance make no component, so equal
    vectors give no rows."""
    staging = Staging(vectors.sparkSession)
    whole = staging.keep(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
                         .where("vector is not null and forall(vector, x -> x is not null)"))
    spread = Spread(whole)
    variance = spread.total_variance() if spread.n and spread.dimensions else 0.0
    if not variance:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    values, basis = leading_eigenvectors(spread, min(components, spread.dimensions))
    basis, values = basis[:, values > 1e-12 * variance], values[values > 1e-12 * variance]
    basis = basis / np.sqrt(values)
    error = float(np.abs(spread.covariance_of(basis) - np.eye(len(values))).max())
    n, k, centre, explained = spread.n, len(values), spread.centre(), values / variance

    def run(batches):
        for batch in batches:
            x = centre(batch.column("vector"))
            fits = np.square(x.astype(np.float64)).sum(axis=1) < LARGEST * (1 - 1e-9)
            y = x / n @ basis
            rows = len(y)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                pa.array(np.repeat(np.square(x).sum(axis=1), k), mask=np.repeat(~fits, k)), pa.array(y.reshape(-1)),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return whole.mapInArrow(run, WHITENED)
