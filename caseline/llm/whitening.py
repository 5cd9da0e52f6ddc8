"""Whitening of embeddings: few directions of largest variance, each scaled to variance one.

Entries are rounded down to 1/256 first, so that sums over any number of rows are exact
integers. Covariances are taken over the distinct rounded vectors, so copies don't count twice.

The covariance matrix is never formed, as that would lose half of the digits. Every task
reduces its centred rows to a triangular factor by QR, and factors are merged by QR again. The
last one, as small as a vector is long, is made bidiagonal by Householder reflections. Shifted
quotient-difference steps give its singular values, twisted factorisations its directions.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches, merged_sketch
from caseline.session import stored

EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b and orthogonal V with ``matrix`` = U B V' for some orthogonal U."""
    rest, right = matrix.astype(float), np.eye(matrix.shape[1])

    def reflect(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection maps ``x`` to a multiple of the first axis."""
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        return x / size if size else x

    for i in range(len(rest)):
        v = reflect(rest[i:, i])
        rest[i:, i:] -= 2 * np.outer(v, v @ rest[i:, i:])
        if i + 1 < len(rest):
            v = reflect(rest[i, i + 1 :])
            rest[i:, i + 1 :] -= 2 * np.outer(rest[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), right


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by shifted quotient-difference steps.

    A step subtracts a shift from all squares and moves the least one to the end, where it splits
    off. A shift above the least square makes a quotient negative; the step is then repeated
    with a smaller one. Steps without subtraction of unlike numbers keep small values accurate.
    """
    q, e, shifted, found = (a**2).tolist(), (b**2).tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        # Least eigenvalue of the last two rows, less what ties them to the others.
        half, tie = (q[-2] + e[-1] + q[-1]) / 2, e[-2] if len(e) > 1 else 0.0
        least = q[-2] * q[-1] / (half + max(half**2 - q[-2] * q[-1], 0.0) ** 0.5)
        shift = max(0.0, least * (1 - 4 * EPS) - (tie * least) ** 0.5)
        while True:
            step_q, step_e, d = [], [], q[0] - shift
            for above, following in zip(e, q[1:]):
                step_q.append(d + above)
                if d < 0 or not step_q[-1]:
                    break
                step_e.append(above * (following / step_q[-1]))
                d = d * (following / step_q[-1]) - shift
            if len(step_e) == len(e) and d >= 0:
                break
            # If only the last quotient is negative, it tells how far to go back.
            shift = min(shift + d, shift / 2) if len(step_e) == len(e) else shift / 4
            shift = shift * (1 - 4 * EPS) if shift > EPS * q[-1] else 0.0
        q, e, shifted = [*step_q, d], step_e, shifted + shift
    return np.sort(found)[::-1]


def singular_directions(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """A unit right singular vector of a bidiagonal matrix for each given square of a singular value, as rows.

    B'B less the square is factored from the top and from the bottom; the two factorisations
    meet where they leave the least pivot, which gives the vector without a division by a small
    number. Vectors of equal or close values are made orthogonal between solutions.
    """
    size, found, draw = len(a), [], np.random.default_rng(0)
    tiny = EPS**2 * max(float(np.max(np.abs(a))), 1e-100) ** 2
    pivot = np.maximum(a**2, tiny)
    ratio = b * np.where(a[:-1] < 0, -1, 1) / np.sqrt(pivot[:-1])
    for square in squares:
        top, low, down, up = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size)
        rest_top, rest_low = np.zeros(size), np.zeros(size)
        rest_top[0], rest_low[-1] = -square, pivot[-1] - square
        for i in range(size - 1):
            top[i] = rest_top[i] + pivot[i] or tiny
            down[i] = pivot[i] * ratio[i] / top[i]
            rest_top[i + 1] = down[i] * ratio[i] * rest_top[i] - square
        for i in range(size - 2, -1, -1):
            low[i + 1] = pivot[i] * ratio[i] ** 2 + rest_low[i + 1] or tiny
            up[i] = ratio[i] * pivot[i] / low[i + 1]
            rest_low[i] = rest_low[i + 1] * pivot[i] / low[i + 1] - square
        meeting = rest_top + rest_low + square
        k = int(np.argmin(np.abs(meeting)))
        pivots = np.concatenate([top[:k], [meeting[k] or tiny], low[k + 1 :]])
        z = np.zeros(size)
        z[k] = 1.0
        for _ in range(4):
            for i in range(k):
                z[i + 1] -= down[i] * z[i]
            for i in range(size - 2, k - 1, -1):
                z[i] -= up[i] * z[i + 1]
            z /= pivots
            for i in range(k - 1, -1, -1):
                z[i] -= down[i] * z[i + 1]
            for i in range(k, size - 1):
                z[i + 1] -= up[i] * z[i]
            z /= np.max(np.abs(z))
            before = np.linalg.norm(z)
            for other in [*found, *found]:
                z -= other * (other @ z)
            if np.linalg.norm(z) < 1e-12 * before:
                z = draw.normal(size=size)
            z /= np.linalg.norm(z)
        found.append(z)
    return np.array(found).reshape(-1, size)


@dataclass
class Whitening:
    """What ``whitened`` needs: the fitted directions and the exact sums behind them."""

    n: int
    """Distinct rounded vectors."""
    sums: list[int]
    """Their sum in each dimension."""
    directions: np.ndarray
    """Unit vectors as rows, by falling variance; those without variance are left out."""
    variances: np.ndarray
    total_variance: float
    identity_error: float
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def rounded_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, x) with x = floor(256 * entry) for every vector without null, infinite and undefined entries.

    Null and empty vectors are left out, as are those shorter than the longest one.
    """
    entries = F.transform(F.col(vector_column).cast("array<double>"), lambda c: F.floor(256 * c))
    finite = F.forall(F.col(vector_column), lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where((F.size(vector_column) > 0) & finite)
    length = usable.agg(F.max(F.size(vector_column))).first()[0]
    return usable.where(F.size(vector_column) == F.lit(length)).select(F.col(id_column).alias("id"), entries.alias("x"))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def fit_whitening(rounded: DataFrame, components: int) -> Whitening:
    """The ``components`` directions of largest variance over the distinct vectors; fewer if others have no variance."""
    distinct = stored(rounded.select("x").distinct())
    first = distinct.first()
    if first is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    length = len(first.x)
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(length)]).first()
    model = Whitening(n, sums, np.zeros((0, length)), np.zeros(0), 0.0, 0.0)

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.concatenate([a, b]).reshape(-1, length), mode="r").ravel()

    def reduce_rows(factor: np.ndarray, batch: pa.RecordBatch) -> None:
        for start in range(0, batch.num_rows, 4 * length):
            factor[:] = merge(factor, model.centred(_matrix(batch.column(0).slice(start, 4 * length), length)).ravel())

    factor = merged_sketch(distinct, lambda: np.zeros(length**2), reduce_rows, merge).reshape(length, length)
    scale = float(np.abs(factor).max()) or 1.0
    a, b, right = bidiagonal(factor / scale)
    squares = squared_singular_values(a, b)
    # What rounding alone leaves in a direction without variance is not one.
    squares_kept = squares[:components][squares[:components] > (length * EPS) ** 2 * squares[0]]
    model.directions = singular_directions(a, b, squares_kept) @ right.T
    model.variances = squares_kept * scale**2 / n
    model.total_variance = float((factor**2).sum()) / n
    kept = len(squares_kept)

    def add_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        w = np.column_stack([np.ones(batch.num_rows), model.whiten(_matrix(batch.column(0), length))])
        total += (w.T @ w).ravel()

    products = merged_sketch(distinct, lambda: np.zeros((kept + 1) ** 2), add_products, np.add).reshape(kept + 1, kept + 1) / n
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    model.identity_error = float(np.abs(covariance - np.eye(kept)).max(initial=0))
    return model


def whitened(rounded: DataFrame, model: Whitening) -> DataFrame:
    """(id, whitened, deviation) for each rounded vector: its coordinates, and how far it lies from the mean.

    The deviation is the squared distance from the mean times n squared, an exact integer; null
    if it has more than 38 digits.
    """
    shared = rounded.sparkSession.sparkContext.broadcast(model)
    schema = rounded.select("id", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")).schema

    def apply(batches: Batches) -> Batches:
        fit = shared.value
        sums = np.array(fit.sums)
        for batch in batches:
            x = _matrix(batch.column(1), len(sums))
            furthest = fit.n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
            exact = np.int64 if len(sums) * furthest**2 < 2**63 else object
            deviation = ((fit.n * x.astype(exact) - sums.astype(exact)) ** 2).sum(1)
            if exact is object:
                deviation = [Decimal(value) if value < 10**38 else None for value in deviation]
            values = fit.whiten(x)
            ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel())), pa.array(deviation).cast(pa.decimal128(38, 0))],
                schema.names)

    return rounded.mapInArrow(apply, schema)
