"""Whiten embeddings with the singular values of their centred rows.

Blocks of centred rows are reduced to small triangles by QR, and triangles to one,
64 at a time.  No covariance matrix is formed, so small variances keep their digits.
Householder reflections turn the last triangle into an upper bidiagonal matrix.  The
differential quotient-difference algorithm with shifts (dqds) finds its singular
values, and twisted factorisations find the direction that belongs to each.

Embeddings are compared and summed as whole numbers, 256 to the unit, so equal
vectors count once and the mean is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored

UNITS = 256
#: Triangles that one task reduces to the next one.
FAN_IN = 64
_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``B`` with ``matrix = U B V'``, and ``V``."""
    a, size = matrix.astype(float).copy(), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        scale = np.abs(x).max()
        if scale == 0:
            return np.zeros_like(x)
        v = x / scale
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / np.linalg.norm(v)

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds.

    A pass without a shift also gives bounds for the smallest value: it lies between
    1 / trace of the inverse and the smallest intermediate value.  The next pass shifts by
    their mean, or by the lower bound if that was too much, so no quotient turns negative.
    """
    found: list[float] = []
    todo = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while todo:
        q, e, total = todo.pop()
        if len(q) == 1:
            found.append(total + q[0])
            continue
        # An upper element too small to change a value parts the matrix in two.
        small = [_EPS / 4 * (total + min(pair)) for pair in zip(q, q[1:])]
        cut = next((k for k, x in enumerate(e) if x <= small[k] and x * q[k + 1] <= small[k] ** 2), None)
        if cut is not None:
            todo += [(q[: cut + 1], e[:cut], total), (q[cut + 1 :], e[cut + 1 :], total)]
            continue
        q, e, steps = _pass(q, e, 0.0)
        least = min(steps)
        if least > 0:
            low = (1 - 8 * len(q) * _EPS) / sum(1 / d for d in steps)
            for shift in ((low + least) / 2, low):
                next_q, next_e, steps = _pass(q, e, shift)
                if min(steps) >= 0:
                    q, e, total = next_q, next_e, total + shift
                    break
        todo.append((q, e, total))
    return np.sort(np.array(found))[::-1]


def _pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transformation, and its intermediate values; a negative one means that the shift was too large."""
    d = q[0] - shift
    next_q, next_e, steps = [], [], [d]
    for following, x in zip(q[1:], e):
        pivot = d + x
        ratio = following / pivot if pivot else 0.0
        next_q.append(pivot)
        next_e.append(x * ratio)
        d = d * ratio - shift
        steps.append(d)
        if d < 0:
            break
    return [*next_q, d], next_e, steps


class Twisted:
    """``B'B - value`` as a twisted factorisation: from both ends to the row with the smallest pivot."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float) -> None:
        q, e, joint = diagonal**2, upper**2, diagonal[:-1] * upper
        size, tiny = len(q), _EPS * max(value, q.max()) or 1.0
        down, below, s = np.zeros(size), np.zeros(size - 1), np.full(size, -value)
        up, above, p = np.zeros(size), np.zeros(size - 1), np.full(size, q[-1] - value)
        for i in range(size - 1):
            down[i] = s[i] + q[i] or tiny
            below[i] = joint[i] / down[i]
            s[i + 1] = s[i] * e[i] / down[i] - value
        for i in range(size - 2, -1, -1):
            up[i + 1] = e[i] + p[i + 1] or tiny
            above[i] = joint[i] / up[i + 1]
            p[i] = p[i + 1] * q[i] / up[i + 1] - value
        pivots = s + p + value
        self.twist = int(np.abs(pivots).argmin())
        self.below, self.above = below, above
        self.pivots = np.concatenate([down[: self.twist], [max(abs(pivots[self.twist]), tiny)], up[self.twist + 1 :]])

    def solve(self, x: np.ndarray) -> np.ndarray:
        """``(B'B - value) ** -1 @ x``, scaled to length 1."""
        x, size = x.copy(), len(x)
        for i in range(self.twist):
            x[i + 1] -= self.below[i] * x[i]
        for i in range(size - 1, self.twist, -1):
            x[i - 1] -= self.above[i - 1] * x[i]
        x /= self.pivots
        x /= np.abs(x).max()
        for i in range(self.twist - 1, -1, -1):
            x[i] -= self.below[i] * x[i + 1]
        for i in range(self.twist + 1, size):
            x[i] -= self.above[i - 1] * x[i - 1]
        return x / np.linalg.norm(x)


def directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a matrix and their right singular vectors, as columns."""
    diagonal, upper, right = bidiagonalise(triangle)
    values = squared_singular_values(diagonal, upper)
    values = values[values > len(values) * _EPS * values[0]][:count]
    vectors = np.zeros((len(diagonal), len(values)))
    for i, value in enumerate(values):
        factors = Twisted(diagonal, upper, value)
        start = np.zeros(len(diagonal))
        start[factors.twist] = 1.0
        vector = factors.solve(start)
        # Directions of values that are close together are kept at right angles.
        near = vectors[:, :i][:, np.abs(values[:i] - value) <= 1e-3 * values[0]]
        if near.shape[1]:
            vector += 1e-3 * np.cos(np.arange(len(vector)) * (i + 1.0))
            for _ in range(4):
                vector = factors.solve(vector - near @ (near.T @ vector))
                vector -= near @ (near.T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return values, right @ vectors


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(rows: DataFrame, function, dims: int, kind: str) -> np.ndarray:
    """The sum over all rows of ``function(matrix of rows)``, an array; ``kind`` is its type.

    Every task adds up its own rows, and Spark adds up the tasks place by place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(_matrix(batch.column("x"), dims)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    parts = rows.mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    return np.array([r["total"] for r in parts.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()])


def _reduced(blocks: Iterator[np.ndarray], dims: int) -> bytes:
    """The triangle of all blocks of rows, one below the other."""
    triangle = np.zeros((dims, dims))
    for block in blocks:
        triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
    return triangle.tobytes()


def _triangle(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangle of all centred rows, by a tree of QR reductions."""
    dims = len(mean)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _reduced((_matrix(batch.column("x"), dims) - mean for batch in batches), dims)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "triangle": [made]})

    def further(group: pa.Table) -> pa.Table:
        blocks = (np.frombuffer(raw, float).reshape(dims, dims) for raw in group["triangle"].to_pylist())
        return pa.table({"part": [group["part"][0].as_py() // FAN_IN], "triangle": [_reduced(blocks, dims)]})

    schema = "part long, triangle binary"
    parts, level = stored(rows.mapInArrow(first, schema), "triangles-0"), 0
    while parts.count() > 1:
        level += 1
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(further, schema)
        parts = stored(parts, f"triangles-{level}")
    return np.frombuffer(parts.first()["triangle"], float).reshape(dims, dims)


def _exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row, the sum of ``(n * x - sums) ** 2``; NULL where it exceeds a long."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    if largest**2 * len(sums) < 1 << 63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    totals = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([total if total < 1 << 63 else None for total in totals], pa.int64())


def whole_vectors(vector: str) -> Column:
    """The entries of a vector as whole numbers, 256 to the unit, rounded down; NULL unless all are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * UNITS)))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """The first whitened components of every vector: centred, uncorrelated, with variance 1.

    Directions are fitted to the distinct vectors and numbered by falling variance.
    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean, times ``n`` squared, exact; NULL beyond a long),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity).

    Vectors that are NULL or hold a NULL or a number that is not finite are left out.
    Shorter vectors count as filled up with zeros.  Repeated rows come back as often as
    they occur.  A direction without variance has no rows, so equal vectors alone, a single
    one or none give an empty result.
    """
    whole = rows.select(F.col(key), whole_vectors(vector).alias("x")).filter("x is not null")
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
    schema += "whitened double, explained double, identity_error double"
    dims = whole.agg(F.max(F.size("x"))).first()[0]
    if not dims:
        return rows.sparkSession.createDataFrame([], schema)
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    whole = whole.withColumn("x", filled)
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    n, sums = distinct.count(), _sums(distinct, lambda x: x.sum(axis=0), dims, "long")
    mean = sums / n
    triangle = _triangle(distinct, mean)
    variance = (triangle**2).sum() / n
    if not variance:
        return rows.sparkSession.createDataFrame([], schema)
    values, axes = directions(triangle / np.sqrt(n), components)
    scaled, count = axes / np.sqrt(values), len(values)

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return (white.T @ white).ravel()

    covariance = _sums(distinct, products, dims, "double").reshape(count, count) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _exact_deviations(x, n, sums).take(each),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(project, schema)
