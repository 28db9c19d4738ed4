"""Whitens embeddings: independent components of unit variance, from an incrementally updated eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of its vectors' scatter matrix.
A new vector, less the mean so far, changes that matrix by a rank-one term; the new
eigenvalues are the roots of the secular equation, one between each two old ones.
Directions that the vector doesn't touch, and all but one of equal eigenvalues, are left out of it
(deflation). Partitions are combined in a tree by the same update, one for each
eigenvector of the other side and one for the difference of means.

A last pass projects all vectors on the basis found and decomposes their covariance
there (Rayleigh-Ritz), which removes the rounding errors of the many small updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored

# Partitions combined in one task.
FAN = 16
EPS = np.finfo(float).eps


def _roots(d: np.ndarray, z2: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 / rho + sum(z2 / (d - root)) = 0`` for ascending ``d``, and ``d - root`` for each pair.

    One root lies above each ``d``. It is kept as its distance from the nearer pole, so that
    small distances lose no digits.
    """
    k = len(d)
    above = np.append(d[1:], d[-1] + rho * z2.sum())
    half = (above - d) / 2
    with np.errstate(all="ignore"):
        in_lower = 1 / rho + (z2[:, None] / (d[:, None] - (d + half))).sum(0) > 0
        in_lower[-1] = True
        pole = np.where(in_lower, d, above)
        low, high = np.where(in_lower, 0, -half), np.where(in_lower, half, 0)
        high[-1] *= 2
        gaps, at, own = d[:, None] - pole, (low + high) / 2, np.tri(k).T
        for _ in range(80):
            t = gaps - at
            inverse = 1 / t
            f = 1 / rho + z2 @ inverse
            low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
            done = (np.abs(f) <= 4 * k * EPS * (1 / rho + z2 @ np.abs(inverse))) | (high - low <= 2 * EPS * np.abs(at))
            if done.all():
                break
            # A sum of two simple fractions with the same value and slopes, one for the poles on each side.
            inverse *= inverse
            rest = z2 @ inverse
            inverse *= own
            below = z2 @ inverse
            rest -= below
            t1, t2 = np.diagonal(t), np.append(np.diagonal(t, -1), 0)
            c = f - t1 * below - t2 * rest
            a, b = (t1 + t2) * f - t1 * t2 * (below + rest), t1 * t2 * f
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = t1[-1] + t1[-1] ** 2 * below[-1] / c[-1]
            ahead = at + step
            at = np.where(done, at, np.where((ahead > low) & (ahead < high), ahead, (low + high) / 2))
    return pole + at, gaps - at


def rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, rho: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors of ``vectors diag(values) vectors' + rho change change'``."""
    z = vectors.T @ change
    size = float(z @ z)
    if not size or rho <= 0:
        return values, vectors
    z, rho = z / np.sqrt(size), rho * size
    close = 8 * EPS * max(abs(values[-1]), rho)
    # Equal eigenvalues: a reflection leaves the change in one direction of their space.
    borders = np.flatnonzero(np.diff(values) > close) + 1
    for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(values)]):
        if end - start > 1 and np.any(z[start + 1:end]):
            u = z[start:end].copy()
            length = np.sqrt(u @ u)
            u[0] += np.copysign(length, u[0])
            own = vectors[:, start:end]
            vectors = vectors.copy()
            vectors[:, start:end] = own - np.outer(own @ u, u) * (2 / (u @ u))
            z[start], z[start + 1:end] = -np.copysign(length, u[0]), 0
    live = np.flatnonzero(rho * np.abs(z) > close)
    d = values[live]
    found, distance = _roots(d, z[live] ** 2, rho)
    # The change for which the roots are exact; with it the new vectors stay at right angles.
    apart = d[None, :] - d[:, None]
    np.fill_diagonal(apart, 1)
    weights = np.copysign(np.sqrt(np.prod(np.abs(distance / apart), axis=1)), z[live])
    turn = weights[:, None] / distance
    turn /= np.sqrt((turn * turn).sum(0))
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[live], new_vectors[:, live] = found, vectors[:, live] @ turn
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


class Spectrum:
    """Number, sums, mean and scattered directions of the vectors seen so far."""

    def __init__(self, size: int):
        self.n, self.sums, self.mean = 0, [0] * size, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, row: np.ndarray) -> None:
        apart = row - self.mean
        self.values, self.vectors = rank_one(self.values, self.vectors, apart, self.n / (self.n + 1))
        self.n += 1
        self.mean += apart / self.n

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = rank_one(self.values, self.vectors, vector, value)
        apart, n = other.mean - self.mean, self.n + other.n
        self.values, self.vectors = rank_one(self.values, self.vectors, apart, self.n * other.n / n)
        self.mean += apart * (other.n / n)
        self.n, self.sums = n, [a + b for a, b in zip(self.sums, other.sums)]


def _matrix(m: np.ndarray) -> bytes:
    return np.ascontiguousarray(m, "<f8").tobytes()


_SPECTRUM = "part bigint, n bigint, sums array<string>, mean binary, `values` binary, vectors binary"


def _spectrum_rows(part: int, s: Spectrum) -> pa.Table:
    return pa.table([[part], [s.n], [list(map(str, s.sums))], *[pa.array([_matrix(m)], pa.binary()) for m in (s.mean, s.values, s.vectors)]],
                    names=["part", "n", "sums", "mean", "values", "vectors"])


def _spectrum(row: dict) -> Spectrum:
    s = Spectrum(len(row["sums"]))
    s.n, s.sums = row["n"], list(map(int, row["sums"]))
    s.mean, s.values = np.frombuffer(row["mean"]).copy(), np.frombuffer(row["values"])
    s.vectors = np.frombuffer(row["vectors"]).reshape(len(s.sums), -1)
    return s


def _combined(parts: DataFrame, merge: Callable[[pa.Table], pa.Table], schema: str) -> dict | None:
    """One row from the rows of all partitions, merged in groups of sixteen until one is left."""
    parts = stored(parts, "parts")
    while last := parts.agg(F.max("part")).first()[0]:
        groups = parts.withColumn("part", F.floor(F.col("part") / FAN)).groupBy("part")
        parts = stored(groups.applyInArrow(merge, schema), "parts")
    return None if last is None else parts.toArrow().to_pylist()[0]


def _entries(column: pa.Array, n: int = 1) -> np.ndarray:
    """Vectors as whole numbers, in thousandths or so: ``floor(1024 c) + 100000``.

    Plain Python integers are used where ``n`` times an entry would not fit 64 bits.
    """
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * 1024).reshape(len(column), -1)
    if scaled.size and (np.abs(scaled).max() + 100_000) * n >= 2.0 ** 62:
        return np.frompyfunc(int, 1, 1)(scaled) + 100_000
    return scaled.astype(np.int64) + 100_000


def _spectra(rows: DataFrame) -> dict | None:
    """The merged spectrum of all vectors."""

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = None
        for batch in batches:
            x = _entries(batch.column("vector"), len(batch))
            if len(x):
                s = s or Spectrum(x.shape[1])
                s.sums = [a + int(b) for a, b in zip(s.sums, x.sum(0), strict=True)]
                for row in x.astype(float):
                    s.add(row)
        if s:
            yield from _spectrum_rows(TaskContext.get().partitionId(), s).to_batches()

    def merged(group: pa.Table) -> pa.Table:
        first, *others = map(_spectrum, group.sort_by("mean").to_pylist())
        for s in others:
            first.merge(s)
        return _spectrum_rows(group.column("part")[0].as_py(), first)

    return _combined(rows.select("vector").mapInArrow(updated, _SPECTRUM), merged, _SPECTRUM)


def _covariance(rows: DataFrame, n: int, sums: list[int], basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' projections on the columns of ``basis``."""
    schema, k = "part bigint, mean binary, products binary", basis.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            y = _centred(_entries(batch.column("vector"), n), n, sums).astype(float) / n @ basis
            mean += y.sum(0) / n
            products += y.T @ y / n
        yield from rows_of(TaskContext.get().partitionId(), mean, products).to_batches()

    def rows_of(part: int, mean: np.ndarray, products: np.ndarray) -> pa.Table:
        return pa.table([[part], [_matrix(mean)], [_matrix(products)]], names=["part", "mean", "products"])

    def merged(group: pa.Table) -> pa.Table:
        add = lambda name: np.sum([np.frombuffer(v) for v in group.column(name).to_pylist()], axis=0)
        return rows_of(group.column("part")[0].as_py(), add("mean"), add("products"))

    found = _combined(rows.select("vector").mapInArrow(summed, schema), merged, schema)
    mean = np.frombuffer(found["mean"])
    return np.frombuffer(found["products"]).reshape(k, k) - np.outer(mean, mean)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n x - sums``, exactly."""
    return x * n - np.array(sums, x.dtype)


def _squares(centred: np.ndarray) -> list[int | None]:
    """Exact sums of squares per row; null where one doesn't fit 64 bits."""
    if centred.size and float(np.abs(centred).max()) ** 2 * centred.shape[1] >= 2.0 ** 62:
        return [s if s < 1 << 63 else None for s in ((centred.astype(object)) ** 2).sum(1)]
    return (centred ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 8) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``: up to ``most`` components per vector.

    Entries are first rounded to whole numbers, ``floor(1024 c) + 100000``. Components are
    the eigenvectors of their covariance, numbered from 1 by falling variance; ``whitened``
    is the projection of a vector less the mean, over the component's standard deviation
    (null where that is zero), and ``explained`` the component's share of all variance. ``n`` counts the vectors and ``deviation`` is
    the sum of squares of ``n`` times the distance from the mean, exact, null above 64 bits. ``identity_error`` is
    the largest difference between the covariance of the whitened vectors and the identity.

    Vectors that are null, empty or hold null or non-finite entries are dropped; all others
    must be of one length. Repeated rows and null keys stay.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = _spectra(rows)
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums = found["n"], list(map(int, found["sums"]))
    basis = np.linalg.qr(np.frombuffer(found["vectors"]).reshape(len(sums), -1))[0]
    variances, turn = np.linalg.eigh(_covariance(rows, n, sums, basis))
    variances, basis = np.maximum(variances[::-1], 0), (basis @ turn)[:, ::-1]
    total, k = variances.sum(), min(most, len(sums))
    flat = variances[:k] <= 64 * EPS * total
    scale = basis[:, :k] / np.sqrt(np.where(flat, 1, variances[:k]))
    live = scale[:, ~flat]
    error = float(np.abs(_covariance(rows, n, sums, live) - np.eye(live.shape[1])).max()) if live.size else 0.0
    explained = variances[:k] / total if total else np.zeros(k)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, size = _centred(_entries(batch.column("vector"), n), n, sums), len(batch)
            values = centred.astype(float) / n @ scale
            repeat = pa.array(np.repeat(np.arange(size), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(repeat), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)), pa.array(_squares(centred), pa.int64()).take(repeat),
                pa.array(values.ravel(), mask=np.tile(flat, size)), pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error))],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)
