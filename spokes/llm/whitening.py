"""Whitening of embedding vectors by an eigendecomposition that grows vector by vector.

Every task takes in its centred vectors one at a time: a rank-one update moves
the eigenvalues to the roots of a secular equation, after components that the
vector doesn't touch, or that share an eigenvalue, have been set aside. The tasks'
spectra are combined in a tree by further rank-one updates. A last pass over all
vectors projects them on the combined basis and solves the small problem that is
left (Rayleigh-Ritz), which makes the components exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.session import staged

#: Vectors lie on a grid of this many steps to a unit, moved up to whole positive numbers.
STEPS, ORIGIN = 64, 1_000_000
EPSILON = np.finfo(float).eps
#: Steps towards a root. Four or five are usual; more only bound the search.
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root))``.

    One root lies above each pole. It is sought from the nearer of its two
    neighbouring poles, so that the difference to that pole stays exact, by fitting
    a simple rational function to either side's terms.
    """
    size = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    own = np.arange(size)
    middle = poles[:, None] * -1 + poles - gaps[:, None] / 2
    from_right = (1 + (weights / middle).sum(1) < 0) & (own < size - 1)
    shifted = poles - poles[own + from_right][:, None]
    left, right = np.where(from_right, -gaps, 0), np.where(from_right, 0, gaps)
    low, high = np.where(from_right, -gaps / 2, 0), np.where(from_right | (own == size - 1), right, gaps / 2)
    root, below = (low + high) / 2, own[:, None] >= own
    for _ in range(MOST_STEPS):
        away = shifted - root[:, None]
        terms = weights / away
        slopes = terms / away
        lower, lower_slope = (terms * below).sum(1), (slopes * below).sum(1)
        upper, upper_slope = terms.sum(1) - lower, slopes.sum(1) - lower_slope
        value = 1 + lower + upper
        open_roots = np.abs(value) > 4 * EPSILON * (size * (1 + upper - lower) + np.abs(root) * (lower_slope + upper_slope))
        if not open_roots.any():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        to_left, to_right = left - root, right - root
        constant = value - lower_slope * to_left - upper_slope * to_right
        a, b = lower_slope * to_left ** 2, upper_slope * to_right ** 2
        linear = constant * (left + right) + a + b
        last = constant * left * right + a * right + b * left
        with np.errstate(divide="ignore", invalid="ignore"):
            new = 2 * last / (linear + np.sqrt(np.maximum(linear ** 2 - 4 * constant * last, 0)))
        root = np.where(open_roots, np.where((new > low) & (new < high), new, (low + high) / 2), root)
    return shifted - root[:, None]


@dataclass
class Spectrum:
    """Eigenvalues, rising, and eigenvectors, as columns, of a sum of outer products."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in the outer product of ``vector`` with itself."""
        values, vectors = self.values, self.vectors
        along = vectors.T @ vector
        length = np.sqrt(along @ along)
        tolerance = 8 * EPSILON * max(values[-1], length ** 2)
        along[np.abs(along) * length <= tolerance] = 0
        touched = np.flatnonzero(along)
        near = np.diff(values[touched]) <= 2 * tolerance * length / np.minimum(np.abs(along[touched[1:]]), np.abs(along[touched[:-1]]))
        for i, j in zip(touched, touched[1:]) if near.any() else ():
            size = np.hypot(along[i], along[j])
            cos, sin = along[j] / size, along[i] / size
            if (values[j] - values[i]) * abs(cos * sin) <= tolerance:
                vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[cos, sin], [-sin, cos]])
                along[i], along[j] = 0, size
        touched = np.flatnonzero(along)
        if not len(touched):
            return
        poles = values[touched]
        away = secular_roots(poles, along[touched] ** 2)
        # The vector for which the roots found are exact keeps the eigenvectors orthogonal.
        between = np.abs(poles[:, None] - poles)
        np.fill_diagonal(between, 1)
        exact = np.exp((np.log(np.abs(away)).sum(0) - np.log(between).sum(0)) / 2) * np.sign(along[touched])
        turned = (exact / away).T
        turned /= np.sqrt((turned ** 2).sum(0))
        vectors[:, touched] = vectors[:, touched] @ turned
        values[touched] = poles - np.diagonal(away)
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum, one eigenvector after the other."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)

    def packed(self) -> bytes:
        return np.concatenate((self.values[None], self.vectors)).tobytes()

    @classmethod
    def unpacked(cls, packed: bytes, size: int) -> Spectrum:
        rows = np.frombuffer(packed).reshape(size + 1, size)
        return cls(rows[0].copy(), rows[1:].copy())


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the fit list's length ``n`` and ``sums``, and the components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Vectors less their mean: whole steps first, then the rest, so that no digits are lost."""
        whole, rest = np.divmod(self.sums, self.n)
        return (grid - whole).astype(float) - rest / self.n

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.components / np.sqrt(self.eigenvalues)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` in whole steps.

    Vectors that are null, empty or shorter than the longest, or that hold a null, NaN or infinite entry, are dropped.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    longest = kept.agg(F.max(F.size("embedding"))).head()[0] or 0
    return kept.where(F.size("embedding") == longest).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, function, dtype: type) -> np.ndarray | None:
    """The sum over all rows' ``function(matrix)``: one array a task, then companies of tasks, then all."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in _matrices(batches):
            part = function(matrix)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.astype(dtype).tobytes()]})

    def add(parts: Iterable[bytes]) -> bytes:
        return sum(np.frombuffer(p, dtype) for p in parts).tobytes()

    parts = _in_companies(rows.select("x").mapInArrow(each, "part binary"), add)
    return np.frombuffer(parts, dtype) if parts else None


def _in_companies(parts: DataFrame, add) -> bytes | None:
    """Combine every task's ``part``: first in companies of tasks, then the companies' results."""
    def combine(rows: pa.Table) -> pa.Table:
        return pa.table({"part": [add(p.as_py() for p in rows["part"])]})

    company = F.floor(F.sqrt(F.spark_partition_id())).cast("int")
    once = parts.withColumn("company", company).groupBy("company").applyInArrow(combine, "part binary")
    row = once.withColumn("company", F.lit(0)).groupBy("company").applyInArrow(combine, "part binary").head()
    return bytes(row.part) if row else None


def fit(grid: DataFrame, most: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors ``x``; none if there is no variance.

    At most ``most`` components are kept, and none without variance.
    """
    vectors = staged(grid.select("x").distinct(), "distinct-vectors")
    counted = _summed(vectors, lambda x: np.r_[len(x), x.sum(0)], np.int64)
    if counted is None:
        return None
    n, sums = int(counted[0]), counted[1:]
    size = len(sums)
    start = Whitening(n, sums, np.eye(size), np.ones(size), 0.0)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for matrix in _matrices(batches):
            for vector in start.centred(matrix):
                spectrum.add(vector)
        yield pa.RecordBatch.from_pydict({"part": [spectrum.packed()]})

    def merge(parts: Iterable[bytes]) -> bytes:
        total, *others = (Spectrum.unpacked(p, size) for p in parts)
        for other in others:
            total.merge(other)
        return total.packed()

    basis = Spectrum.unpacked(_in_companies(vectors.mapInArrow(grow, "part binary"), merge), size).vectors

    def outer(x: np.ndarray) -> np.ndarray:
        projected = start.centred(x) @ basis
        return (projected.T @ projected).ravel()

    covariance = _summed(vectors, outer, float).reshape(size, size) / n
    eigenvalues, turned = np.linalg.eigh(covariance)
    kept = [i for i in range(size - 1, -1, -1) if eigenvalues[i] > EPSILON * size * eigenvalues[-1]][:most]
    if not kept or eigenvalues[-1] <= 0:
        return None
    model = Whitening(n, sums, basis @ turned[:, kept], eigenvalues[kept], float(np.trace(covariance)))

    def spread(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return (white.T @ white).ravel()

    error = np.abs(_summed(vectors, spread, float).reshape(len(kept), -1) / n - np.eye(len(kept))).max()
    return Whitening(n, sums, model.components, model.eigenvalues, model.total, float(error))


def _deviation(x: np.ndarray, model: Whitening) -> pa.Array:
    """The exact sum of ``(n x - S)**2``; null where it is too large for a long."""
    apart = x * model.n - model.sums
    fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
    return pa.array((apart ** 2).sum(1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Every vector's coordinates on the components of all distinct vectors, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored, and
    repeated rows stay but count once in the fit. Entries are taken in steps of
    1/64. One row per vector and ``component`` (from 1): ``n``, the distinct
    vectors; ``deviation``, the vector's exact squared distance from the mean
    times n squared; ``whitened``; ``explained``, the component's share of the
    variance; and ``identity_error``, how far the whitened covariance is from the
    identity. Without any variance there are no components and no rows.
    """
    grid = grid_vectors(vectors)
    model = fit(grid, most)
    key = vectors.schema["vec_id"]
    schema = T.StructType([key, *T.StructType.fromDDL("deviation long, whitened array<double>")])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch]):
                white = model.whitened(x)
                starts = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], _deviation(x, model), pa.ListArray.from_arrays(starts, white.ravel())], schema.names)

    def constants(values: np.ndarray) -> Column:
        return F.array(*map(F.lit, values.tolist()))

    if model is None:
        return grid.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")))).limit(0)
    each = grid.mapInArrow(project, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(constants(model.eigenvalues / model.total), F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
