"""Whitening of vectors: directions without correlation, each of variance one.

The scatter of the vectors is never built from raw sums, which lose their digits when vectors lie
far from zero. Each task keeps the eigenvectors and eigenvalues of what it has read and adds one
vector at a time: a rank-one change, whose eigenvalues are the roots of a secular equation. Two
tasks' spectra combine by the same step, once per eigenvector of the second. A last pass over all
vectors measures the scatter in the basis so found and corrects it to double precision.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial results that one task of a reduction combines.
FAN_IN = 16
# Eigenvalues below this share of the largest are taken for zero.
RANK_TOLERANCE = 1e-12
EPS = np.finfo(float).eps


class Spectrum:
    """Number, mean and eigen-decomposed scatter ``basis @ diag(values) @ basis.T`` of some vectors."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.basis = np.zeros(size), np.eye(size)

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.basis.ravel()])

    @classmethod
    def unpack(cls, packed: np.ndarray, size: int) -> Spectrum:
        found = cls(size)
        found.n, found.mean, found.values = int(packed[0]), packed[1:size + 1].copy(), packed[size + 1:2 * size + 1].copy()
        found.basis = packed[2 * size + 1:].reshape(size, size).copy()
        return found

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector. The scatter about the mean changes by a multiple of the outer product of
        its distance from the old mean."""
        gap = vector - self.mean
        self.change(gap, self.n / (self.n + 1))
        self.n += 1
        self.mean += gap / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        for value, axis in zip(other.values, other.basis.T):
            if value > 0:
                self.change(axis, value)
        gap, total = other.mean - self.mean, self.n + other.n
        if self.n and other.n:
            self.change(gap, self.n * other.n / total)
        if total:
            self.mean += gap * (other.n / total)
        self.n = total

    def change(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` to the scatter."""
        part = self.basis.T @ vector
        size = weight * (part @ part)
        if not size > 0:
            return
        scale = max(self.values[-1], size)
        self._gather_equal(part, 8 * EPS * scale)
        # Deflation: a direction that the vector hardly touches keeps its value.
        live = np.flatnonzero(weight * part * part > (8 * EPS) ** 2 * scale)
        roots, turn = secular_roots(self.values[live], part[live], weight)
        self.values[live] = roots
        self.basis[:, live] = self.basis[:, live] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def _gather_equal(self, part: np.ndarray, near: float) -> None:
        """Deflation of equal values: any basis of their directions will do, so take one in which the
        vector touches only the last of them."""
        close = np.diff(self.values) <= near
        if not close.any():
            return
        edges = np.flatnonzero(~close) + 1
        for group in np.split(np.arange(len(part)), edges):
            length = np.linalg.norm(part[group])
            if len(group) == 1 or length == 0:
                continue
            mirror = part[group].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            self.basis[:, group] -= 2 * np.outer(self.basis[:, group] @ mirror, mirror)
            part[group[:-1]], part[group[-1]] = 0, -np.copysign(length, part[group[-1]])


def secular_roots(poles: np.ndarray, part: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + weight * outer(part, part)``.

    ``poles`` rise and differ, ``part`` has no zeros. Root i lies between pole i and the next one; it is
    kept as a distance from the nearer of the two, so that close roots lose no digits.
    """
    size, square = len(poles), weight * part * part
    width = np.append(np.diff(poles), square.sum() * (1 + 4 * EPS))
    gaps = poles[None, :] - poles[:, None]
    from_left = 1 + (square / (gaps - width[:, None] / 2)).sum(1) >= 0
    from_left[-1] = True
    origin = np.arange(size) + ~from_left
    gaps = gaps[origin]
    left, right = np.where(from_left, 0, -width), np.where(from_left, width, 0)
    low, high = np.where(from_left, 0, -width / 2), np.where(from_left, width / 2, 0)
    high[-1] = width[-1]
    root, below = (low + high) / 2, np.tri(size)
    for _ in range(100):
        inverse = 1 / (gaps - root[:, None])
        squares = inverse * inverse
        value, slope, slope_below = 1 + inverse @ square, squares @ square, (squares * below) @ square
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        done = np.abs(value) <= 8 * EPS * (1 + np.abs(inverse) @ square)
        if done.all():
            break
        # The next guess is the root of a function with the same two nearest poles, value and slope.
        a, b = left - root, right - root
        c = value - a * slope_below - b * (slope - slope_below)
        half, last = ((a + b) * value - a * b * slope) / 2, a * b * value
        spread = np.sqrt(np.maximum(half * half - last * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = root + np.where(half > 0, last / (half + spread), (half - spread) / c)
        middle = (low + high) / 2
        guess = np.where((guess > low) & (guess < high), guess, middle)
        done |= guess == root
        root = np.where(done, root, guess)
        if done.all():
            break
    # Eigenvectors come from the vector for which these very roots are exact. They are then orthogonal
    # even where roots lie close together.
    away = gaps - root[:, None]
    apart = np.where(below > 0, np.append(poles[1:], 0)[:, None], poles[:, None]) - poles[None, :]
    apart[-1] = -1
    exact = np.sqrt(np.abs(np.prod(away / apart, axis=0))) * np.sign(part)
    vectors = exact / away
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return poles[origin] + root, vectors.T


@dataclass
class Whitening:
    """A fitted basis. ``axes`` holds one direction per column, by falling variance; directions without
    variance are left out."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    # Largest entry of the whitened vectors' covariance less the identity, measured over the fitted vectors.
    identity_error: float = 0.0


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor values that are not finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int | None = None) -> Whitening:
    """The whitening basis of a table of vectors.

    A repeated vector counts as often as it occurs. Vectors that are null, or hold nulls or values that
    are not finite, don't count, nor do those of another length than most. Without any vector the basis
    has no directions. ``vectors`` is read four times, so it should be a stored table; ``components``
    limits how many directions are kept.
    """
    rows = vectors.select(F.col(vector_col).cast("array<double>").alias("v")).where(finite(F.col("v")) & (F.size("v") > 0))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    size = common["size"]
    rows = rows.where(F.size("v") == size)

    def spectrum(blocks: Iterator[np.ndarray]) -> np.ndarray:
        found = Spectrum(size)
        for block in blocks:
            for vector in block:
                found.add(vector)
        return found.pack()

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = Spectrum.unpack(a, size)
        found.merge(Spectrum.unpack(b, size))
        return found.pack()

    rough = Spectrum.unpack(_reduce(rows, size, spectrum, merge), size)
    basis, _ = np.linalg.qr(rough.basis)
    mean, scatter = _moments(rows, rough.mean, basis)
    values, turn = np.linalg.eigh(scatter)
    kept = np.argsort(-values)[:components]
    kept = kept[values[kept] > RANK_TOLERANCE * max(values.max(), 0)]
    found = Whitening(rough.n, rough.mean + basis @ mean, values[kept], basis @ turn[:, kept], float(values.sum()))
    if len(kept):
        _, covariance = _moments(rows, found.mean, found.axes / np.sqrt(found.variances))
        found.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return found


def _moments(rows: DataFrame, centre: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of ``(v - centre) @ basis`` over all rows."""
    def sums(blocks: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((basis.shape[1] + 1,) * 2)
        for block in blocks:
            moved = np.column_stack([(block - centre) @ basis, np.ones(len(block))])
            total += moved.T @ moved
        return total.ravel()

    total = _reduce(rows, len(centre), sums, np.add).reshape((basis.shape[1] + 1,) * 2)
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return mean, total[:-1, :-1] / n - np.outer(mean, mean)


def _reduce(rows: DataFrame, size: int, start: Callable[[Iterator[np.ndarray]], np.ndarray],
            merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One array from all rows: ``start`` makes one of each task's vectors, then ``merge`` combines
    ``FAN_IN`` of them to a task until one is left."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = start(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) for batch in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [found.tobytes()]})

    def combine(states: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(state) for state in states.sort_by("part")["state"].to_pylist()]
        return pa.table({"part": [states["part"][0].as_py() // FAN_IN], "state": [functools.reduce(merge, arrays).tobytes()]})

    kind, count = "part bigint, state binary", rows.rdd.getNumPartitions()
    parts = rows.select("v").mapInArrow(first, kind)
    while count > 1:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, kind)
        count = math.ceil(count / FAN_IN)
    return np.frombuffer(parts.first()["state"])


def whiten(vector: Column, basis: Whitening) -> Column:
    """Coordinates of a vector along the basis, each divided by its deviation: ``array<double>``.

    Null for vectors that are null, not finite or of another length than the basis.
    """
    size, width = len(basis.mean), basis.axes.shape[1]
    scaled = basis.axes / np.sqrt(basis.variances)
    mean = basis.mean

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = (vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - mean) @ scaled
        ends = np.append(0, np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))) * width
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=vectors.is_null())

    if not width:
        return F.when(finite(vector) & (F.size(vector) == size), F.array().cast("array<double>"))
    return project(F.when(finite(vector) & (F.size(vector) == size), vector.cast("array<double>")))
