"""Whitening of embeddings by contour integration (the FEAST method).

The covariance is gathered in one pass over all vectors.  Its leading eigenvectors are found without a full
decomposition: a contour around an interval of eigenvalues is integrated numerically, and each node
of the quadrature is a solve with a complex shift.  The integral projects random vectors onto the eigenvectors of the interval;
Rayleigh-Ritz extracts these.  Inertia, the signs of the pivots of a shifted factorisation, counts the
eigenvalues in the interval beforehand, so none can be missed.  Only the d x d covariance reaches the driver.

Entries are put on a grid of 1/1024 first, so that sums over vectors are whole numbers: the result does not depend on how
rows are dealt to tasks, as long as the sums stay below 2**53.

Odd input: vectors that are NULL, empty, or hold NULL, infinite or NaN entries take no part, nor do entries too large for the
grid.  If lengths differ, the most frequent one counts (ties: the longer), and others take no part.  Repeated rows
count each time.  Components without variance are left out, so a table of equal vectors, or an empty one, gives an
empty result.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 1024
SHIFT = 100_000
COMPONENTS = 8
LARGEST = 2.0**40  # of a vector's entries on the grid
NODES = 8
BLOCK_ROWS = 4096


def _on_grid(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid positions (whole numbers) of the usable vectors, a block of rows at a time."""
    for begin in range(0, batch.num_rows, BLOCK_ROWS):
        some = batch.slice(begin, BLOCK_ROWS)
        some = some.filter(pc.fill_null(pc.equal(pc.list_value_length(some.column(1)), dimensions), False))
        values = some.column(1).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        x = np.floor(GRID * values.reshape(-1, dimensions)) + SHIFT
        usable = (np.abs(x) < LARGEST).all(axis=1)  # false for NaN as well
        yield some.column(0).filter(pa.array(usable)), x[usable]


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int, dtype: type, tasks: int = 16) -> np.ndarray:
    """The sum of ``part``, an array of ``dtype``, over blocks of rows: within each read task, then in a few tasks, then of their results."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for batch in batches for _, x in _on_grid(batch, dimensions))
        yield packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(sum(np.frombuffer(s, dtype) for batch in batches for s in batch.column(0).to_pylist()))

    def packed(total: np.ndarray | int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([] if isinstance(total, int) else [total.tobytes()], pa.binary())], ["sums"])

    partial = vectors.mapInArrow(read, "sums binary").repartition(tasks).mapInArrow(add, "sums binary")
    return sum((np.frombuffer(r.sums, dtype) for r in partial.collect()), np.zeros(1, dtype))


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia).

    A pivot near zero would spoil those after it; the shift then moves by a hair.
    """
    scale = np.abs(matrix).max()
    for nudge in range(20):
        rest, above = matrix - (shift + nudge * 1e-13 * scale) * np.eye(len(matrix)), 0
        while len(rest):
            at = np.argmax(np.abs(np.diag(rest)))  # symmetric pivoting
            pivot, column = rest[at, at], np.delete(rest[at], at)
            if abs(pivot) <= 1e-14 * scale and np.abs(column).max(initial=0) > 1e-7 * abs(pivot):
                break
            above += pivot > 0
            rest = np.delete(np.delete(rest, at, 0), at, 1)
            rest -= np.outer(column, column / pivot) if pivot else 0
        else:
            return above
    raise ArithmeticError("the covariance has no usable factorisation")


def leading_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues, or a few more where they lie too close, and its count."""
    top = np.abs(matrix).sum(axis=1).max() * (1 + 1e-12)  # no eigenvalue exceeds the largest row sum
    low, high = 0.0, top
    while high - low > 1e-3 * top:  # the largest eigenvalue, roughly
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) else (low, middle)
    end = high + 1e-3 * top
    low, high, count = -1e-9 * top, end, len(matrix)
    while count > wanted and high - low > 1e-9 * top:
        middle = (low + high) / 2
        found = eigenvalues_above(matrix, middle)
        low, high, count = (middle, high, found) if found >= wanted else (low, middle, count)
    return low, end, count


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``count`` eigenvalues in the interval, falling, and their unit eigenvectors as columns."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2
    turn = np.exp(0.5j * np.pi * (1 + points))  # the upper half of the circle; the lower half mirrors it
    size, scale = len(matrix), np.abs(matrix).max()
    width = min(size, 2 * count + 8)
    while True:
        basis, last = np.random.default_rng(width).standard_normal((size, width)), np.inf
        for _ in range(60):
            projected = np.zeros_like(basis)
            for w, t in zip(weights, turn, strict=True):
                solved = np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)
                projected += w / 2 * (radius * t * solved).real
            basis = np.linalg.qr(projected)[0]
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ inner
            inside = (values > low) & (values < high)
            error = np.linalg.norm(matrix @ basis - basis * values, axis=0)[inside].max(initial=0)
            if inside.sum() == count and error <= 1e-13 * size * scale and error >= last / 2:  # as good as rounding allows
                return values[inside][::-1], basis[:, inside][:, ::-1]
            last = error
        if width == size:
            raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")
        width = min(size, 2 * width)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: grid vectors of ``count`` rows, their sums, and the leading components as columns."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float  # of the covariance that whitened vectors have


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fits the transform on all usable vectors; None if there are none or all are equal."""
    values = vectors.select(F.lit(0).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    lengths = values.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return None
    d = common.n
    first = _summed(values, lambda x: np.append(len(x), x.sum(axis=0)).astype(np.int64), d, np.int64)
    count, sums = int(first[0]), first[1:]
    if not count:
        return None
    middle = np.round(sums / count)  # whole, so that centred products stay whole too
    products = _summed(values, lambda x: ((x - middle).T @ (x - middle)).ravel(), d, np.float64)
    rest = (sums - count * middle.astype(np.int64)) / count
    covariance = products.reshape(d, d) / count - np.outer(rest, rest)
    if not np.abs(covariance).max() > 0:
        return None
    low, high, found = leading_interval(covariance, min(components, d))
    variances, directions = eigenpairs_between(covariance, low, high, found)
    kept = np.flatnonzero(variances > 1e-12 * variances[0])[:components]
    variances, directions = variances[kept], directions[:, kept]
    whitener = directions / np.sqrt(variances)
    error = np.abs(whitener.T @ covariance @ whitener - np.eye(len(kept))).max()
    return Whitening(count, sums, directions, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's whitened coordinates: ``id, deviation, whitened array<double>``.

    ``deviation`` is the exact squared distance from the mean on the grid, times the squared number of vectors; NULL if it exceeds 64 bits.
    """
    whole = model.sums // model.count
    left = model.sums - whole * model.count  # the mean is whole + left / count
    whitener = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in _on_grid(batch, len(whole)):
                away = x - whole
                apart = model.count * away - left
                fits = (apart**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                exact = model.count * np.where(fits[:, None], away, 0).astype(np.int64) - np.where(fits[:, None], left, 0)
                whitened = pa.array(((away - left / model.count) @ whitener).ravel())
                places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitener.shape[1])
                columns = [ids, pa.array((exact**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(places, whitened)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(project, "id long, deviation long, whitened array<double>")
