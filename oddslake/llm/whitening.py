"""Whitening of embedding vectors by Chebyshev-filtered subspace iteration.

The vectors are projected on the leading eigenvectors of their covariance and
scaled, so that the projections are uncorrelated and have variance one.

The covariance itself is never built.  A block of directions Q is multiplied
by it in one distributed pass: every task centres its vectors X and adds up
``X' (X Q)``, and Spark adds up the tasks' sums.  A polynomial of the
covariance, evaluated by the Chebyshev recurrence with one pass per degree,
shrinks what the block holds of the unwanted eigenvectors.  QR and a
Rayleigh-Ritz step then give the best eigenvectors within the block.  This is
repeated until the residual of every wanted eigenvector is below a limit.
Only blocks as wide as a vector and a few dozen columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables

COMPONENTS = 32
# Directions in the block beyond the wanted ones; they speed up convergence.
SPARE = 16
# Highest degree of the filter polynomial, and how much more than the weakest
# wanted direction it may amplify the strongest one: beyond the inverse of
# double precision the weak ones would drown.
DEGREE = 12
LARGEST_RATIO = 1e8
# Largest residual of an accepted eigenvector, relative to the largest eigenvalue.
TOLERANCE = 1e-12
# Cycles after which the block gets twice as many directions.
PATIENCE = 5


@dataclass
class Basis:
    """The mean as ``shift + offset``, unit eigenvectors as columns of
    ``axes`` with their eigenvalues in falling order, and the sum of all
    eigenvalues."""

    n: int
    shift: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        # Vectors far from zero keep their low digits when the shift, one of
        # the vectors, is taken off first.
        return (x - self.shift) - self.offset


def clean_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be whitened.

    Rows whose vector is null or empty, or holds null or non-finite entries,
    are left out; so are vectors of another length than the most frequent one
    (of equally frequent lengths, the greatest).
    """
    entry = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", entry))
    length = F.size("vector")
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(length == (usual["length"] if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(block of vectors)`` over all blocks, of ``shape``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    result = np.zeros(int(np.prod(shape)))
    for row in vectors.select("vector").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        result[row[0]] = row[1]
    return result.reshape(shape)


def leading_axes(product: Callable[[np.ndarray], np.ndarray], width: int, trace: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` leading eigenvectors and eigenvalues of a covariance.

    ``product`` multiplies a block by the covariance, whose eigenvalues add up
    to ``trace``.  Fewer are returned when the others are zero.
    """
    draws = np.random.default_rng(0)
    wanted = min(wanted, width)
    block = np.linalg.qr(draws.standard_normal((width, min(width, wanted + SPARE))))[0]
    image = product(block)
    locked, locked_image = np.zeros((width, 0)), np.zeros((width, 0))
    lowest, cycle = np.inf, 0
    while True:
        ritz, turn = np.linalg.eigh(block.T @ image)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - locked @ (locked.T @ image) - block * ritz, axis=0)
        top = max(ritz[0], (locked * locked_image).sum(0).max(initial=0.0))
        lowest = min(lowest, max(0.0, ritz[-1] - error[-1]))

        left = wanted - locked.shape[1]
        accepted = int(np.argmin(np.append(error[:left] <= TOLERANCE * top, False)))
        locked = np.hstack([locked, block[:, :accepted]])
        locked_image = np.hstack([locked_image, image[:, :accepted]])
        block, image, ritz, left = block[:, accepted:], image[:, accepted:], ritz[accepted:], left - accepted
        if left == 0:
            break

        cycle += 1
        if cycle % PATIENCE == 0:
            more = draws.standard_normal((width, min(width - locked.shape[1] - block.shape[1], block.shape[1])))
            block = np.hstack([block, more])
            image = np.hstack([image, product(more)]) if more.shape[1] else image
        # The unwanted eigenvalues lie between the lowest seen and about the
        # mean of those that the block does not hold.
        unseen = width - locked.shape[1] - len(ritz)
        mean = (trace - (locked * locked_image).sum() - ritz.sum()) / unseen if unseen else 0.0
        high = min(max(ritz[-1], mean), (ritz[left - 1] + ritz[-1]) / 2)
        half = max((high - lowest) / 2, 1e-3 * top)
        centre = high - half
        growth = np.arccosh(np.maximum(1.0, (ritz[[0, left - 1]] - centre) / half))
        degree = int(np.clip(np.log(LARGEST_RATIO) / max(growth[0] - growth[1], 1e-9), 2, DEGREE))
        before, now = block, (image - centre * block) / half
        for _ in range(degree - 1):
            now -= locked @ (locked.T @ now)
            before, now = now, 2 * (product(now) - centre * now) / half - before
        now /= np.linalg.norm(now, axis=0)
        for _ in range(2):  # the second time removes what rounding left
            now = np.linalg.qr(now - locked @ (locked.T @ now))[0]
        block, image = now, product(now)

    # One Rayleigh-Ritz step over all directions removes what separately
    # accepted eigenvectors still hold of each other.
    whole = np.linalg.qr(np.hstack([locked, block]))[0]
    values, turn = np.linalg.eigh(whole.T @ product(whole))
    values, axes = values[::-1][:wanted], (whole @ turn[:, ::-1])[:, :wanted]
    real = values > 1e-12 * max(values[0], 0.0)
    return axes[:, real], values[real]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Basis | None:
    """The basis of stored ``vectors`` (see :func:`clean_vectors`), or None for
    an empty table.  Equal vectors have no component."""
    first = vectors.select("vector").first()
    if first is None:
        return None
    shift = np.array(first["vector"])
    width = len(shift)
    sums = _summed(vectors, lambda x: np.append((x - shift).sum(0), len(x)), (width + 1,))
    n = round(sums[-1])
    basis = Basis(n, shift, sums[:-1] / n, np.zeros((width, 0)), np.zeros(0), 0.0)
    basis.trace = float(_summed(vectors, lambda x: np.array([(basis.centred(x) ** 2).sum()]), (1,))[0]) / n
    if basis.trace > 0:

        def product(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                rows = basis.centred(x)
                return rows.T @ (rows @ block)

            return _summed(vectors, part, block.shape) / n

        found = leading_axes(product, width, basis.trace, components)
        basis.axes, basis.values = found
    return basis


def project(vectors: DataFrame, basis: Basis) -> DataFrame:
    """Columns ``id`` and ``whitened``, an array with one entry per component."""
    scaled = basis.axes / np.sqrt(basis.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = basis.centred(_matrix(batch)) @ scaled if batch.num_rows else np.zeros((0, scaled.shape[1]))
            ends = np.arange(len(out) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, out.ravel())], names=["id", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(apply, f"id {kind}, whitened array<double>")


def identity_error(vectors: DataFrame, basis: Basis) -> float:
    """The largest entry by which the covariance of the whitened vectors
    differs from the identity."""
    scaled, count = basis.axes / np.sqrt(basis.values), len(basis.values)

    def part(x: np.ndarray) -> np.ndarray:
        out = basis.centred(x) @ scaled
        return out.T @ out

    return float(np.abs(_summed(vectors, part, (count, count)) / basis.n - np.eye(count)).max()) if count else 0.0


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Basis | None]:
    """Whiten all vectors of a table; returns ``id`` and ``whitened``, and the basis.

    Vectors that :func:`clean_vectors` leaves out are in neither.  Rows that
    stand in the table several times count and are returned several times.
    An empty table gives no rows and no basis.  Other columns are ignored.
    """
    tables = RunTables(table.sparkSession)
    vectors = tables.save(clean_vectors(table, id_column, vector_column), "vectors")
    basis = fit(vectors, components)
    if basis is None:
        return vectors.select("id", F.lit(None).cast("array<double>").alias("whitened")), None
    return project(vectors, basis), basis
