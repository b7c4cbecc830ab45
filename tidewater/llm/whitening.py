"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X that no task holds whole.
Two products alternate: U = XV, made orthogonal to all earlier U, and V = X'U,
made orthogonal to all earlier V. In these bases X is a small bidiagonal matrix,
whose singular values and vectors are those of X once the steps have gone far
enough. V takes as many vectors a step as components are wanted, so that equal
variances are all found; the small matrix is bidiagonal in blocks of that size.

U is as long as the table and isn't kept. Each of its vectors is a combination
Xw of columns, so tasks work it out again from w, which has one entry for each
dimension, and a step is one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, ship_package, stored

SCALE = 256
COMPONENTS = 4
# Components have settled when their error is this small beside the largest deviation.
SETTLED = 1e-14

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass
class Whitening:
    """What was learned from the distinct vectors."""

    count: int
    sums: list[int]  # per dimension
    components: np.ndarray  # unit vectors as rows
    variances: np.ndarray  # of each component, the largest first
    explained: np.ndarray  # each one's share of the total variance
    identity_error: float  # largest error of the whitened vectors' covariance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The rows' whitened coordinates."""
        mean = np.array([s / self.count for s in self.sums])
        return (rows - mean) @ self.components.T / np.sqrt(self.variances)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: each entry x as floor(scale * x). Vectors that are null
    or hold null or non-finite entries are left out. Shorter vectors go on with
    zeros to the length of the longest."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    kept = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(rows)``, a short vector, over all batches of rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(_matrix(batch.column(0))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def _directions(rows: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` orthonormal rows outside the space of ``basis``: those that
    ``rows`` span there, then arbitrary ones."""
    rng = np.random.default_rng(len(basis))
    found = np.empty((0, basis.shape[1]))
    for source in (rows, rng.normal(size=(count, basis.shape[1]))):
        known = np.vstack([basis, found])
        rest = source
        for _ in range(2):  # the second time removes what rounding left
            rest = rest - rest @ known.T @ known
        _, sizes, vectors = np.linalg.svd(rest, full_matrices=False)
        kept = vectors[sizes > 1e-12 * np.linalg.norm(source)] if len(source) else vectors
        found = np.vstack([found, kept])[:min(count, basis.shape[1] - len(basis))]
    return found


def bidiagonalise(passed: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and its right singular vectors as rows.

    ``passed(w)`` takes rows w and returns X'(Xw') and (Xw')'(Xw') as rows below
    each other; each call is a pass over the table."""
    right = left = back = np.empty((0, width))  # V; w of each vector in U; X'U
    new = _directions(right, right, wanted)
    while len(new):
        right = np.vstack([right, new])
        # XV without its part along earlier U, which is (X'U)'V
        w = new
        for _ in range(2):
            w = w - w @ back.T @ left
        image, inner = np.split(passed(w), [width])
        sizes, turn = np.linalg.eigh(inner)
        real = sizes > 1e-24 * max(sizes[-1], (back ** 2).sum())
        turn = turn[:, real] / np.sqrt(sizes[real])
        left, back = np.vstack([left, turn.T @ w]), np.vstack([back, turn.T @ image.T])
        small = back @ right.T
        turned, values, vectors = np.linalg.svd(small, full_matrices=False)
        outside = back - small @ right
        if len(values) >= wanted and np.linalg.norm(turned[:, :wanted].T @ outside, axis=1).max() <= SETTLED * values[0]:
            break
        new = _directions(outside[-len(new):], right, wanted)
    return values[:wanted], vectors[:wanted] @ right


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct ``vector`` (equally long lists of longs) once.
    Directions without any deviation are no components. Nothing is learned from
    no rows."""
    fit = stored(vectors.select("vector").distinct(), "distinct-vectors")
    count = fit.count()
    if not count:
        return None
    sums = [int(row[1]) for row in sorted(fit.select(F.posexplode("vector")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)"))).collect())]
    mean = np.array([s / count for s in sums])

    def passed(w: np.ndarray) -> np.ndarray:
        def work(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ w.T
            return np.vstack([centred.T @ u, u.T @ u]).ravel()

        return _summed(fit, work).reshape(-1, len(w))

    total = float(_summed(fit, lambda rows: np.array([((rows - mean) ** 2).sum()]))[0])
    values, vectors = bidiagonalise(passed, len(sums), components)
    real = values ** 2 > 1e-20 * total
    learned = Whitening(count, sums, vectors[real], values[real] ** 2 / count, values[real] ** 2 / (total or 1.0), 0.0)

    def spread(rows: np.ndarray) -> np.ndarray:
        white = learned.apply(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)]).ravel()

    if real.any():
        *square, mean_white = _summed(fit, spread).reshape(-1, int(real.sum())) / count
        learned.identity_error = float(np.abs(square - np.outer(mean_white, mean_white) - np.eye(len(square))).max())
    return learned


def _deviations(rows: np.ndarray, learned: Whitening) -> list[int | None]:
    """Sum over dimensions of (n * x - S) squared, exact; null beyond a long."""
    largest = learned.count * int(np.abs(rows).max(initial=0)) + max(map(abs, learned.sums), default=0)
    exact = np.int64 if largest ** 2 * max(1, rows.shape[1]) < 1 << 63 else object
    parts = rows.astype(exact) * learned.count - np.array(learned.sums, dtype=exact)
    return [int(d) if d < 1 << 63 else None for d in (parts * parts).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its ``whitened`` coordinate there, the
    share of variance that the component has ``explained``, the number ``n`` of
    distinct vectors, the vector's ``deviation`` from their mean (times n, squared)
    and the ``identity_error`` of the whitened vectors' covariance. Takes ``vec_id,
    vector`` (equally long lists of longs). Repeated vectors are learned from once
    but all returned; vectors without deviation from each other have no components."""
    vectors = stored(vectors.select("vec_id", "vector"), "whole-vectors")
    learned = learn_whitening(vectors, components)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if learned is None or not len(batch) or not len(learned.components):
                continue
            rows = _matrix(batch.column(1))
            white = learned.apply(rows)
            size = white.shape[1]
            each = np.repeat(np.arange(len(rows)), size)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), learned.count)), pa.array(_deviations(rows, learned), pa.int64()).take(pa.array(each)),
                pa.array(white.ravel()), pa.array(np.tile(learned.explained, len(rows))),
                pa.array(np.full(len(each), learned.identity_error))], [column.split()[0] for column in WHITENED.split(", ")])

    return vectors.mapInArrow(rotate, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings along their four strongest components."""
    ship_package(spark)
    return whiten(whole_vectors(read_table(spark, tables_dir, "embeddings")))
