"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Entries are put on a grid of 1/1024, so that counts and sums are whole numbers and exact.  The
covariance matrix V is never formed.  What is computed is V Q for a few columns Q at a time, in
one pass over the centred vectors: X'(X Q), added up over all tasks.

The columns come to span the leading components by subspace iteration.  A Chebyshev polynomial
of V, evaluated by its recurrence with one pass a degree, stays small on the unwanted part of
the spectrum and grows steeply above it.  Then QR makes the columns orthogonal, and a
Rayleigh-Ritz step turns them into estimates of single components.  That is repeated until a
pass certifies them: V q differs from e q by no more than rounding.

Defined results: vectors that are null or hold nulls, non-finite numbers or numbers beyond
2**40 are left out, as are those of another length than most.  Directions without variance
aren't components, so there may be fewer than asked for, and none for equal vectors.  Repeated
rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.plans.storage import materialize

_STEPS = 1024
_FLAT = 1e-12  # share of the largest variance below which a direction has none
_EXACT, _ROUNDING = 1e-14, 1e-11  # share of the largest variance: aimed at, and reached at least


@dataclass(frozen=True)
class Whitening:
    """``axes``: a unit eigenvector of the covariance matrix in each column, by falling variance."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """The usable rows of ``vectors`` (vec_id, embedding): (vec_id, grid: array of whole numbers)."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) > 2.0**40))
    usable = vectors.where(x.isNotNull() & ~bad & (F.size(x) > 0))
    rows = materialize(usable.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * _STEPS)).alias("grid")), "grid-vectors")
    length = rows.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("grid") == (length["length"] if length else 0))


def _matrix(grid: pa.Array) -> np.ndarray:
    return grid.flatten().to_numpy(zero_copy_only=False).reshape(len(grid), -1)


def _added_up(rows: DataFrame, start: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``part`` of a batch's matrix, an array like ``start``."""
    kind = T.LongType() if start.dtype == np.int64 else T.DoubleType()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start.copy()
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("value", kind)])
    sums = rows.select("grid").mapInArrow(run, schema).groupBy("place").agg(F.sum("value").alias("value"))
    total = start.copy().ravel()
    for row in sums.collect():
        total[row.place] = row.value
    return total.reshape(start.shape)


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], columns: np.ndarray, damped: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``columns``: small on eigenvalues from 0 to ``damped``, about 1 at ``top``."""
    half = damped / 2
    scale = first = half / (top - half)
    before, now = columns, (multiply(columns) - half * columns) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def fit(rows: DataFrame, components: int = 8, extra: int = 24, degree: int = 10, rounds: int = 200) -> Whitening:
    """The leading ``components`` of the rows of :func:`on_grid`.

    ``extra`` columns are carried along to part the wanted components from the rest.  The driver
    gets one number for each entry of a vector and column.
    """
    first = rows.select("grid").first()
    length = len(first.grid) if first else 0
    count = rows.count()
    sums = _added_up(rows, np.zeros(length, np.int64), lambda x: x.sum(0))
    mean = sums / max(1, count)
    trace = float(_added_up(rows, np.zeros(1), lambda x: np.square(x - mean).sum(keepdims=True)[0])[0]) / max(1, count)
    if trace == 0:
        return Whitening(count, sums, np.empty((length, 0)), np.empty(0), np.empty(0), 0.0)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _added_up(rows, np.zeros(columns.shape), part) / count

    columns = np.linalg.qr(np.random.RandomState(1).normal(size=(length, min(length, components + extra))))[0]
    off = np.inf
    for _ in range(rounds):
        product = multiply(columns)
        inner = columns.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        before, off = off, np.linalg.norm(product - columns * values, axis=0)[:components].max() / values[0]
        if off <= _EXACT or before / 2 < off <= _ROUNDING:
            break
        damped = max(values[-1], _FLAT * values[0])
        columns = np.linalg.qr(_filtered(multiply, columns, damped, values[0], degree))[0]
    else:
        raise ArithmeticError(f"The components are still off by {off:.1e} of the largest variance after {rounds} rounds")

    kept = min(components, int((values > _FLAT * values[0]).sum()))
    axes = columns[:, :kept] / np.linalg.norm(columns[:, :kept], axis=0)
    axes *= np.sign(axes[np.abs(axes).argmax(0), np.arange(kept)])
    spread = np.sqrt(values[:kept])
    covariance = axes.T @ multiply(axes) / np.outer(spread, spread)
    return Whitening(count, sums, axes, values[:kept], values[:kept] / trace, float(np.abs(covariance - np.eye(kept)).max()))


def apply(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened: array) for rows of :func:`on_grid`.

    ``deviation``: the squared distance from the mean times the squared number of vectors, an
    exact whole number; null where it doesn't fit into 64 bits.
    """
    count, sums = whitening.count, whitening.sums
    scaled = whitening.axes / np.sqrt(whitening.variances)

    def deviations(x: np.ndarray) -> list[int | None]:
        if count * max(np.abs(x).max(initial=0), np.abs(sums).max(initial=0) / count) < 2.0**61 and np.square(x * float(count) - sums).sum(1).max(initial=0) < 2.0**62:
            return np.square(x * count - sums).sum(1).tolist()
        exact = (sum((count * a - b) ** 2 for a, b in zip(row, sums.tolist(), strict=True)) for row in x.tolist())
        return [d if d < 2**63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                white = (x - sums / count) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(deviations(x), pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"]
                )

    return rows.select("vec_id", "grid").mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")
