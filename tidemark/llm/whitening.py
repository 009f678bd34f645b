"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without building it. Each pass
over the stored vectors multiplies the centred ones with a block of directions and
with themselves again, and tasks send only one sum for each entry of the block. A
polynomial in the covariance, built up pass by pass with Chebyshev's recurrence,
keeps the unwanted end of the spectrum small while it lifts the wanted one. An
orthonormal basis and a small eigenproblem then give the directions their order,
until every wanted one is proven to be an eigenvector by its residual.

Vectors are whole numbers here, so that sums over all rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import stored

#: Each entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: How much the filter may lift one wanted direction above another in one go, and
#: the residual, as a share of the largest eigenvalue, at which directions are final.
MOST_LIFT, RESIDUAL = 1e7, 2e-14


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the scaled vector ``x`` of each row whose vector has only finite
    entries. Vectors that are shorter or longer than most are left out."""
    entry = F.transform(vector, lambda c: c.cast("double"))
    rows = embeddings.select("vec_id", entry.alias("v")).where(
        (F.size("v") > 0) & ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    whole = stored(rows.select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")), "whitening")
    sizes = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("x") == sizes["size"]) if sizes else whole


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors, entry by entry. Tasks add up their own
    rows, and Spark adds up the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["entry", "value"])

    sums = (vectors.select("x").mapInArrow(run, f"entry int, value {kind}")
            .groupBy("entry").agg(F.sum("value").alias("value")).toArrow())
    return sums["value"].to_numpy()[np.argsort(sums["entry"].to_numpy())]


@dataclass(frozen=True)
class Whitening:
    """Rows and sums of the fit, and the eigenvectors (one a column) with their
    eigenvalues. ``error`` is how far the whitened vectors' covariance is from the
    identity."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    trace: float
    error: float

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the rest."""
        whole = self.sums // self.rows
        return whole, (self.sums - whole * self.rows) / self.rows


def _spectrum_below(values: np.ndarray, trace: float, size: int) -> tuple[float, float]:
    """Bounds of the eigenvalues outside a block with these ones: none is above the
    block's smallest, and together they make up the rest of the trace."""
    high, others = float(values[-1]), size - len(values)
    low = max(0.0, trace - float(values.sum()) - (others - 1) * high)
    return min(low, 0.98 * high), high


def _degree(values: np.ndarray, low: float, high: float, most: int) -> int:
    """The degree that lifts the first value at most ``MOST_LIFT`` above the last."""
    first, last = np.arccosh(np.maximum(1.0, (2 * values[[0, -1]] - high - low) / (high - low)))
    return int(np.clip(np.log(MOST_LIFT) / max(first - last, 1e-9), 2, most))


def fit_whitening(
    vectors: DataFrame, components: int = 32, guard: int = 24, degree: int = 10, rounds: int = 60
) -> Whitening | None:
    """Fit on all rows of ``whole_vectors``; None without any.

    ``guard`` more directions than wanted are iterated, which speeds up the last ones.
    Directions without variance are left out. Raises ``ArithmeticError`` when the
    residuals are not small after ``rounds`` filters.
    """
    found = _summed(vectors, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), "long")
    if not len(found):
        return None
    rows, sums = int(found[0]), found[1:]
    whole, rest = Whitening(rows, sums, None, None, 0.0, 0.0).centre
    size = len(sums)
    spread = _summed(vectors, lambda x: np.square(x - whole - rest).sum(axis=0), "double")
    trace = float(spread.sum()) / rows

    def apply(block: np.ndarray) -> np.ndarray:
        """The covariance times a block: one pass over all vectors."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - whole - rest
            return centred.T @ (centred @ block)
        return _summed(vectors, part, "double").reshape(block.shape) / rows

    wanted = min(components, size)
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(size, min(size, components + guard))))[0]
    last = np.inf
    for _ in range(rounds):
        image = apply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(wanted, max(1, int((values > 1e-12 * trace).sum())))
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if trace <= 0 or residual <= RESIDUAL or (residual <= 1e-12 and residual > last / 2):
            break
        last = residual
        low, high = _spectrum_below(values, trace, size)
        middle, half = (high + low) / 2, (high - low) / 2
        before, block = block, (image - middle * block) / half
        for _ in range(_degree(values[:wanted], low, high, degree) - 1):
            before, block = block, 2 * (apply(block) - middle * block) / half - before
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
    else:
        raise ArithmeticError(f"eigenvectors have a residual of {residual:.1e} after {rounds} filters")
    if trace <= 0:
        return Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0), trace, 0.0)
    directions, values = block[:, :wanted], values[:wanted]
    scale = np.sqrt(values)
    covariance = directions.T @ image[:, :wanted] / np.outer(scale, scale)
    return Whitening(rows, sums, directions, values, trace, float(np.abs(covariance - np.eye(wanted)).max()))


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Squared length of ``rows * x - sums``, exactly; NULL past 64 bits."""
    whole, rest = model.sums // model.rows, model.sums % model.rows
    near = x - whole
    size = (np.abs(near).max(initial=0).astype(float) + 1) * model.rows
    if size * size * x.shape[1] < 2**62:
        return pa.array(np.square(near * model.rows - rest).sum(axis=1))
    exact = np.square(near.astype(object) * model.rows - rest.astype(object)).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each row of ``whole_vectors`` and component, from 1: ``vec_id``,
    ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``. Equal vectors give equal rows; a
    table of equal vectors only has no component, so no rows."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        whole, rest = model.centre
        count = len(model.values)
        for batch in batches:
            x = _matrix(batch)
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.rows)), _deviations(x, model).take(rows),
                pa.array(((x - whole - rest) @ model.directions / np.sqrt(model.values)).ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(len(rows), model.error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(run, schema)
