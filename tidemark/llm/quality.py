"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of statistics. Per class, a Gaussian with a
shrunken covariance is fitted to the vectors of all labelled rows. A document's
score is the posterior of the good class, from the difference of the two log
densities, each a Mahalanobis distance through a stored Cholesky factor.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_column

#: What each entry of the vector measures.
STATISTICS = (
    "log_word_bytes", "upper", "digits", "spaces", "line_breaks", "stops",
    "exclamations", "other_marks", "not_ascii", "repeated_words", "top_word", "repeated_lines",
    "marked_words",
)
_UPPER, _DIGIT = slice(65, 91), slice(48, 58)
_LETTERS = [*range(65, 91), *range(97, 123), *range(128, 256)]
_STOPS, _MARKS = [ord(c) for c in ".,;:'?-"], [ord(c) for c in '"#$%&()*+/<=>@[\\]^_`{|}~']
_END_MARKS = tuple(bytes([c]) for c in _MARKS) + (b"!",)


def statistics(text: bytes) -> list[float]:
    """The statistics of one text; shares are under an arcsine of the root,
    which evens out their variance. A text without words gives zeros."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(seen[_LETTERS].sum()))
    lines = [x for x in text.split(b"\n") if x.strip()]
    counts = Counter(words)
    size, n = len(text) + 40, len(words) + 10  # short texts say little
    shares = np.array([
        seen[_UPPER].sum() / (letters + 30), seen[_DIGIT].sum() / size, seen[32] / size,
        seen[10] / size, seen[_STOPS].sum() / size, seen[33] / size, seen[_MARKS].sum() / size,
        seen[128:].sum() / size, (len(words) - len(counts)) / n, (max(counts.values()) - 1) / n,
        (len(lines) - len(set(lines))) / (len(lines) + 3),
        sum(k for w, k in counts.items() if w.endswith(_END_MARKS)) / n,
    ])
    return [np.log(len(text) / len(words)), *np.arcsin(np.sqrt(np.minimum(shares, 1.0)))]


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor and constant."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Posterior of the good class for each row of ``x``."""
        z = (x - self.centre) / self.scale
        density = [
            c - 0.5 * np.square((z - m) @ f.T).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def discriminant(
    counts: np.ndarray, sums: np.ndarray, products: np.ndarray, to_pooled: float, to_sphere: float
) -> Discriminant:
    """Fit from each class's row count, sums and sums of products. A class
    without rows takes the pooled mean and covariance."""
    total = counts.sum()
    centre = sums.sum(axis=0) / total
    scatter = products.sum(axis=0) / total - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(scatter), 1e-8))
    grid = np.outer(scale, scale)
    n = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / n, centre)
    own = [
        (p / k - np.outer(m, m)) / grid if c else scatter / grid
        for c, k, p, m in zip(counts, n, products, means)
    ]
    pooled = sum(c * s for c, s in zip(counts, own)) / total
    factors, constants = [], []
    for c, s in zip(counts, own):
        size = len(s)
        shrunk = (1 - to_pooled - to_sphere) * s + to_pooled * pooled
        shrunk += to_sphere * max(np.trace(s) / size, 1e-3) * np.eye(size)
        lower = np.linalg.cholesky(shrunk + 1e-6 * np.eye(size))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((c + 1) / (total + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(centre, scale, (means - centre) / scale, np.array(factors), np.array(constants))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its vector ``statistics``, one row per row of the input."""
    def make():
        def run(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"],
                    "statistics": [statistics(t) for t in batch["text"].to_pylist()]}
        return run

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", text_column().alias("text")), make,
                       f"doc_id {kind}, statistics array<double>")


def fit_quality(
    labelled: DataFrame, to_pooled: float = 0.1, to_sphere: float = 0.05
) -> Discriminant:
    """Fit on all rows of (``statistics``, ``label``); rows with a NULL label
    are left out. Only class sums leave the executors. Raises ``ValueError``
    when no row has a label."""
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = (
        labelled.where("label IS NOT NULL").groupBy((F.col("label") > 0).cast("int").alias("label"))
        .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
             F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"))
        .collect()
    )
    if not rows:
        raise ValueError("no labelled rows to learn from")
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in rows:
        counts[row.label], sums[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    return discriminant(counts, sums, products, to_pooled, to_sphere)


def score_quality(vectors: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from 0.5 on) for each row. NULL and empty texts are scored as texts
    without words."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            x = batch["statistics"].flatten().to_numpy(zero_copy_only=False)
            score = shared.value.scores(x.reshape(batch.num_rows, -1))
            return {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype(int)}
        return run

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return map_batches(vectors.select("doc_id", "statistics"), make,
                       f"doc_id {kind}, score double, predicted int")
