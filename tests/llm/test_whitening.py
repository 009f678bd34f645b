import math

import numpy as np
import pytest

from tidemark.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def plain_whitening(rows, components):
    """Builds the covariance and takes its eigenvectors."""
    x = np.floor(64 * np.array(rows, np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    n, exact = len(x), [[int(c) for c in row] for row in x]
    sums = [sum(column) for column in zip(*exact)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in exact]
    return centred @ directions / np.sqrt(values), values / np.square(centred).sum() * n, deviations


def compare(found, ids, rows, components):
    expected, explained, deviations = plain_whitening(rows, components)
    assert len(found) == len(ids) * components
    whitened = np.zeros_like(expected)
    at = {v: i for i, v in enumerate(ids)}
    for r in found:
        whitened[at[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(ids), deviations[at[r.vec_id]])
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-7


def test_stored_vectors_equal_eigenvectors_of_the_covariance(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    found = queries.whitened_embeddings(spark, tables_dir).collect()
    compare(found, [r.vec_id for r in rows], [r.embedding for r in rows], 32)


def test_filter_finds_few_directions_of_many(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 40)) * np.linspace(3, 1, 40)).tolist()
    bad = [(900, None), (901, [None] * 40), (902, [math.nan] * 40), (903, [1.0] * 39 + [math.inf]), (904, []), (905, [1.0])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in [*enumerate(rows), *bad]], SCHEMA)
    vectors = whitening.whole_vectors(frame)
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors, components=4, guard=3)).collect()
    compare(found, list(range(300)), rows, 4)


def test_few_equal_and_no_vectors(spark):
    def run(rows):
        vectors = whitening.whole_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)], SCHEMA))
        return whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()

    assert run([]) == run([[1.0, 2.0]] * 3) == []
    line = run([[0.0, 0.0], [1.0, 1.0], [1.0, 1.0]])  # all on one line: one component
    assert [r.component for r in line] == [1, 1, 1] and line[0].explained == pytest.approx(1)


def test_deviations_past_64_bits_are_null():
    model = whitening.Whitening(2**30, np.array([5 * 2**30 + 3]), np.eye(1), np.ones(1), 1.0, 0.0)
    found = whitening._deviations(np.array([[5], [7], [5 + 2**40]]), model).to_pylist()
    assert found == [9, (2**31 - 3) ** 2, None]
