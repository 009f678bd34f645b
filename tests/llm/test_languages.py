import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_id, queries


@pytest.fixture(scope="module")
def small():
    rng = np.random.default_rng(1)
    pieces = [bytes(rng.integers(97, 100 if i % 2 else 103, 20, dtype=np.uint8)) for i in range(60)]
    return language_id.train(pieces, ["xx" if i % 2 else "yy" for i in range(60)], size=5, steps=40, rows=32), pieces


def plain_probabilities(model, text):
    """Reads the whole text byte by byte in both directions, with no stretches."""
    symbols, size = np.frombuffer(text, np.uint8), len(model.ahead.inner)
    found = np.zeros((len(text), len(model.languages)))
    for reader, order, weights in ((model.ahead, 1, model.output[:size]), (model.back, -1, model.output[size:-1])):
        state = np.zeros((1, size), np.float32)
        for t in range(len(text))[::order]:
            state = reader.step(state, symbols[t : t + 1])[0]
            found[t] += (state @ weights)[0]
    shares = np.exp(found + model.output[-1])
    return (shares / shares.sum(axis=1, keepdims=True)).mean(axis=0)


def test_stretches_give_what_reading_byte_by_byte_gives(small):
    model, pieces = small
    texts = [b"a", b"", b"".join(pieces[:30]), b"abc" * 42 + b"ab", pieces[3] * 50]
    found = model.probabilities(texts)
    assert found[1].tolist() == [0.5, 0.5]
    for text, own in zip(texts, found):
        if text:
            assert np.allclose(own, plain_probabilities(model, text), atol=0.01)
    assert np.allclose(found[0], plain_probabilities(model, b"a"), atol=1e-5)


def test_slopes_equal_differences_of_the_loss(small):
    model, pieces = small
    weights = [model.ahead.table, model.ahead.inner, model.back.table, model.back.inner, model.output]
    symbols = np.array([list(p) for p in pieces[:6]]).T
    target = np.array([0, 1] * 3)
    _, slopes = language_id.loss_and_slopes(model, symbols, target)
    for weight, slope in zip(weights, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, losses = weight[at], []
        for move in (0.01, -0.01):
            weight[at] = kept + np.float32(move)
            losses.append(language_id.loss_and_slopes(model, symbols, target)[0])
        weight[at] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_held_out_documents_get_their_language(spark, tables_dir, documents):
    found = queries.document_languages(spark, tables_dir).join(documents, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_odd_texts_and_missing_labels(spark, odd, no_documents, small):
    found = {r.doc_id: r for r in language_id.detect_languages(odd, small[0]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert all(0 <= r.score <= 1 for r in found.values()) and found[8].lang_pred in ("xx", "yy")
    assert language_id.fit_languages(odd) is None  # no row has a language
    assert {r.lang_pred for r in language_id.detect_languages(odd, None).collect()} == {"und"}
    assert language_id.detect_languages(no_documents, None).count() == 0
