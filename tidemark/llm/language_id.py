"""Language of each document from a bidirectional gated recurrent network over bytes.

One network reads a text forwards, one backwards. At every byte their two states
together give a probability for each language, and a document's probabilities are
the means over all its bytes. The networks are trained by backpropagation through
time on short stretches of labelled texts.

Texts are read in stretches that run side by side. Each network starts some bytes
before its stretch, so that its state has settled when the stretch begins. A text
of any length takes bounded memory this way, and every byte is labelled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_column

#: Bytes of a stretch, bytes read before it, and stretches that run side by side.
STRETCH, LEAD, TOGETHER = 128, 12, 2048
#: The language of texts without a letter, and the byte that stands outside a text.
UNKNOWN, OUTSIDE = "und", 256


@dataclass
class Reader:
    """One direction: what each byte adds to the gates, and the weights between
    states. Gates are reset, update and candidate, in this order."""

    table: np.ndarray  # (257, 3 * size)
    inner: np.ndarray  # (size, 3 * size)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the parts that training needs again."""
        size = state.shape[1]
        seen, kept = self.table[symbols], state @ self.inner
        gates = np.tanh((seen[:, : 2 * size] + kept[:, : 2 * size]) * np.float32(0.5))
        gates = gates * np.float32(0.5) + np.float32(0.5)
        reset, update = gates[:, :size], gates[:, size:]
        new = np.tanh(seen[:, 2 * size :] + reset * kept[:, 2 * size :])
        return new + update * (state - new), reset, update, new, kept[:, 2 * size :]

    def states(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each position of ``symbols`` (position, row) with the states after it
        (unit, row), as ``step`` gives them. All steps write to the same arrays."""
        size, half = len(self.inner), np.float32(0.5)
        # Gates are (1 + tanh(x / 2)) / 2; all halves but the last are in the weights.
        scale = np.repeat(np.float32([0.5, 0.5, 1]), size)[:, None]
        table = np.ascontiguousarray(self.table.T) * scale
        inner = np.ascontiguousarray(self.inner.T) * half
        state = np.zeros((size, symbols.shape[1]), np.float32)
        seen, kept = np.empty((2, 3 * size, symbols.shape[1]), np.float32)
        gates, new, other = seen[: 2 * size], seen[2 * size :], kept[2 * size :]
        for t, now in enumerate(symbols):
            np.take(table, now, axis=1, out=seen, mode="clip")
            np.matmul(inner, state, out=kept)
            gates += kept[: 2 * size]
            np.tanh(gates, out=gates)
            new += other
            other *= gates[:size]
            new += other
            np.tanh(new, out=new)
            state -= new
            np.multiply(state, gates[size:], out=other)
            state += other
            state *= half
            state += new
            yield t, state


@dataclass
class LanguageModel:
    """Two readers and the output weights over both states and a constant."""

    languages: list[str]
    ahead: Reader
    back: Reader
    output: np.ndarray  # (2 * size + 1, languages)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the bytes of each text; an
        empty text gives equal ones."""
        sums = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16)
        ends = np.cumsum(sizes)
        counts = -(-sizes // STRETCH)
        text_of = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = (ends - sizes)[text_of] + within * STRETCH
        for i in range(0, len(starts), TOGETHER):
            part = slice(i, i + TOGETHER)
            own = text_of[part]
            at = starts[part, None] + np.arange(-LEAD, STRETCH + LEAD)
            inside = (at >= (ends - sizes)[own, None]) & (at < ends[own, None])
            symbols = np.where(inside, data[np.clip(at, 0, max(0, len(data) - 1))], OUTSIDE).T
            shares = self._label(np.ascontiguousarray(symbols, np.intp))
            shares *= inside.T[LEAD:-LEAD, None]
            np.add.at(sums, own, shares.sum(axis=0).T)
        return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], 1 / len(self.languages))

    def _label(self, symbols: np.ndarray) -> np.ndarray:
        """Probabilities at each position of the stretches (position, language, stretch)."""
        size = len(self.ahead.inner)
        scores = np.empty((STRETCH, len(self.languages), symbols.shape[1]), np.float32)
        to_ahead, to_back = np.ascontiguousarray(self.output[:size].T), np.ascontiguousarray(self.output[size:-1].T)
        for t, state in self.ahead.states(symbols[: STRETCH + LEAD]):
            if t >= LEAD:
                np.matmul(to_ahead, state, out=scores[t - LEAD])
        for t, state in self.back.states(symbols[: LEAD - 1 : -1]):
            if t >= LEAD:
                scores[STRETCH + LEAD - 1 - t] += to_back @ state
        scores += self.output[-1][:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def _read(reader: Reader, symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States after each position of ``symbols`` (position, row), the first being zero."""
    states = np.zeros((len(symbols) + 1, symbols.shape[1], len(reader.inner)), np.float32)
    parts = []
    for t, now in enumerate(symbols):
        states[t + 1], *rest = reader.step(states[t], now)
        parts.append(rest)
    return states, parts


def _slopes(
    reader: Reader, symbols: np.ndarray, states: np.ndarray, parts: list, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the table and of the inner weights, given those of all states."""
    size = len(reader.inner)
    seen = np.empty((*symbols.shape, 3 * size), np.float32)
    inner = np.zeros_like(reader.inner)
    carried = np.zeros_like(states[0])
    for t in range(len(symbols) - 1, -1, -1):
        reset, update, new, kept = parts[t]
        slope = wanted[t] + carried
        to_new = slope * (1 - update) * (1 - new * new)
        seen[t, :, :size] = to_new * kept * reset * (1 - reset)
        seen[t, :, size : 2 * size] = slope * (states[t] - new) * update * (1 - update)
        seen[t, :, 2 * size :] = to_new
        through = seen[t].copy()
        through[:, 2 * size :] *= reset
        inner += states[t].T @ through
        carried = slope * update + through @ reader.inner.T
    table = np.zeros_like(reader.table)
    np.add.at(table, symbols.ravel(), seen.reshape(-1, 3 * size))
    return table, inner


def loss_and_slopes(
    model: LanguageModel, symbols: np.ndarray, target: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions (position, row), and its slopes for
    both tables, both inner weights and the output."""
    ahead, ahead_parts = _read(model.ahead, symbols)
    back, back_parts = _read(model.back, symbols[::-1])
    both = np.concatenate([ahead[1:], back[1:][::-1], np.ones((*symbols.shape, 1), np.float32)], axis=2)
    scores = both @ model.output
    scores -= scores.max(axis=2, keepdims=True)
    shares = np.exp(scores)
    shares /= shares.sum(axis=2, keepdims=True)
    rows = np.arange(symbols.shape[1])
    loss = float(-np.log(np.maximum(shares[:, rows, target], 1e-12)).mean())
    shares[:, rows, target] -= 1
    shares /= symbols.size
    output = np.einsum("trs,trl->sl", both, shares, optimize=True)
    wanted = shares @ model.output.T
    size = len(model.ahead.inner)
    tables = _slopes(model.ahead, symbols, ahead, ahead_parts, wanted[:, :, :size])
    others = _slopes(model.back, symbols[::-1], back, back_parts, wanted[::-1, :, size:-1])
    return loss, [tables[0], tables[1], others[0], others[1], output]


def train(
    pieces: list[bytes], languages: list[str], size: int = 12, steps: int = 320, rows: int = 192, seed: int = 7
) -> LanguageModel:
    """Train on pieces of text and their languages, ``rows`` pieces a step, each
    language as often as any other."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    length = max(map(len, pieces))
    symbols = np.full((len(pieces), length), OUTSIDE)
    for i, piece in enumerate(pieces):
        symbols[i, : len(piece)] = np.frombuffer(piece, np.uint8)
    which = np.array([names.index(x) for x in languages])
    of_language = [np.flatnonzero(which == i) for i in range(len(names))]

    def reader() -> Reader:
        table = rng.normal(0, 0.3, (257, 3 * size)).astype(np.float32)
        return Reader(table, rng.normal(0, size**-0.5, (size, 3 * size)).astype(np.float32))

    model = LanguageModel(names, reader(), reader(),
                          rng.normal(0, 0.2, (2 * size + 1, len(names))).astype(np.float32))
    weights = [model.ahead.table, model.ahead.inner, model.back.table, model.back.inner, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        _empty_outside(model)
        target = rng.integers(len(names), size=rows)
        chosen = np.array([rng.choice(of_language[i]) for i in target])
        _, slopes = loss_and_slopes(model, symbols[chosen].T, target)
        norm = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, (first, second) in zip(weights, slopes, moments):
            slope = slope * min(1.0, 1.0 / (norm + 1e-9))
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            weight -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    _empty_outside(model)
    return model


def _empty_outside(model: LanguageModel) -> None:
    """Outside a text both gates are shut and the candidate is zero, so that the
    state stays empty there."""
    size = len(model.ahead.inner)
    for reader in (model.ahead, model.back):
        reader.table[OUTSIDE] = np.repeat(np.float32([-40, -40, 0]), size)


def labelled_pieces(documents: DataFrame, rows: int, pieces: int, length: int) -> DataFrame:
    """Distinct (``piece``, ``lang``) of labelled documents: about ``rows`` texts of
    each language, chosen by a hash of the text, and ``pieces`` stretches of
    ``length`` characters from anywhere in each."""
    known = documents.where("lang IS NOT NULL AND length(text) > 0").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    last = F.greatest(F.length("text") - length, F.lit(0)) + 1
    places = [F.col("text").substr(F.pmod(F.xxhash64("text", F.lit(i)), last).cast("int") + 1, F.lit(length))
              for i in range(pieces)]
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return (known.join(F.broadcast(sizes), "lang").where(share < F.lit(float(rows)) / F.col("texts"))
            .select("lang", F.explode(F.array(*places)).alias("piece")).distinct())


def fit_languages(
    documents: DataFrame, rows: int = 1000, pieces: int = 3, length: int = 64, most: int = 40_000, **training
) -> LanguageModel | None:
    """Learn from rows with a ``lang``; None without any.

    Of each language about ``rows`` texts are read, in ``pieces`` stretches of
    ``length`` characters each. At most ``most`` stretches come to the driver.
    """
    found = labelled_pieces(documents, rows, pieces, length).limit(most).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r.lang, r.piece))
    return train([r.piece.encode() for r in found], [r.lang for r in found], **training)


def detect_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``lang_pred`` and its ``score``
    (0 to 1).

    NULL texts and texts without a letter give ``und`` and a score of 0, as do all
    texts without a model. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], **_detected(shared.value, batch)}
        return run

    kind = documents.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    return map_batches(documents.select("doc_id", text_column().alias("text"), letters.alias("letters")), make,
                       f"doc_id {kind}, lang_pred string, score double")


def _groups(texts: list[bytes], most: int = 1 << 20) -> Iterator[slice]:
    """Slices of texts of about ``most`` bytes together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _detected(model: LanguageModel | None, batch: pa.RecordBatch) -> dict[str, list]:
    letters = np.array(batch["letters"].to_pylist(), bool)
    names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
    if model is not None and letters.any():
        texts = batch["text"].filter(pa.array(letters)).to_pylist()
        shares = np.concatenate([model.probabilities(texts[part]) for part in _groups(texts)])
        names[letters] = np.array(model.languages, object)[shares.argmax(axis=1)]
        scores[letters] = np.clip(shares.max(axis=1), 0, 1)
    return {"lang_pred": names.tolist(), "score": scores}
