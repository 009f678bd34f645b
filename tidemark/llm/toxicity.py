"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is either clean or toxic. A word's evidence comes from learned weights
of its spelling and of its first letters; neighbours influence each other
through learned transition weights. Forward-backward gives each word's
probability of being toxic, and a small logistic model turns these into the
document's score.

Labels mark whole documents, so words are labelled from them: a word is toxic
where a toxic document has a spelling that clean documents hardly have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_column

_EDGES = ".,;:!?\"'()[]{}<>|%$&#*-_=+/"
#: Distinct words whose evidence a task remembers, and words on each side of a
#: labelled one that training looks at.
REMEMBERED, AROUND = 400_000, 12


def spellings(word: str) -> Iterator[str]:
    """The word without marks at its ends, and its first 3 to 8 letters."""
    word = word.strip(_EDGES)
    if word:
        yield word
        for size in range(3, min(9, len(word))):
            yield word[:size] + "*"


class Evidence(dict):
    """Weight of each word, computed when first asked for."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        value = sum(self.weights.get(s, 0.0) for s in spellings(word))
        if len(word) <= 64:
            self[word] = value
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of spellings, log potentials between neighbours (from, to; clean
    is 0), and the document score's logistic weights."""

    weights: dict[str, float]
    chain: np.ndarray
    document: np.ndarray

    def gap(self, words: int) -> list[list[float]]:
        """Summed potentials over a step across words without evidence."""
        known = self._gaps.get(words)
        if known is None:
            roots, vectors, inverse = self._roots
            known = ((vectors * np.power(roots / roots.max(), words)) @ inverse).tolist()
            if words <= 10_000:
                self._gaps[words] = known
        return known

    @cached_property
    def _gaps(self) -> dict[int, list[list[float]]]:
        return {}

    @cached_property
    def _roots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        roots, vectors = np.linalg.eig(np.exp(self.chain))
        return roots.real, vectors.real, np.linalg.inv(vectors.real)

    def marginals(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words with evidence, and their toxic probabilities.
        Words between them are summed out exactly, however many they are."""
        at = np.flatnonzero(evidence)
        if not len(at):
            return at, np.zeros(0)
        gaps = np.diff(np.concatenate(([-1], at, [len(evidence) - 1])))
        steps = {n: self.gap(n) for n in set(gaps.tolist())}
        gains = np.exp(np.clip(evidence[at], -30, 30)).tolist()
        forward, a, b = [], 1.0, 0.0
        for n, gain in zip(gaps.tolist(), gains):
            (cc, ct), (tc, tt) = steps[n]
            a, b = a * cc + b * tc, (a * ct + b * tt) * gain
            a, b = a / (a + b), b / (a + b)
            forward.append((a, b))
        out, a, b = [0.0] * len(gains), 1.0, 1.0
        for i in range(len(gains) - 1, -1, -1):
            (cc, ct), (tc, tt) = steps[gaps[i + 1]]
            gain = gains[i + 1] if i + 1 < len(gains) else 1.0
            a, b = cc * a + ct * b * gain, tc * a + tt * b * gain
            a, b = a / (a + b), b / (a + b)
            x, y = forward[i][0] * a, forward[i][1] * b
            out[i] = y / (x + y)
        return at, np.array(out)


def _summary(marginals: np.ndarray, words: int) -> list[float]:
    """What the document score looks at."""
    total = float(marginals.sum())
    return [1.0, float(marginals.max(initial=0.0)), np.log1p(total), np.sqrt(total / max(words, 1))]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic weights by Newton steps."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(bend, slope)
    return w


def spelling_counts(texts: Iterable[list[str]], only: set[str] | None = None) -> Counter:
    """How many texts have each spelling, of ``only`` these if given."""
    found: Counter = Counter()
    known: dict[str, tuple[str, ...]] = {}
    for words in texts:
        own: set[str] = set()
        for word in set(words):
            mine = known.get(word)
            if mine is None:
                mine = tuple(s for s in spellings(word) if only is None or s in only)
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = mine
            own.update(mine)
        found.update(own)
    return found


def telling_spellings(
    toxic: Counter, clean: Counter, toxic_documents: int, clean_documents: int, surprise: float
) -> list[str]:
    """Spellings counted at least ten times as often in toxic documents as in clean
    ones, for their numbers, and so often that chance is less likely than
    ``exp(-surprise)``."""
    share = toxic_documents / max(1, toxic_documents + clean_documents)
    telling = []
    for spelling, a in toxic.items():
        b = clean[spelling]
        if a < 3 or a * clean_documents < 10 * b * toxic_documents:
            continue
        own = a / (a + b)
        gain = a * math.log(own / share) + (b * math.log((1 - own) / (1 - share)) if b else 0.0)
        if gain >= surprise:
            telling.append(spelling)
    return sorted(telling)


def spelling_places(documents: DataFrame, known: DataFrame, candidates: set[str]) -> DataFrame:
    """The different words (``before``) that stand before each candidate
    (``spelling``) in the documents of each label, over whole tables (``doc_id``,
    ``text``) and (``doc_id``, ``label``). Texts are read where they are stored; only
    the candidates found meet the labels."""
    shared = documents.sparkSession.sparkContext.broadcast(candidates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            rows, found, befores = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                own, before = set(), ""
                for word in text.decode().lower().split():
                    mine = known_words.get(word)
                    if mine is None:
                        mine = tuple(s for s in spellings(word) if s in shared.value)
                        if len(known_words) >= REMEMBERED:
                            known_words.clear()
                        known_words[word] = mine
                    for spelling in mine:
                        own.add((spelling, before))
                    before = word
                for spelling, before in own:
                    rows.append(row)
                    found.append(spelling)
                    befores.append(before)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(found, pa.string()),
                 pa.array(befores, pa.string())],
                names=["doc_id", "spelling", "before"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    places = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spelling string, before string")
    return places.join(known, "doc_id").select("spelling", "label", "before").distinct()


def _places_everywhere(documents: DataFrame, known: DataFrame, candidates: set[str]) -> dict[bool, Counter]:
    """After how many different words each candidate stands in the toxic and in the
    clean documents. A word that only copies of one document have stands after one
    word, however many copies there are."""
    places = spelling_places(documents, known, candidates)
    counted: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for row in places.groupBy("spelling", "label").agg(F.count("*").alias("n")).collect():
        counted[row.label][row.spelling] = row.n
    return counted


def _train_chain(
    sequences: list[list[list[int]]], labels: list[list[int]], spellings_known: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and chain potentials of highest penalised likelihood, by gradient
    steps over all sequences at once."""
    rows, size = len(sequences), max(map(len, sequences))
    target = np.zeros((rows, size), int)
    valid = np.zeros((rows, size), bool)
    at, which = [], []
    for r, (tokens, tags) in enumerate(zip(sequences, labels)):
        target[r, : len(tags)], valid[r, : len(tags)] = tags, True
        for c, found in enumerate(tokens):
            at += [r * size + c] * len(found)
            which += found
    at, which = np.array(at, int), np.array(which, int)
    weights, chain = np.zeros(spellings_known), np.array([[0.0, -2.0], [-1.0, -1.0]])
    pair = valid[:, 1:]
    seen = np.array([[(pair & (target[:, :-1] == i) & (target[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    moment = np.zeros(spellings_known + 4)
    spread = np.zeros_like(moment)
    for step in range(1, steps + 1):
        emission = np.bincount(at, weights[which], rows * size).reshape(rows, size)
        gain = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
        links = np.exp(chain)
        forward, backward = np.zeros((rows, size, 2)), np.ones((rows, size, 2))
        forward[:, 0] = links[0] * gain[:, 0]
        forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, size):
            x = (forward[:, t - 1] @ links) * gain[:, t]
            forward[:, t] = x / x.sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            x = (gain[:, t + 1] * backward[:, t + 1]) @ links.T
            x /= x.sum(axis=1, keepdims=True)
            backward[:, t] = np.where(valid[:, t + 1, None], x, 1.0)
        both = forward * backward
        toxic = both[..., 1] / both.sum(axis=2)
        flow = forward[:, :-1, :, None] * links * (gain[:, 1:] * backward[:, 1:])[:, :, None, :]
        flow /= flow.sum(axis=(2, 3), keepdims=True)
        slope = np.concatenate([
            np.bincount(which, (target - toxic).ravel()[at], spellings_known) - 0.05 * weights,
            (seen - (flow * pair[..., None, None]).sum(axis=(0, 1))).ravel() - 0.05 * chain.ravel(),
        ])
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights, chain = weights + move[:-4], chain + move[-4:].reshape(2, 2)
    return weights, chain


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, toxic_rows: int = 1000, clean_rows: int = 2000,
    most_bytes: int = 20_000, steps: int = 120,
) -> ToxicityModel:
    """Fit on the rows of ``labels`` (``doc_id``, ``label``).

    Which spellings tell toxic from clean is counted over all labelled documents,
    copies of a passage once.
    Weights are learned from a bounded sample: at most ``toxic_rows`` and
    ``clean_rows`` documents, those first by a hash of the id, of at most
    ``most_bytes`` bytes each, bring their texts to the driver. NULL labels are left
    out. Without toxic or without clean rows, every document gets the share of toxic
    rows as its score.
    """
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg((F.max("label") > 0).alias("label"))
    texts = documents.select("doc_id", text_column().alias("text"))
    rows = texts.where(F.length("text") <= most_bytes)
    size = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    sample = {}
    for label, limit in ((True, toxic_rows), (False, clean_rows)):
        chosen = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        sample[label] = [bytes(r.text).decode().lower().split()
                         for r in rows.join(F.broadcast(chosen), "doc_id").select("text").limit(limit).collect()]
    toxic, clean = sample[True], sample[False]
    prior = (size.get(True, 0) + 1) / (sum(size.values()) + 2)
    there = spelling_counts(toxic)
    there = Counter({s: n for s, n in there.items() if n >= 3})
    likely = telling_spellings(there, spelling_counts(clean, set(there)), len(toxic), len(clean), 2)
    found = _places_everywhere(texts, known, set(likely))
    chance = math.log(len(there) + 1)  # by chance, about one of all spellings tried gets through
    telling = {s: i for i, s in enumerate(
        telling_spellings(found[True], found[False], size.get(True, 0), size.get(False, 0), chance))}
    if not telling or not clean:
        return ToxicityModel({}, np.array([[0.0, -2.0], [-1.0, -1.0]]),
                             np.array([np.log(prior / (1 - prior)), 0.0, 0.0, 0.0]))

    sequences, tags = [], []
    of_word: dict[str, list[int]] = {}
    for is_toxic, group in ((1, toxic), (0, clean)):
        for words in group:
            for w in words:
                if w not in of_word:
                    of_word[w] = [telling[s] for s in spellings(w) if s in telling]
            found = [of_word[w] for w in words]
            at = [i for i, f in enumerate(found) if f] or [len(words) // 2]
            for i in at[:: max(1, len(at) // 3)][:3]:  # a few places of each document
                part = found[max(0, i - AROUND) : i + AROUND + 1]
                if part:
                    sequences.append(part)
                    tags.append([is_toxic * bool(f) for f in part])
    weights, chain = _train_chain(sequences, tags, len(telling), steps)
    model = ToxicityModel({s: float(weights[i]) for s, i in telling.items() if abs(weights[i]) > 1e-3},
                          chain, np.zeros(4))
    evidence = Evidence(model.weights)
    x, y = [], []
    for is_toxic, group in ((1, toxic), (0, clean)):
        for words in group:
            x.append(_summary(model.marginals(np.array([evidence[w] for w in words]))[1], len(words)))
            y.append(is_toxic)
    y = np.array(y)
    share = np.where(y == 1, prior / max(1, len(toxic)), (1 - prior) / max(1, len(clean))) * len(y)
    return ToxicityModel(model.weights, chain, _logistic(np.array(x), y, share, 0.01))


class Tagger:
    """Scores texts with a fitted model, remembering words between them."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.evidence = model, Evidence(model.weights)

    def __call__(self, text: str) -> tuple[float, list[int]]:
        """The document's score, and the positions of its toxic words."""
        words = text.lower().split()
        evidence = np.fromiter(map(self.evidence.__getitem__, words), float, len(words))
        at, marginals = self.model.marginals(evidence)
        logit = float(np.dot(self.model.document, _summary(marginals, len(words))))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), at[marginals >= 0.5].tolist()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``score`` (0 to 1, higher
    is more toxic), ``predicted`` (1 from 0.5 on) and ``toxic_words`` (positions
    of toxic words, from 0). NULL and empty texts have no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        tag = Tagger(shared.value)

        def run(batch: pa.RecordBatch) -> dict:
            found = [tag(t.decode()) for t in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "score": [s for s, _ in found],
                    "predicted": [int(s >= 0.5) for s, _ in found], "toxic_words": [w for _, w in found]}
        return run

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", text_column().alias("text")), make,
                       f"doc_id {kind}, score double, predicted int, toxic_words array<int>")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``; all columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag = Tagger(shared.value)
        for batch in batches:
            keep = [tag(t or "")[0] < threshold for t in batch["text"].to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return documents.mapInArrow(run, documents.schema)
