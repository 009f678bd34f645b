"""Personal data in texts: fixed patterns, widened by a skip-chain conditional
random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. What they
miss, such as a number that runs into the next one or a phone number repeated
without its country code, is found by labelling every token with a digit or an
``@``. Neighbouring tokens influence each other, and so do distant tokens of the
same document that repeat or end in the same digits. Loopy message passing
settles the labels of a document together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_column

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind only saves trying each digit of a long number in turn.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A token from its first digit or ``@`` on, and what may stand before that.
_TOKEN = re.compile(r"[0-9@][^\s,;:!?\"'<>|=\[\]{}]*")
_HEAD = re.compile(r"[^\s,;:!?\"'<>|=\[\]{}]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost matches of each kind's pattern that do not overlap, without
    those that fail their check."""
    emails: list[Span] = []
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start, least = m.start(), emails[-1][1] if emails else 0
        while start > least and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            emails.append((start, m.end()))
    return {
        "email": emails,
        "ip": [m.span() for m in _IP.finditer(text) if _is_ip(m[0])],
        "card": [m.span() for m in _CARD.finditer(text) if _is_card(m[0])],
        "phone": [m.span() for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15] if "+" in text else [],
    }


#: What is asked of each token.
_ASKED = 16


def _features(token: str, before: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", token)
    n, letters = len(digits), any(c.isalpha() for c in token)
    return [
        1.0, "@" in token, "@" in token and "." in token.partition("@")[2], letters and "@" not in token,
        _is_ip(token) if token.count(".") == 3 and not letters else False, token.count(".") >= 4,
        n < 4, 4 <= n < 7, 7 <= n < 9, 9 <= n < 13, 13 <= n <= 19, n > 19,
        not letters and _is_card(token), token[:1] == "+" or before == "+", token[:1] == "(", "-" in token,
    ]


def _key(token: str) -> str | None:
    """What similar tokens share: an address, or the last seven digits."""
    if "@" in token:
        return token.lower()
    digits = _NOT_DIGIT.sub("", token)
    return digits[-7:] if len(digits) >= 7 else None


@dataclass
class Graph:
    """Tokens of several texts with their features, and the pairs that influence
    each other: neighbours in ``chain``, similar ones in ``skip``."""

    where: np.ndarray
    spans: list[Span]
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def token_graph(texts: list[str]) -> Graph:
    """The graph of all tokens with a digit or an ``@``. Each token is linked
    with the next one if little stands between, and with the next similar one."""
    where, spans, features, chain, skip = [], [], [], [], []
    for i, text in enumerate(texts):
        end, last = -9, {}
        for m in _TOKEN.finditer(text):
            at, start = len(spans), m.start()
            while start > max(end, 0) and _HEAD.match(text, start - 1):
                start -= 1
            token = text[start : m.end()].rstrip(".-")
            if start - end <= 2:
                chain.append((at - 1, at))
            key = _key(token)
            if key is not None:
                if key in last:
                    skip.append((last[key], at))
                last[key] = at
            end = start + len(token)
            where.append(i)
            spans.append((start, end))
            features.append(_features(token, text[start - 1 : start]))
    return Graph(np.array(where, int), spans, np.array(features, float).reshape(-1, _ASKED),
                 np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass(frozen=True)
class FieldModel:
    """Log potentials: of features by label (0 is no personal data, then
    ``KINDS``), of neighbours (left, right) and of similar tokens."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: Graph, settled: float = 1e-4, most: int = 2000) -> np.ndarray:
        """Each token's label probabilities, from messages along all links at once.

        A text's messages go on until none changes by ``settled``, so the first mention of
        a number bears on the last one however many stand between. ``most`` ends
        messages that would swing for ever.
        """
        local = graph.features @ self.unary
        links = np.concatenate([graph.chain, graph.skip])
        power = np.exp(np.concatenate([np.broadcast_to(p, (len(e), *p.shape))
                                       for p, e in ((self.chain, graph.chain), (self.skip, graph.skip))]))
        source, target = np.concatenate([links, links[:, ::-1]]).T if len(links) else np.zeros((2, 0), int)
        power = np.concatenate([power, power.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages, belief = np.zeros((len(source), local.shape[1])), local.copy()
        text, live = graph.where[source], np.arange(len(source))
        for _ in range(most):
            if not len(live):
                break
            sent = belief[source[live]] - messages[back[live]]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, power[live]) + 1e-300)
            moved = 0.5 * (new - new.max(axis=1, keepdims=True) - messages[live])
            messages[live] += moved
            np.add.at(belief, target[live], moved)
            moving = np.unique(text[live[np.abs(moved).max(axis=1) > settled]])
            live = live[np.isin(text[live], moving)]
        out = np.exp(belief - belief.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def _labels(texts: list[str], graph: Graph) -> np.ndarray:
    """Labels from the patterns. Tokens of a match that failed its check stay
    unknown (-1), as they may hold data all the same."""
    labels = np.zeros(len(graph.spans), int)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for i in np.unique(graph.where):
        good = [(a, b, k) for k, kind in enumerate(KINDS, 1) for a, b in pattern_spans(texts[i])[kind]]
        tried = [(*m.span(), -1) for p in (_CARD, _PHONE) for m in p.finditer(texts[i]) if m.end() - m.start() > 19]
        found[i] = tried + good
    for t, (i, (start, end)) in enumerate(zip(graph.where, graph.spans)):
        for a, b, label in found[i]:
            if a < end and start < b:
                labels[t] = label
    return labels


def fit_field(texts: list[str], steps: int = 300) -> FieldModel:
    """Learn from pattern matches by pseudo-likelihood: each token's label given
    its features and the labels of the tokens it is linked with."""
    graph, size = token_graph(texts), len(KINDS) + 1
    labels = _labels(texts, graph)
    near = np.zeros((len(labels), 3 * size))
    for part, (links, one, other) in enumerate(((graph.chain, 1, 0), (graph.chain, 0, 1), (graph.skip, 0, 1),
                                                (graph.skip, 1, 0))):
        known = links[labels[links[:, other]] >= 0]
        np.add.at(near, (known[:, one], min(part, 2) * size + labels[known[:, other]]), 1.0)
    x = np.hstack([graph.features, near])[labels >= 0]
    y = np.eye(size)[labels[labels >= 0]]
    weights = np.zeros((x.shape[1], size))
    speed = np.zeros_like(weights)
    for _ in range(steps if len(x) else 0):
        p = x @ weights
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (y - p) / len(x) - 1e-4 * weights
        weights += 0.5 * speed
    left, right, alike = weights[_ASKED:].reshape(3, size, size)
    skip = (alike + alike.T) / 2 + np.eye(size)  # alike tokens tend to be alike in kind
    return FieldModel(weights[:_ASKED], (left + right.T) / 2, skip)


def added_spans(graph: Graph, labels: np.ndarray, known: list[dict[str, list[Span]]]) -> Iterator[tuple[int, str, Span]]:
    """Labelled tokens outside all known spans, as (text, kind, span).
    Neighbouring parts of one phone number become one span."""
    joined = {int(b) for a, b in graph.chain if labels[a] == labels[b] == KINDS.index("phone") + 1}
    last: tuple[int, str, Span] | None = None
    for t in np.flatnonzero(labels):
        i, (start, end) = int(graph.where[t]), graph.spans[t]
        if any(a < end and start < b for spans in known[i].values() for a, b in spans):
            continue
        if last and t in joined and last[0] == i and start - last[2][1] <= 2:
            last = (i, last[1], (last[2][0], end))
            continue
        if last:
            yield last
        last = (i, KINDS[labels[t] - 1], (start, end))
    if last:
        yield last


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def find_personal_data(documents: DataFrame, learn_rows: int = 2000, most_characters: int = 20_000) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, the number of pattern matches
    of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (hash
    of their list) and ``spans``, the list of all spans, learned ones included.

    Lists are ``kind:start:end`` in characters, end exclusive, comma-joined, by
    kind and start. NULL and empty texts have none. The field is learned from at
    most ``learn_rows`` documents with a digit, first by a hash of the id, of at
    most ``most_characters`` characters.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sample = (documents.select("doc_id", text.alias("text"))
              .where((F.length("text") <= most_characters) & F.col("text").rlike("[0-9]{2}|@"))
              .select(F.xxhash64("doc_id", "text").alias("order"), "text"))
    chosen = sample.select("order").orderBy("order").limit(learn_rows).agg(F.max("order")).first()[0]
    texts = [r.text for r in sample.where(F.col("order") <= (chosen or 0)).limit(learn_rows).collect()]
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(texts))

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            texts = [t.decode() for t in batch["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            graph = token_graph(texts)
            every = [{kind: list(s) for kind, s in b.items()} for b in base]
            if graph.spans:
                chances = shared.value.marginals(graph)
                labels = np.where(chances.max(axis=1) >= 0.5, chances.argmax(axis=1), 0)
                for i, kind, span in added_spans(graph, labels, base):
                    every[i][kind].append(span)
            return {"doc_id": batch["doc_id"], **{f"n_{k}": [len(b[k]) for b in base] for k in KINDS},
                    "base_sha256": [sha256(_listed(b).encode()).hexdigest() for b in base],
                    "spans": [_listed(e) for e in every]}
        return run

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", text_column().alias("text")), make,
                       f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, "
                       "base_sha256 string, spans string")
