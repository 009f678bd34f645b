"""Benchmark text in training documents, found with a suffix automaton.

One automaton holds every run of words of the benchmark items. A document's
words stream through it once, and after each word the state tells the longest
run that ends there and also stands in an item. Runs of ``window`` words, or
whole shorter items, mark their words as hit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_column

#: Lower-cases A-Z and turns all ASCII but letters and digits into spaces.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and bytes beyond ASCII, A-Z lower-cased."""
    return text.translate(_FOLD).split()


@dataclass
class Automaton:
    """Generalised suffix automaton over the words of several items."""

    window: int
    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    #: By state, the windows that end a run in that state: length and items.
    marks: list[list[tuple[int, frozenset[str]]]] = field(default_factory=list)

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run of ``state`` plus ``word``, set apart from
        longer runs that reached the same state."""
        old = self.steps[state][word]
        if self.lengths[old] == self.lengths[state] + 1:
            return old
        new = self._state(dict(self.steps[old]), self.links[old], self.lengths[state] + 1)
        self.links[old] = new
        while state >= 0 and self.steps[state].get(word) == old:
            self.steps[state][word] = new
            state = self.links[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.lengths[last] + 1)
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, word)
        return new

    @classmethod
    def of(cls, items: Iterable[tuple[str, list[bytes]]], window: int) -> Automaton:
        """Build from (item id, words); items without words take no part."""
        made, items = cls(window), [(i, w) for i, w in items if w]
        for _, words in items:
            last = 0
            for word in words:
                last = made._extend(last, word)
        found: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            size = min(window, len(words))
            for state, length, end in made.matches(words):
                if end >= size:
                    while made.lengths[made.links[state]] >= size:
                        state = made.links[state]
                    found.setdefault((state, size), set()).add(name)
        own: dict[int, list[tuple[int, frozenset[str]]]] = {}
        for (state, size), names in found.items():
            own.setdefault(state, []).append((size, frozenset(names)))
        made.marks = [[] for _ in made.links]
        for state in sorted(range(1, len(made.links)), key=made.lengths.__getitem__):
            made.marks[state] = own.get(state, []) + made.marks[made.links[state]]
        return made

    def matches(self, words: list[bytes]) -> Iterable[tuple[int, int, int]]:
        """After each word that some item has: the state, the length of the
        longest run ending there, and the number of words read."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for end, word in enumerate(words, 1):
            after = steps[state].get(word)
            while after is None and state:
                state = links[state]
                length = lengths[state]
                after = steps[state].get(word)
            if after is not None:
                state = after
                length += 1
                yield state, length, end

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (end exclusive, apart and in order) that lie in windows,
        and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        marks = self.marks
        for state, length, end in self.matches(words):
            for size, names in marks[state]:
                if size <= length:
                    items |= names
                    start = end - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def automata(
    benchmark: DataFrame, window: int, shard_words: int
) -> list:
    """Broadcast automata over all items. Items are dealt to shards of about
    ``shard_words`` words, so no automaton outgrows a worker's memory."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             text_column().alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-size // (6 * shard_words)))
    made = []
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = ((r.item_id, words_of(bytes(r.text))) for r in part.toLocalIterator())
        made.append(spark.sparkContext.broadcast(Automaton.of(rows, window)))
    return made


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 100_000
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256`` (hash of the item ids, sorted and
    comma-joined), ``contaminated`` and ``spans`` (hit words, end exclusive).

    NULL and empty texts have no words and are clean, as is every document when
    the benchmark is empty. Repeated items count once per ``item_id``.
    """
    shared = automata(benchmark, window, shard_words)

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("n_words", "n_hit", "n_items", "items_sha256",
                                                    "contaminated", "spans")}
            for text in batch["text"].to_pylist():
                words = words_of(text)
                spans, items = find(shared, words)
                hit = sum(b - a for a, b in spans)
                row = (len(words), hit, len(items), sha256(",".join(sorted(items)).encode()).hexdigest(),
                       hit > 0, [{"start": a, "end": b} for a, b in spans])
                for name, value in zip(out, row):
                    out[name].append(value)
            return {"doc_id": batch["doc_id"], **out}
        return run

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents.select("doc_id", text_column().alias("text")), make,
        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, "
        "contaminated boolean, spans array<struct<start:int,end:int>>",
    )


def find(shared: list, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Joined spans and items over all shards."""
    spans, items = shared[0].value.hits(words)
    for other in shared[1:]:
        more, names = other.value.hits(words)
        items |= names
        spans = joined(sorted(spans + more))
    return spans, items


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 1,
    max_coverage: float = 0.0, shard_words: int = 100_000,
) -> DataFrame:
    """``documents`` without benchmark text; all columns stay.

    Hit spans of ``min_words`` or more are cut out of the text. A document goes
    altogether when such spans cover more than ``max_coverage`` of its words, so
    by default every document with one goes. Clean rows stay as they are.
    """
    import re

    shared = automata(benchmark, window, shard_words)
    word = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def run(batches):
        for batch in batches:
            texts, keep, cut = batch["text"].to_pylist(), [], False
            for i, text in enumerate(texts):
                data = (text or "").encode()
                words = words_of(data)
                spans = [s for s in find(shared, words)[0] if s[1] - s[0] >= min_words]
                keep.append(sum(b - a for a, b in spans) <= max_coverage * len(words))
                if spans and keep[-1]:
                    at = [m.span() for m in word.finditer(data)]
                    parts, start = [], 0
                    for a, b in spans:
                        parts.append(data[start : at[a][0]])
                        start = at[b - 1][1]
                    texts[i], cut = b"".join([*parts, data[start:]]).decode(), True
            if cut:
                where = batch.schema.get_field_index("text")
                batch = batch.set_column(where, batch.schema.field(where), pa.array(texts, batch.schema.field(where).type))
            yield batch.filter(pa.array(keep, pa.bool_()))

    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return documents.mapInArrow(run, documents.schema)
