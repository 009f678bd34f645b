"""Byte-level BPE by dynamic programming over byte prefixes.

For each prefix of a piece of text there is exactly one token with which the
prefix's encoding can end: one that may follow the last token of what stands
before it. Keeping that token per prefix gives the encoding by walking back from
the end. Appending bytes only adds entries, and after an edit only the entries
from the edit on are computed anew.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_batches, text_column

#: Pieces whose ids are kept between texts, and token pairs whose check is kept.
KEPT = 300_000
#: Starts of pieces are remembered at every so many bytes.
STEM = 4
#: Rank of what never merges.
NEVER = 1 << 60


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def split_pattern(pattern: str, characters: int = 0x110000) -> re.Pattern:
    """The pattern with Unicode classes written out as ranges of the first
    ``characters`` characters. The standard library matches those several times
    faster, above all when they end at U+FFFF."""
    ranges = {}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, characters)]))
    for name in set(regex.findall(r"\\p\{\w+\}|\\s|\\S", pattern)):
        kind = name.lower() if name == r"\S" else name
        ranges[name] = "".join(
            f"\\U{ord(m[0][0]):08x}-\\U{ord(m[0][-1]):08x}" for m in regex.finditer(f"{kind}+", every))
    out, inside = [], False
    for part in regex.findall(r"\\p\{\w+\}|\\.|.", pattern, regex.S):
        if part in ranges:
            if inside and part == r"\S":
                raise ValueError("the split pattern has \\S inside a class")
            out.append(ranges[part] if inside else f"[{'^' * (part == chr(92) + 'S')}{ranges[part]}]")
        else:
            inside = part == "[" or inside and part != "]"
            out.append(part)
    return re.compile("".join(out))


class PrefixEncoding:
    """The encoding of a growing or changing byte string without splits.

    ``last`` holds the last token of each prefix, the empty one first. Given it
    for the start of ``data``, only the rest is computed.
    """

    def __init__(self, coder: ByteBpe, data: bytes = b"", last: list[bytes] | None = None) -> None:
        self.coder, self.last = coder, last or [b""]
        self.data = data[: len(self.last) - 1]
        self.append(data[len(self.data) :])

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their last tokens."""
        self.data += more
        data, last = self.data, self.last
        tokens, sizes, pairs = self.coder.tokens, self.coder.sizes, self.coder.pairs
        for end in range(len(last), len(data) + 1):
            for size in sizes[data[max(0, end - 3) : end]]:
                if size > end:
                    continue
                token = tokens.get(data[end - size : end])
                if token:
                    pair = last[end - size], token
                    fits = pairs.get(pair)
                    if self.coder.may_follow(*pair) if fits is None else fits:
                        last.append(token)
                        break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(new + rest)

    def ids(self) -> list[int]:
        """Ids of the whole string."""
        out, end = [], len(self.data)
        last, ranks = self.last, self.coder.ranks
        while end:
            token = last[end]
            out.append(ranks[token])
            end -= len(token)
        return out[::-1]


class Lengths(dict):
    """The lengths of tokens that can end in some last bytes, longest first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.longer = ranks, defaultdict(set)
        for token in ranks:
            if len(token) > 3:
                self.longer[token[-3:]].add(len(token))

    def __missing__(self, end: bytes) -> tuple[int, ...]:
        short = {size for size in range(1, len(end) + 1) if end[-size:] in self.ranks}
        self[end] = tuple(sorted(self.longer.get(end, set()) | short, reverse=True))
        return self[end]


class ByteBpe:
    """Encoder for a table of ranks and a split pattern. Every single byte must
    be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks = ranks
        #: Each token as the one object that all encodings share.
        self.tokens = {token: token for token in ranks}
        self.common, self.any = split_pattern(pattern, 0x10000), split_pattern(pattern)
        #: By a prefix's last three bytes, the lengths its last token can have.
        self.sizes = Lengths(ranks)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}
        #: Last tokens of all prefixes of byte strings that pieces start with, in
        #: tuples, which Python's garbage collector needn't visit again and again.
        self.stems: dict[bytes, tuple[bytes, ...]] = {}
        self.edges: dict[bytes, tuple | None] = {b"": None}
        self.pattern = pattern

    def __reduce__(self) -> tuple:
        """Copies start with nothing learned."""
        return ByteBpe, (self.ranks, self.pattern)

    def _edges(self, token: bytes) -> tuple | None:
        """The parts that stand at the token's left and at its right edge while
        it merges, first to last, each with the rank of the merge that ends it.
        None if its own bytes never merge to it."""
        if token not in self.edges:
            parts = [token[i : i + 1] for i in range(len(token))]
            left, right = [parts[0]], [parts[-1]]
            ends: tuple[list, list] = ([], [])
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                for side, edge, done in ((left, parts[0], ends[0]), (right, parts[-1], ends[1])):
                    if edge != side[-1]:
                        side.append(edge)
                        done.append(rank)
            whole = len(parts) == 1
            self.edges[token] = (
                [*zip(left, [*ends[0], NEVER])], [*zip(right, [*ends[1], NEVER])]) if whole else None
        return self.edges[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens side by side are the encoding of their bytes:
        no merge across the border ever comes before the merges inside them.
        Of equal ranks the leftmost merges first."""
        if len(self.pairs) >= KEPT:
            self.pairs.clear()
        after = self._edges(right)
        fits = after is not None
        if fits and left:
            a, b = self._edges(left)[1], after[0]
            i = j = 0
            while fits:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                rank = self.ranks.get(x + y, NEVER)
                fits = not (rank < x_ends and rank <= y_ends) or rank == NEVER
                if x_ends == y_ends == NEVER:
                    break
                i, j = i + (x_ends <= y_ends), j + (y_ends < x_ends)
        self.pairs[left, right] = fits
        return fits

    def piece(self, text: str) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        data = text.encode()
        if len(data) > 64:
            return array("I", PrefixEncoding(self, data).ids()).tobytes()
        cuts = range(len(data) - len(data) % STEM, 0, -STEM)
        known = next((x for cut in cuts if (x := self.stems.get(data[:cut]))), None)
        coded = PrefixEncoding(self, data, known and list(known))
        ids = array("I", coded.ids()).tobytes()
        if len(self.pieces) >= KEPT or len(self.stems) >= KEPT:
            self.pieces.clear()
            self.stems.clear()
        for cut in cuts:
            if known and cut < len(known):
                break
            self.stems[data[:cut]] = tuple(coded.last[: cut + 1])
        self.pieces[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        known, piece = self.pieces.get, self.piece
        split = self.any if _BEYOND.search(text) else self.common
        return b"".join([known(x) or piece(x) for x in split.findall(text)])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (little-endian 32-bit integers) of each
    row's whole text, one row per row. NULL and empty texts have no tokens."""
    # A worker keeps the encoder, and what it has learned, as long as the broadcast:
    # for its later tasks of this job. Other work then finds the memory free.
    shared = documents.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))

    def make():
        coder = shared.value

        def run(batch: pa.RecordBatch) -> dict:
            texts = batch["text"].to_pylist()
            return {"doc_id": batch["doc_id"], "token_ids": [coder.encode(t.decode()) for t in texts]}
        return run

    return map_batches(documents.select("doc_id", text_column().alias("text")), make,
                       f"doc_id {_id_type(documents)}, token_ids binary")


def token_digests(encoded: DataFrame, ranks: dict[bytes, int], keep_ids: bool = False) -> DataFrame:
    """Decode ``token_ids`` again and describe both sides: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, in lowercase hex. With
    ``keep_ids``, ``token_ids`` stay as a last column."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def make():
        token_of = shared.value.__getitem__

        def run(batch: pa.RecordBatch) -> dict:
            ids = batch["token_ids"].to_pylist()
            return {
                "doc_id": batch["doc_id"], "token_ids": batch["token_ids"],
                "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [
                    sha256(b"".join(map(token_of, memoryview(x).cast("I")))).hexdigest() for x in ids
                ],
            }
        return run

    return map_batches(encoded.select("doc_id", "token_ids"), make,
                       f"doc_id {_id_type(encoded)}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids)


def _id_type(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()
