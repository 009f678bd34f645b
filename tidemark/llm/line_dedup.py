"""Passages of several lines that repeat across the corpus.

Texts are cut into chunks of lines where a rolling hash over the lines' hashes says so.
The cuts depend on the lines near them alone, so a passage is cut alike wherever it
stands. Chunks that repeat are found by hash and then compared byte by byte, and all but
one copy of each go.

A passage seldom begins and ends at a cut. So every two neighbouring lines outside those
copies are looked up in the same way. Where runs of such pairs repeat, they add up to the
whole passage, from its first line to its last, however short it is. A chunk has three
lines or more, which tells it from a pair.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, stored, text_column


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def text_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """The lines of a text without white space at their ends, and where each starts,
    with the text's length last. Blank lines belong to the line before them."""
    lines, starts, at = [], [], 0
    for line in text.splitlines(keepends=True):
        own = line.rstrip()
        if own:
            lines.append(own)
            starts.append(at)
        at += len(line)
    return lines, [*starts, at]


#: Lines that a rolling hash spans, and how many of them there are to a cut on average.
WINDOW, SPREAD = 2, 4
_BASE = np.uint64(0x9E3779B97F4A7C15)

Span = tuple[int, int]


def chunks(lines: list[bytes]) -> list[Span]:
    """Chunks of three lines or more, as their first line and the one after their last."""
    own = np.array([crc32(line) + 1 for line in lines], np.uint64)
    rolling = np.zeros(len(own), np.uint64)
    for back in range(min(WINDOW, len(own))):
        rolling[back:] = rolling[back:] * _BASE + own[: len(own) - back]
    cuts = np.flatnonzero((rolling * _BASE >> np.uint64(32)) % np.uint64(SPREAD) == 0) + 1
    edges = sorted({0, *cuts.tolist(), len(lines)})
    return [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 2]


def _stretches(text: bytes) -> tuple[list[bytes], list[Span]]:
    """A text's lines, and its chunks and pairs of neighbouring lines."""
    lines, _ = text_lines(text)
    return lines, chunks(lines) + [(i, i + 2) for i in range(len(lines) - 1)]


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``text`` without repeated passages,
    ``n_lines`` (lines that aren't blank), and ``removed``, the spans that were cut out
    (in bytes of UTF-8, end exclusive).

    A passage has two lines or more. Of every two neighbouring lines that repeat,
    one occurrence stays whole: the first in the document with the smallest ``doc_id``,
    where NULL counts as larger than all others. Lines that belong to no such
    occurrence go. Rows that repeat both id and text are treated alike. NULL texts
    are returned as empty ones.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    text = text_column()
    # The order of keys decides which document keeps a passage.
    rows = documents.select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(text).alias("text_key")).alias("key"),
        text.alias("text"))
    key = f"struct<no_id:boolean,doc_id:{kind},text_key:bigint>"

    def post():
        def run(batch: pa.RecordBatch) -> dict:
            of, at, until, digests = [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                lines, stretches = _stretches(text)
                for a, b in stretches:
                    of.append(i)
                    at.append(a)
                    until.append(b)
                    digests.append(_hash(b"\n".join(lines[a:b])))
            return {"key": batch["key"].take(pa.array(of, pa.int64())), "at": at, "until": until, "digest": digests}
        return run

    place = F.struct("key", "at")
    posted = map_batches(rows, post, f"key {key}, at int, until int, digest long")
    often = posted.groupBy("digest").count().where("count > 1").select("digest")
    again = stored(posted.join(often, "digest"), "repeated_lines")
    first = again.where("until - at > 2").groupBy("digest").agg(F.min(place).alias("first"))
    copy = F.coalesce(place != F.col("first"), F.lit(False))
    places = again.join(first, "digest", "left").groupBy("key").agg(
        F.collect_set(F.struct("at", "until", copy.alias("copy"))).alias("places"))

    def read():
        def run(batch: pa.RecordBatch) -> dict:
            of, at, until, found = [], [], [], []
            for i, (text, places) in enumerate(zip(batch["text"].to_pylist(), batch["places"].to_pylist())):
                lines, _ = text_lines(text)
                # Pairs inside a chunk's copy go with it.
                inside = {j for p in places if p["copy"] for j in range(p["at"], p["until"] - 1)}
                for p in places:
                    if p["until"] - p["at"] > 2 or p["at"] not in inside:
                        of.append(i)
                        at.append(p["at"])
                        until.append(p["until"])
                        found.append(b"\n".join(lines[p["at"] : p["until"]]))
            return {"key": batch["key"].take(pa.array(of, pa.int64())), "at": at, "until": until,
                    "digest": [_hash(f) for f in found], "content": found}
        return run

    met = map_batches(rows.join(places, "key"), read, f"key {key}, at int, until int, digest long, content binary")
    check = F.xxhash64("content").alias("check")
    repeated = (met.groupBy("digest", "content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", check, "first"))
    marked = (
        met.select("key", "at", "until", "digest", check).join(repeated, ["digest", "check"]).groupBy("key")
        .agg(F.collect_set(F.struct("at", "until", (place == F.col("first")).alias("stays"))).alias("places"))
    )

    def remove():
        def run(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {"text": [], "n_lines": [], "removed": []}
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                lines, starts = text_lines(text)
                copies = [p for p in places or () if p["until"] - p["at"] > 2]
                # Pairs of a chunk that stays stay with it, unless they have a place before it.
                judged = {i: True for c in copies if c["stays"] for i in range(c["at"], c["until"] - 1)}
                judged |= {p["at"]: p["stays"] for p in places or () if p["until"] - p["at"] == 2}
                gone = {i for c in copies if not c["stays"] for i in range(c["at"], c["until"])}
                gone |= {i for at, stays in judged.items() if not stays for i in (at, at + 1)}
                gone -= {i for at, stays in judged.items() if stays for i in (at, at + 1)}
                cuts: list[dict[str, int]] = []
                for i in sorted(gone):
                    if cuts and cuts[-1]["end"] == starts[i]:
                        cuts[-1]["end"] = starts[i + 1]
                    else:
                        cuts.append({"start": starts[i], "end": starts[i + 1]})
                edges = [0, *(e for c in cuts for e in (c["start"], c["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for name, value in (("text", kept.decode()), ("n_lines", len(lines)), ("removed", cuts)):
                    out[name].append(value)
            return {"doc_id": batch["doc_id"], **out}
        return run

    return map_batches(rows.join(marked, "key", "left").select("key.doc_id", "text", "places"), remove,
                       f"doc_id {kind}, text string, n_lines int, removed array<struct<start:int,end:int>>")
