"""Fixed phrases of each language, mined with a sample first and exact counts after.

A sample of the documents proposes phrases that may be frequent: words, then runs of two,
three and four words whose parts are proposed. One pass over all documents looks for what
the sample missed. It counts the phrases on the border, which are not proposed themselves
although all their parts are. Every frequent phrase is proposed, or is a missed phrase of
the border, or has one inside. So one more pass, which counts all of these by their texts,
finds every frequent phrase. The sample only decides how much work that is, never the
result.

Border phrases are very many and mostly rare, so they are counted by their hashes. Every
count in the result is one of a phrase's text. Proposed and missed phrases reach the tasks
as bit tables of fixed size. A phrase that hits bits of others is counted without need,
which costs time but changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import ROWS, stored, text_column
from tidemark.llm.words import runs_of

LONGEST = 4
#: Bytes of text that are counted together, and the size of the bit table (2 ** BITS).
PIECE, BITS = 2 << 20, 26
#: Bytes of text for each task that counts hashes.
SHARD = 16 << 20

_BREAKS = re.compile(rb"[.,;:!?\n-\r]")
_PLAIN = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b in (9, 32) else b + 32 if 65 <= b <= 90 else b
               for b in range(256))
#: Language and phrase on two lines, and how often it occurs.
_COUNTED = pa.schema([("entry", pa.string()), ("n", pa.int64())])


def _words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of a text in order, and the number of breaks before each."""
    data = np.frombuffer(text.translate(_PLAIN) + b"\n", np.uint8)
    is_word = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(is_word, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[is_word].tobytes()))
    return words.dictionary_encode(), np.cumsum(data == 10)[starts]


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in the table."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), (hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for at in _places(hashes):
        found &= (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def _distinct(columns: list[np.ndarray], size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of whole numbers below ``size``, and how often each occurs."""
    if size ** len(columns) >= 2**63:  # too long for one key: number the first two columns' pairs
        pairs, first = np.unique(columns[0] * size + columns[1], return_inverse=True)
        rows, counts = _distinct([first, *columns[2:]], max(size, len(pairs)))
        return [pairs[rows[0]] // size, pairs[rows[0]] % size, *rows[1:]], counts
    key = columns[0]
    for column in columns[1:]:
        key = key * size + column
    key, counts = np.unique(key, return_counts=True)
    rows = []
    for _ in columns:
        key, column = np.divmod(key, size)
        rows.append(column)
    return rows[::-1], counts


def _levels(table: np.ndarray, runs: list[np.ndarray], known: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words at each place: whether their parts are proposed, and
    whether they are too. Only runs of up to ``known`` words are in the table yet; longer
    ones pass if their parts do."""
    parts = np.ones(len(runs[0]), bool)
    for k, run in enumerate(runs, 1):
        if k > 1:
            parts = own[:-1] & own[1:]
        own = parts.copy()
        if k <= known:
            own[parts] = _has(table, run[parts])
        yield parts, own


def _runs(lang: str, words: pa.DictionaryArray) -> list[np.ndarray]:
    """Hashes of the runs of 1 to ``LONGEST`` words at each place."""
    seed = xxhash.xxh3_64_intdigest(lang)
    names = [xxhash.xxh3_64_intdigest(w, seed) for w in words.dictionary.to_pylist()]
    each = np.array(names, np.uint64)[words.indices.to_numpy()]
    return [runs_of(each, k) for k in range(1, LONGEST + 1)]


def _border(lang: str, text: bytes, table: np.ndarray, known: int, levels: range) -> np.ndarray:
    """Hashes of one text's phrases whose parts are proposed, but that are not themselves."""
    words, piece = _words(text)
    found = [np.zeros(0, np.uint64)]
    if len(words):
        runs = _runs(lang, words)[: levels[-1]]
        for k, (parts, own) in enumerate(_levels(table, runs, known), 1):
            if k in levels:
                fits = piece[: len(parts)] == piece[k - 1 :]
                found.append(runs[k - 1][fits & (parts & ~own if k <= known else parts)])
    return np.concatenate(found)


def _count(lang: str, text: bytes, table: np.ndarray, missed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of one text's phrases; see ``count_phrases``."""
    words, piece = _words(text)
    if not len(words):
        return
    ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    runs = _runs(lang, words)
    around = np.zeros(len(ids) + 1, bool)
    for k, (_, own) in enumerate(_levels(table, runs, LONGEST), 1):
        around = around[:-1] | around[1:] | _has(missed, runs[k - 1])
        at = np.flatnonzero((own | around) & (piece[: len(own)] == piece[k - 1 :]))
        if len(at):
            rows, counts = _distinct([ids[at + j] for j in range(k)], len(names))
            phrases = pc.binary_join_element_wise(*[names.take(pa.array(r)) for r in rows], " ")
            yield pa.RecordBatch.from_arrays(
                [pc.binary_join_element_wise(pa.scalar(lang), phrases, "\n"), pa.array(counts)], schema=_COUNTED)
    yield pa.RecordBatch.from_arrays([pa.array([f"{lang}\n"]), pa.array([len(ids)])], schema=_COUNTED)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to pieces of about ``PIECE`` bytes. Longer texts
    are cut where no phrase can cross."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            while text:
                cut = _BREAKS.search(text, PIECE) if len(text) > PIECE else None
                part, text = (text[: cut.start()], text[cut.end() :]) if cut else (text, b"")
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= PIECE or sum(sizes.values()) >= 3 * PIECE:
                    full = max(sizes, key=sizes.__getitem__)
                    sizes.pop(full)
                    yield full, b"\n".join(waiting.pop(full))
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def border_phrases(texts: DataFrame, table: np.ndarray, least: int, shards: int, known: int = LONGEST,
                   levels: range = range(1, LONGEST + 1)) -> DataFrame:
    """``hash`` of each phrase with ``least`` occurrences that is not in the bit table although
    all its parts are. The table holds phrases of up to ``known`` words; of longer ones, all
    whose parts of that length are in it count. Only phrases of ``levels`` words are returned.

    Tasks pass on sorted hashes in ``shards`` parts, each with its repeats but no more than
    ``least`` of them, so that a very common phrase stays small.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)
    cuts = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _pieces(batches):
            hashes = np.sort(_border(lang, text, shared.value, known, levels))
            again = np.zeros(len(hashes), bool)
            again[least:] = hashes[least:] == hashes[:-least]
            parts = np.split(hashes[~again], np.searchsorted(hashes[~again], cuts))
            some = [i for i, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array([parts[i].tobytes() for i in some], pa.binary())],
                names=["shard", "hashes"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(part, np.int64) for batch in batches for part in batch["hashes"].to_pylist()]
        hashes = np.sort(np.concatenate([np.zeros(0, np.int64), *parts]))
        found = np.unique(hashes[least - 1 :][hashes[least - 1 :] == hashes[: max(0, len(hashes) - least + 1)]])
        yield pa.RecordBatch.from_arrays([pa.array(found)], names=["hash"])

    packed = texts.mapInArrow(pack, "shard int, hashes binary")
    return packed.repartition(shards, "shard").mapInArrow(frequent, "hash long")


def count_phrases(texts: DataFrame, table: np.ndarray, missed: np.ndarray) -> DataFrame:
    """``entry`` and ``n`` of all phrases in the bit table ``table`` whose parts are in it too,
    and of all that are in ``missed`` or have a part there. A row without a phrase counts
    all words of each language."""
    shared = texts.sparkSession.sparkContext.broadcast((table, missed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _pieces(batches):
            for found in _count(lang, text, *shared.value):
                for start in range(0, found.num_rows, 100_000):
                    yield found.slice(start, 100_000)

    return texts.mapInArrow(run, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def with_proposals(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The bit table with the bits of phrases (``hash``) set. Tasks set the bits of their
    rows, and 64-bit parts of the table are merged before they reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(_places(batch["hash"].to_numpy().view(np.uint64))))
            parts, first = np.unique(at >> 6, return_index=True)
            values = np.left_shift(np.uint64(1), (at & 63).astype(np.uint64))
            merged = np.bitwise_or.reduceat(values, first) if len(at) else values
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(merged.view(np.int64))], names=["part", "bits"])

    merged = (phrases.select("hash").mapInArrow(run, "part long, bits long")
              .groupBy("part").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    more = table.view(np.int64).copy()
    more[merged["part"].to_numpy()] |= merged["bits"].to_numpy()
    return more.view(np.uint8)


def frequent_phrases(documents: DataFrame, least: int = 30, sample: int = 4, sample_least: int = 3) -> DataFrame:
    """Every phrase of 1 to 4 words with at least ``least`` occurrences in its language:
    ``lang``, ``phrase``, ``words`` and ``n``; and for each language a row with the
    empty phrase, 0 words and the number of all words.

    One document in ``sample`` proposes the phrases that it has ``sample_least`` times.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_column().alias("text"),
        (F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(sample)) == 0).alias("sampled"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    some, texts = texts.where("sampled").drop("sampled"), texts.drop("sampled")
    # A batch of texts is held several times over, by Spark and by Python.
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    none = np.zeros(1 << (BITS - 3), np.uint8)
    table = none
    for known in range(0, LONGEST, 2):
        table = with_proposals(table, border_phrases(
            some, table, sample_least, 1 + size // sample // SHARD, known, range(known + 1, known + 3)))
    missed = with_proposals(none, border_phrases(texts, table, least, 1 + size // SHARD))
    counted = count_phrases(texts, table, missed).where((F.col("n") >= least) | F.col("entry").endswith("\n"))
    phrase = F.substring_index("entry", "\n", -1)
    return counted.select(
        F.expr("left(entry, length(entry) - length(substring_index(entry, '\n', -1)) - 1)").alias("lang"),
        phrase.alias("phrase"), F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "n")


def _exact_ratio(a: Column, total: Column) -> Column:
    """``floor(2000000 * a / total)`` with as many digits as it takes."""
    a, total = a.cast("decimal(20,0)"), total.cast("decimal(20,0)")
    return F.call_function("div", a * F.lit(2_000_000).cast("decimal(7,0)"), total)


def mine_phrases(documents: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, **sampling) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language that hold together best.

    A phrase is cut in two where its parts hold together least: ``a`` counts the phrase,
    ``l`` and ``r`` count the parts, and ``score`` is ``floor(2000000 * a / (l + r))``.
    Phrases need ``least`` occurrences, and none of the longer phrases around them may
    have ``covered`` percent of theirs. ``n`` counts all words of the language. Equal
    scores are ranked by ``a``, then by the phrase. Phrases don't cross ``.,;:!?`` or
    line ends, and differ only in more than the case of A-Z. NULL and empty texts have
    none; a NULL language counts as ``und``; repeated rows count again.
    """
    counts = stored(frequent_phrases(documents, least, **sampling), "phrases")
    phrases = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("each"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("each", start, length), " ")

    cuts = phrases.select("lang", "phrase", "words", "a", "each",
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    of_left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = (
        cuts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"])
        .withColumn("score", _exact_ratio(F.col("a"), F.col("l").cast("decimal(19,0)") + F.col("r")))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))

    inner = phrases.where("words > 2").select(
        "lang", "a", "each", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "a", "each", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    around = (inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    hidden = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered
    own = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False))).select(
        "lang", "phrase", "a", "least.l", "least.r", "least.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("salt"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in (["lang", "salt"], ["lang"]):  # few rows of each salt are left for the last ranking
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best))).where(
            F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return own.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
