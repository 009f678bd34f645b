"""Near-duplicate documents by an inverted join over MinHash signatures.

Documents are sets of word shingles. Equal sets form one class, which has a
signature of ``COORDINATES`` minimum hashes. Two similar sets agree in many
coordinates, so classes are posted under (coordinate, value) pairs and those that
meet are compared. Two savings keep this small. Classes that agree in ``MATCHES``
coordinates must meet within the rarest few of each, so only those are posted
(prefix). Their agreement in the other, often very long lists is read off the
signatures instead of merging the lists (skip).

Candidates only say which classes may belong together. Within each such cluster
the links are then confirmed on full sets. Tasks return one link per class to the
group it joins, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import arrow_schema, map_batches, stored, text_column
from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, runs_of, starts_of, word_hashes

#: Words in a shingle. Pairs with a similarity of 0.85 agree in fewer than
#: MATCHES coordinates about once in two million times, those of 0.8 three times in
#: 100,000.
SHINGLE, COORDINATES, MATCHES = 5, 32, 16
#: Classes compared in one task, and shingles of classes confirmed in one task.
TOGETHER, SHINGLES = 2000, 4_000_000

_FACTORS = mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
_NAMES = mix(np.arange(501, 501 + COORDINATES, dtype=np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. A text with fewer words
    has all of them as one shingle; one without words has none."""
    words, counts = word_hashes(texts)
    runs = runs_of(words, SHINGLE)
    out = []
    for start, n in zip(starts_of(counts).tolist(), counts.tolist()):
        if n >= SHINGLE:
            out.append(np.unique(runs[start : start + n - SHINGLE + 1]))
        else:
            out.append(runs_of(words[start : start + n], n) if n else np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the minimum hash under each coordinate."""
    every, starts = np.concatenate(sets), starts_of(np.array([len(s) for s in sets]))[:-1]
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(every * factor, starts)
    return mix(out ^ _NAMES)


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (digest of the set, NULL if
    empty) and ``signature`` of every row."""
    def make():
        def run(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets(batch["text"].to_pylist())
            full = [i for i, s in enumerate(sets) if len(s)]
            nodes: list[bytes | None] = [None] * len(sets)
            signed: list[bytes | None] = [None] * len(sets)
            if full:
                for i, row in zip(full, signatures([sets[i] for i in full])):
                    nodes[i], signed[i] = _digest(sets[i]), row.tobytes()
            return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                    "node": nodes, "signature": signed}
        return run

    return map_batches(documents, make, f"doc_id {_kind(documents)}, text_key long, n_shingles long, "
                                        "node binary, signature binary")


def _text_key() -> Column:
    """Tells texts apart whose rows share an id."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key")


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _kind(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, COORDINATES)


def _frequent_values(classes: DataFrame, n_classes: int, share: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Signature values that more than ``share`` of the classes have, so at most
    ``COORDINATES / share``, and how many classes have each. Values that a batch has
    once aren't counted there; this only changes the order of posting."""
    def make():
        def run(batch: pa.RecordBatch) -> dict:
            values, n = np.unique(_matrix(batch["signature"]), return_counts=True)
            return {"value": values[n > 1].astype(np.int64), "n": n[n > 1]}
        return run

    counts = map_batches(classes.select("signature"), make, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > max(20, share * n_classes)).collect()
    values = np.array([r.value for r in rows], np.int64).astype(np.uint64)
    order = np.argsort(values)
    return values[order], np.array([r.n for r in rows], np.int64)[order]


def _postings(classes: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each class under its rarest signature values: ``list``, ``node`` and ``bits``
    (one byte of each coordinate). Lists that are too long for one task are dealt
    into blocks, and each pair of blocks is a list."""
    shared = classes.sparkSession.sparkContext.broadcast(frequent)
    prefix = COORDINATES - MATCHES + 1

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            values, (often, counts) = _matrix(batch["signature"]), shared.value
            n = np.zeros(values.shape, np.int64)
            if len(often):
                at = np.minimum(np.searchsorted(often, values), len(often) - 1)
                n = np.where(often[at] == values, counts[at], 0)
            order = np.lexsort((values, n))[:, :prefix]
            lists, rows = np.take_along_axis(values, order, 1).ravel(), np.repeat(np.arange(len(values)), prefix)
            blocks = -(-np.take_along_axis(n, order, 1).ravel() // TOGETHER)
            own = mix(values[:, 0] + values[:, 1])[rows]
            lists, rows = _dealt(lists, own, np.maximum(1, blocks), rows)
            bits = values.astype(np.uint8)
            return {"list": lists.astype(np.int64), "node": batch["node"].take(pa.array(rows)),
                    "bits": pa.array([b.tobytes() for b in bits], pa.binary()).take(pa.array(rows))}
        return run

    return map_batches(classes.select("node", "signature"), make, "list long, node binary, bits binary")


def _dealt(lists: np.ndarray, own: np.ndarray, blocks: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put each row of a list with several blocks into all pairs of its own block
    and another, so that any two rows of the list meet somewhere."""
    once = blocks == 1
    out_lists, out_rows = [lists[once]], [rows[once]]
    for n in np.unique(blocks[~once]):
        these = blocks == n
        block = own[these] % np.uint64(n)
        for other in range(n):
            low, high = np.minimum(block, np.uint64(other)), np.maximum(block, np.uint64(other))
            out_lists.append(mix(lists[these] + mix(low * np.uint64(n) + high + np.uint64(1))))
            out_rows.append(rows[these])
    return np.concatenate(out_lists), np.concatenate(out_rows)


def _links(members: DataFrame, key: str, group: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) within the rows that share ``key``. ``group`` gets the
    rows of one key and yields pairs of positions."""
    schema = arrow_schema(members.sparkSession, "a binary, b binary")

    def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(cuts)
        a, b = [], []
        for start, size in zip(cuts[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            for i, j in group(table.slice(start, size)):
                a.append(start + i)
                b.append(start + j)
        nodes = table["node"].combine_chunks()
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(x, pa.int64())) for x in (a, b)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if held and (last or held[-1][key][-1].as_py() != keys[0]):
                yield from result(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            elif last:
                yield from result(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield from result(pa.Table.from_batches(held).combine_chunks())

    members.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return members.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a binary, b binary")


def _grown(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Grow groups from row to row: each row is linked once, to the row that found
    it. ``near`` tells which of some rows are linked with a row."""
    left = np.arange(size)
    while len(left) > 1:
        found, left = [int(left[0])], left[1:]
        for row in found:
            close = near(row, left)
            for other in left[close].tolist():
                found.append(other)
                yield found[0], other
            left = left[~close]
            if not len(left):
                break


def _candidates(rows: pa.Table) -> Iterator[tuple[int, int]]:
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return _grown(len(bits), lambda row, left: (bits[left] == bits[row]).sum(axis=1) >= MATCHES)


def _confirmed(percent: int) -> Callable[[pa.Table], Iterator[tuple[int, int]]]:
    def group(rows: pa.Table) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        distinct, at = np.unique(np.concatenate(sets), return_inverse=True)
        starts, has = starts_of(sizes), np.zeros(len(distinct), bool)

        def near(row: int, left: np.ndarray) -> np.ndarray:
            fits = (100 * np.minimum(sizes[left], sizes[row]) >= percent * np.maximum(sizes[left], sizes[row]))
            some = left[fits]
            if not len(some):
                return fits
            own = at[starts[row] : starts[row + 1]]
            has[own] = True
            chosen = np.concatenate([at[starts[i] : starts[i + 1]] for i in some])
            common = np.add.reduceat(has[chosen], starts_of(sizes[some])[:-1], dtype=np.int64)
            has[own] = False
            fits[fits] = 100 * common >= percent * (sizes[some] + sizes[row] - common)
            return fits
        return _grown(len(sets), near)
    return group


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``,
    ``kept`` and ``text_key`` (hash of the text).

    Documents are linked if the shingles they share are at least ``percent`` percent
    (80 or more) of those that either has. ``component_id`` is the smallest ``doc_id``
    reachable over links, and of each group of linked texts one row with it is kept.
    Texts that are NULL, empty or white space have no shingles and are linked with
    nothing. NULL ids count as larger than all others. Rows are told apart by their
    texts, so that different ones under one id, or without one, are all compared.
    """
    rows = documents.select("doc_id", text_column().alias("text"), _text_key())
    signed = stored(_signed(rows).withColumn("row", F.monotonically_increasing_id()), "signatures")
    classes = signed.where("node IS NOT NULL").dropDuplicates(["node"]).select("node", "signature")
    classes = stored(classes, "classes")
    frequent = _frequent_values(classes, classes.count())
    clusters = connected_components(stored(_links(_postings(classes, frequent), "list", _candidates), "candidates"))

    # Each class with its first row, which also lends it the text for its full set.
    first = signed.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "n_shingles", "row", "text_key")).alias("first"))
    members = first.join(clusters, "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("first.n_shingles") / SHINGLES).alias("blocks"))
    chosen = members.join(sizes, "component").select(
        F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"), "node",
        F.xxhash64("component").alias("cluster"), "blocks")

    def make():
        done: set[bytes] = set()  # rows that repeat id and text come together

        def run(batch: pa.RecordBatch) -> dict:
            nodes = batch["node"].to_pylist()
            new = [i for i, node in enumerate(nodes) if node not in done and not done.add(node)]
            batch, nodes = batch.take(pa.array(new, pa.int64())), [nodes[i] for i in new]
            sets = shingle_sets(batch["text"].to_pylist())
            own = np.array([int.from_bytes(node[:8], "little") for node in nodes], np.uint64)
            lists, at = _dealt(batch["cluster"].to_numpy().astype(np.uint64), own,
                               batch["blocks"].to_numpy(), np.arange(len(sets)))
            return {"cluster": lists.astype(np.int64), "node": batch["node"].take(pa.array(at)),
                    "shingles": [sets[i].tobytes() for i in at]}
        return run

    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    sets = map_batches(rows.join(chosen, same_row).select("text", "node", "cluster", "blocks"), make,
                       "cluster long, node binary, shingles binary")
    groups = connected_components(stored(_links(sets, "cluster", _confirmed(percent)), "links"))

    linked = first.join(groups, "node")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    reached = linked.join(smallest, "component").select("node", "smallest")
    of_class = first.join(reached, "node", "left").select("node", F.coalesce("smallest", "first").alias("first"))
    return (
        signed.select("doc_id", "n_shingles", "node", "text_key", "row").join(of_class, "node", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                (F.col("node").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"), "text_key")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``documents`` that remain when one document of each group of
    near duplicates is kept; all columns stay."""
    names = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*names).alias("row"), F.col("doc_id").alias("id"), _text_key())
    kept = (near_duplicates(documents, percent).where("kept")
            .select("doc_id", F.col("text_key").alias("key"), (F.col("n_shingles") == 0).alias("empty")).distinct())
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("key")))
    # Of rows that repeat id and text one stays, but all that have no shingles.
    found = found.withColumn("own", F.when(F.col("empty"), F.monotonically_increasing_id()))
    same = Window.partitionBy("id", "text_key", "own").orderBy("id")
    return found.withColumn("nth", F.row_number().over(same)).where("nth = 1").select("row.*")
