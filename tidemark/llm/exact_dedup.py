"""Exact duplicate groups, safe against texts that make up much of the corpus.

Equal texts are combined in three steps. Within each input partition one row
per text remains, since Spark combines before it shuffles. Rows of the same
digest then merge under a salt, so that a very frequent text spreads over many
tasks, and at last the few winners of the salts merge. The whole text is part of
the key in every step, so texts whose digests collide stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed; NULL as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def duplicate_groups(
    documents: DataFrame, salts: int = 32, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Each text that more than one row has: ``digest``, ``check`` (a second
    hash that tells colliding digests apart), ``keep_id`` and ``group_size``."""
    text = F.col("text")
    return (
        documents.select("doc_id", normalised(text).alias("text"))
        .select("doc_id", "text", digest(text).alias("digest"),
                F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.xxhash64("text").alias("check"), "keep_id", "group_size")
    )


def exact_duplicates(
    documents: DataFrame, salts: int = 32, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with an equal text), ``group_size``, ``kept`` and the
    normalised text's ``text_sha256``.

    NULL texts equal empty ones. Exactly one row of each group is kept, also
    when rows repeat a ``doc_id``. NULL ids are kept only where a group has no
    other. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    text = normalised(F.col("text"))
    rows = documents.select("doc_id", digest(text).alias("digest"), F.xxhash64(text).alias("check"),
                            F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    joined = rows.join(duplicate_groups(documents, salts, digest), ["digest", "check"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    same = Window.partitionBy("doc_id", "text_sha256").orderBy("text_sha256")
    return (
        joined.select("doc_id", keep_id.alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
        .withColumn("nth", F.row_number().over(same))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
                "text_sha256")
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that remain when one row of each group of
    equal texts is kept: one with the largest ``doc_id``. All columns stay.

    Texts are moved once. Each input partition first drops all but its own best row
    of a text, so that a very frequent text costs one row per partition.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    text = normalised(F.col("text"))
    # The short hash comes first, as most rows are told apart by it. Whole texts decide.
    best = Window.partitionBy("hash", "same").orderBy(F.desc("doc_id"))
    return (
        documents.select(F.xxhash64(text).alias("hash"), text.alias("same"), "doc_id", whole)
        .withColumn("nth", F.row_number().over(best))
        .where("nth = 1")
        .select("row.*")
    )
