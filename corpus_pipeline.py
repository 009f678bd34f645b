"""Cleans a corpus and turns it into token ids, stage by stage.

Toxic documents, exact copies, near copies and documents with benchmark text
go, in this order. What remains is encoded with a byte-level vocabulary. Each stage
works on all rows that the one before has kept, written as Parquet to the shared
checkpoint folder. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import byte_bpe, decontaminate, exact_dedup, near_dedup, queries, toxicity
from tidemark.llm.batches import stored
from tidemark.sources.files import stored_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, queries.fitted_toxicity(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its shingles or more."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return decontaminate.remove_benchmark_text(docs, stored_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, decoded again to check them."""
    ranks = queries.byte_ranks()
    return byte_bpe.token_digests(byte_bpe.encode_texts(docs, ranks, queries.SPLIT), ranks, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = stored_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
