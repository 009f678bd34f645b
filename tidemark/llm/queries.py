"""The operators applied to the stored tables ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` of a folder, with production parameters.

Each function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    personal_data,
    phrases,
    quality,
    toxicity,
    url_filter,
    whitening,
)
from tidemark.llm.batches import stored
from tidemark.sources.files import stored_table

#: Splits a text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _fold(folds: int) -> Column:
    """The fold of a row, by its id, so that held-out rows are always the same."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte-level vocabulary in the tokenizer folder, by
    default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.read_ranks(file)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = (_fold(3) == 1).alias("held_out")
    vectors = stored(quality.document_statistics(stored_table(spark, sf_dir, "documents")), "quality")
    labels = (stored_table(spark, sf_dir, "labels").where(~held_out & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    model = quality.fit_quality(vectors.join(labels, "doc_id"))
    return quality.score_quality(vectors, model).select("doc_id", held_out, "score", "predicted")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the row that stays of each."""
    return exact_dedup.exact_duplicates(stored_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in 10-word windows of benchmark items."""
    return decontaminate.benchmark_hits(
        stored_table(spark, sf_dir, "documents"), stored_table(spark, sf_dir, "benchmark"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks = byte_ranks()
    encoded = byte_bpe.encode_texts(stored_table(spark, sf_dir, "documents"), ranks, SPLIT)
    return byte_bpe.token_digests(encoded, ranks)


def fitted_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model, learned from four fifths of the labelled documents."""
    labels = stored_table(spark, sf_dir, "labels").where(_fold(5) != 0)
    return toxicity.fit_toxicity(stored_table(spark, sf_dir, "documents"),
                                 labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the positions of toxic words."""
    scores = toxicity.score_toxicity(stored_table(spark, sf_dir, "documents"), fitted_toxicity(spark, sf_dir))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "toxic_words")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles."""
    return near_dedup.near_duplicates(stored_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(stored_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of several lines that others have too."""
    return line_dedup.drop_repeated_lines(stored_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = stored_table(spark, sf_dir, "documents")
    model = language_id.fit_languages(documents.where(_fold(4) != 2))
    found = language_id.detect_languages(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def fixed_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.mine_phrases(stored_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 directions of most variance, each scaled to
    variance one."""
    vectors = whitening.whole_vectors(stored_table(spark, sf_dir, "embeddings"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


#: Hosts and paths that are always let through or kept out.
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judge_urls(stored_table(spark, sf_dir, "pages"), URL_RULES)
