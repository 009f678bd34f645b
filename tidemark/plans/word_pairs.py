"""Fixed phrases: pairs of words that stand side by side far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.files import stored_table

FIXED_PHRASES_SQL = """
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, count(*)::DOUBLE AS k FROM p GROUP BY ALL),
t AS (
  SELECT *, sum(k) OVER (PARTITION BY first) AS a, sum(k) OVER (PARTITION BY second) AS b, sum(k) OVER () AS n FROM c
), s AS (
  SELECT first, second, k, a, b, n, 2 * (
    k * ln(k * n / (a * b))
    + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END
  ) AS score FROM t
)
SELECT first, second, k::BIGINT AS count, score FROM s WHERE k >= 2 AND k * n > a * b AND score >= 10.83
"""


def neighbours(lines: DataFrame) -> DataFrame:
    """Every two neighbouring words of each line, in order, as ``first, second``. Words are
    what stands between spaces (U+0020)."""
    words = lines.select(F.array_remove(F.split("value", " ", -1), "").alias("w")).where(F.size("w") > 1)
    rest = F.size("w") - 1
    pairs = F.arrays_zip(F.slice("w", F.lit(1), rest).alias("first"), F.slice("w", F.lit(2), rest).alias("second"))
    return words.select(F.inline(pairs)).toDF("first", "second")


def _cell(k: Column, row: Column, column: Column, n: Column) -> Column:
    """One cell's part of a log-likelihood ratio; empty cells add nothing."""
    k, row, column = k.cast("double"), row.cast("double"), column.cast("double")
    return F.when(k > 0, k * F.ln(k * n / (row * column))).otherwise(0.0)


def associated_pairs(pairs: DataFrame, scratch: str, least: int = 2, score: float = 10.83) -> DataFrame:
    """Pairs (``first, second``) that occur at least ``least`` times and more often than
    their words' own frequencies explain, with ``count`` and the log-likelihood ratio
    ``score``. A score of 10.83 or more has a chance below 0.1 percent.

    Pairs are counted once, into the new folder ``scratch``; all totals come from those
    counts.
    """
    spark = pairs.sparkSession
    pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")).write.parquet(scratch)
    counted = spark.read.parquet(scratch)
    n = F.lit(counted.agg(F.sum("count")).first()[0] or 0)
    often = counted.where(F.col("count") >= least)
    table = often.join(counted.groupBy("first").agg(F.sum("count").alias("a")), "first").join(
        counted.groupBy("second").agg(F.sum("count").alias("b")), "second")
    k, a, b = F.col("count"), F.col("a"), F.col("b")
    ratio = 2 * (_cell(k, a, b, n) + _cell(a - k, a, n - b, n) + _cell(b - k, n - a, b, n)
                 + _cell(n - a - b + k, n - a, n - b, n))
    exact = [c.cast("decimal(19,0)") for c in (k, n, a, b)]  # products may pass 64 bits
    return (table.where(exact[0] * exact[1] > exact[2] * exact[3])
            .select("first", "second", "count", ratio.alias("score")).where(F.col("score") >= score))


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words in the text lines that belong together, such as names."""
    lines = stored_table(spark, tables_dir, "text_lines")
    return associated_pairs(neighbours(lines), f"{run_folder(spark, 'fixed_phrases')}/pairs")
