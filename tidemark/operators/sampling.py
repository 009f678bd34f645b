"""Sampling rows of a table or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.sampling import keyed_sample, random_sample


def sample(df: DataFrame, percent: float = 10, key: str | None = None) -> DataFrame:
    """Keep about ``percent`` percent of the rows.

    Without ``key`` each row is kept independently at random, so reruns and
    replays keep different rows. With ``key`` the choice is a hash of the key
    column: the same rows on every run and batch cut, and rows sharing a key
    are kept or dropped together.
    """
    if key is None:
        return df.where(random_sample(percent))
    return df.where(keyed_sample(key, percent))
