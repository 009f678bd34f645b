"""Relational operators the jobs are built from: interval joins, windowed
counts and tokenization. Each takes and returns DataFrames, batch or stream."""

from tidemark.operators.joins import JOIN_TYPES, interval_join
from tidemark.operators.sampling import sample
from tidemark.operators.windows import windowed_count

__all__ = ["JOIN_TYPES", "interval_join", "sample", "windowed_count"]
