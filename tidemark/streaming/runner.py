"""Running streaming queries to the end of the available input."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to process all
    input present at its start and stop by itself. Raises the query's error,
    if it failed, and ``TimeoutError`` if it is still running after
    ``timeout_s`` seconds (the query is then stopped cleanly)."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise error
    return query


def stop(query: StreamingQuery) -> None:
    """Stop a running query cleanly: the batch in progress is abandoned and
    replayed from the checkpoint on restart, so nothing is lost or doubled."""
    query.stop()
