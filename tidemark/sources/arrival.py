"""Stored tables streamed in the order in which their rows arrived.

The files of a stored table need not lie in arrival order. A stream that reads them
in several micro-batches would drop rows as late, and one that reads them all at once
keeps the state of the whole table. Here a table is cut into ranges of its arrival
time instead. Each range becomes new files of a feed, which the stream takes as its next
micro-batch. Its state then holds what is open in one range, however long the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sources.files import read_events, stored_stream, stored_table
from tidemark.streaming.runner import drain, stop

#: Rows of all tables together that one micro-batch takes.
BATCH_ROWS = 50_000_000


def arrival_cuts(tables: list[DataFrame], order: str, rows: int) -> list[int]:
    """Arrival times, in microseconds, that cut the tables into ranges of about ``rows``
    rows together. Rows of one arrival time stay together."""
    total = sum(t.count() for t in tables)
    pieces = -(-total // rows)
    if pieces < 2:
        return []
    times = reduce(DataFrame.union, [t.select(F.unix_micros(order).alias("at")) for t in tables])
    shares = [i / pieces for i in range(1, pieces)]
    return sorted(set(times.select(F.percentile_approx("at", shares, 100 * pieces)).first()[0]))


def stream_by_arrival(
    spark: SparkSession,
    tables_dir: str,
    tables: Mapping[str, StructType],
    folder: str,
    start: Callable[..., StreamingQuery],
    order: str = "receivedTime",
    batch_rows: int | None = None,
    stops: Iterable[int] = (),
) -> int:
    """Run a stream over whole stored tables, in arrival order, and return the number
    of ranges.

    ``start`` gets one stream for each table and starts a query with an
    ``availableNow`` trigger, always on the same checkpoint. Ranges are cut at the same
    times in all tables, so that watermarks of several streams move together. Rows come
    no later than they did when they arrived. Tables that fit one range are read in place.

    The query stops after each range and restarts from its checkpoint for the next. ``stops``
    are further arrival times, in microseconds, to do so at.
    """
    whole = {name: stored_table(spark, tables_dir, name, schema) for name, schema in tables.items()}
    cuts = sorted({*stops, *arrival_cuts(list(whole.values()), order, batch_rows or BATCH_ROWS)})
    if not cuts:
        drain(start(*[stored_stream(spark, tables_dir, name, schema) for name, schema in tables.items()]))
        return 1
    at = F.col(order)
    for low, high in zip([None, *cuts], [*cuts, None]):
        for name, table in whole.items():
            # Plain comparisons of the column, which the scan uses to skip row groups.
            if low is not None:
                table = table.where(at > F.timestamp_micros(F.lit(low)))
            if high is not None:
                table = table.where(at <= F.timestamp_micros(F.lit(high)))
            table.write.mode("append").parquet(f"{folder}/{name}")
        stop(drain(start(*[read_events(spark, f"{folder}/{name}", schema, None) for name, schema in tables.items()])))
    return len(cuts) + 1
