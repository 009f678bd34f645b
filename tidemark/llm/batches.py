"""Passing texts to Python in Arrow batches, and keeping results for reuse."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder

#: Rows that go to Python at once. Texts can be long, so batches stay small.
ROWS = 1000


def text_column(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(F.col(name).cast("string").cast("binary"), F.lit(b""))


def map_batches(
    frame: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], dict]],
    schema: str,
) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of a frame.

    ``make`` runs once per task and returns the function, which maps a record
    batch to the output's columns by name.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    types = arrow_schema(frame.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array)
                 else columns[f.name].cast(f.type) for f in types],
                schema=types,
            )

    return frame.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Arrow form of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    What is used more than once is computed once, and a lost executor takes
    nothing with it.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
