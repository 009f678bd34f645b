"""Parquet event feeds read as streams, and batch reads of sink folders.

A feed is a folder that receives Parquet files over time. A stream over it
picks up new files as they arrive, in modification-time order, and each
micro-batch is bounded by ``max_files_per_trigger`` so state and task sizes
stay bounded however far behind the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_events(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = 64,
    glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder with a declared schema.

    ``glob`` restricts the files picked up by name (for example one table's
    file among others in a shared folder). The schema is never inferred.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stored_stream(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a stored table kept as ``<tables_dir>/<table>.parquet``, one file or
    a folder of files.

    All files come in one micro-batch by default. The files of a stored table need
    not lie in arrival order, and in several micro-batches rows of an earlier
    time would then count as late.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return read_events(spark, path, schema, max_files_per_trigger)
    return read_events(
        spark, tables_dir, schema, max_files_per_trigger, glob=f"{table}.parquet"
    )


def stored_table(
    spark: SparkSession, tables_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Batch read of a stored table kept as ``<tables_dir>/<table>.parquet``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def read_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Batch read of a folder a streaming file sink writes.

    Spark honours the sink's ``_spark_metadata`` commit log, so files of a
    micro-batch that has not committed, or that failed, are never read. Pass
    the schema when partition values must keep their text form (``zip=02134``
    would otherwise be read back as the integer 2134).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
