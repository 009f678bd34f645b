"""Streaming sinks with checkpointed, replay-safe output.

* ``to_parquet`` - append-only Parquet folder, optionally partitioned; Spark's
  file sink commit log makes each micro-batch land exactly once.
* ``to_snapshots`` - complete-mode results: each trigger writes a whole new
  version of the table and readers take the newest committed one.
* ``to_table`` - a catalog table SQL can query while the stream runs.
* ``to_live_table`` - a catalog table whose contents are replaced atomically
  on each trigger (complete mode).

Every sink takes its own checkpoint folder; two queries never share one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def new_version(path: str, batch_id: int) -> str:
    """A new folder for one attempt at a batch's version of a table."""
    return f"{path}/{batch_id:012d}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class _OwnVersions:
    """Versions a sink wrote during this run. Once a newer version is
    published, versions older than the one before it are deleted; versions
    left by earlier runs are never touched."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[str] = []

    def published(self, version: str) -> None:
        self._written.append(version)
        while len(self._written) > 2:
            delete_folder(self._spark, self._written.pop(0))


def stream_writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, name: str | None):
    """Writer of a stream into a sink; it stops when the present input is used up,
    unless ``trigger`` says otherwise."""
    if not df.isStreaming:
        raise ValueError("a streaming DataFrame is required")
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w


def salted_layout(
    df: DataFrame, partition_by: Sequence[str], files_per_partition: int, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that each output folder gets at most ``files_per_partition``
    files per micro-batch, while a hot folder value is still split over that
    many tasks instead of landing in one. ``spread_by`` columns tell equal rows
    apart and are dropped; without them equal rows stay together.

    The number of tasks is given, as Spark would otherwise join small ones. Many
    folders take long to write however few bytes they get."""
    salt = F.pmod(F.xxhash64(*(spread_by or df.columns)), F.lit(files_per_partition))
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *[F.col(c) for c in partition_by], salt).drop(*spread_by)


def to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    files_per_partition: int = 4,
    trigger: dict | None = None,
    name: str | None = None,
    spread_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per row.

    With ``partition_by`` the folder is laid out as ``col=value/...``, NULL
    values landing in the default partition folder, and rows are first
    redistributed so each folder receives a few files per micro-batch rather
    than one per task. ``spread_by`` columns, such as an offset, deal a folder's
    rows over its files and are not written.
    """
    if partition_by:
        df = salted_layout(df, partition_by, files_per_partition, spread_by)
    w = stream_writer(df, checkpoint, "append", trigger, name).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def to_snapshots(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    order_by: Sequence[str] = (),
) -> StreamingQuery:
    """Write a complete-mode aggregate as one whole version per trigger, sorted by
    ``order_by`` if given.

    Each attempt at a batch lands in a folder of its own, so a replayed batch never
    touches what readers scan. ``read_snapshot`` returns the newest finished version.
    Versions this run wrote
    are deleted once two newer ones exist, so readers still scanning the
    previous version are not disturbed.
    """
    versions = _OwnVersions(df.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = new_version(path, batch_id)
        if order_by:
            # A sort reads its input twice, and would update the stream's state twice.
            finished = batch.persist()
            try:
                finished.orderBy(*order_by).write.parquet(version)
            finally:
                finished.unpersist()
        else:
            batch.write.parquet(version)
        versions.published(version)

    return stream_writer(df, checkpoint, "complete", trigger, name).foreachBatch(write).start()


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version that ``to_snapshots`` finished writing."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [(f.getPath().getParent(), f.getModificationTime()) for f in files.globStatus(pattern) or ()]
    if not finished:
        raise FileNotFoundError(f"no finished version in {path}")
    newest = max(finished, key=lambda v: (int(v[0].getName().partition("-")[0]), v[1]))[0]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(newest.toString())


def to_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a catalog table that SQL can read during the run.

    The table is written through Spark's file sink, so a read sees only
    whole committed micro-batches.
    """
    return stream_writer(df, checkpoint, "append", trigger, name).toTable(table)


def to_live_table(
    df: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep a complete-mode aggregate in a catalog table replaced each trigger.

    Each trigger writes a whole new version under ``path`` and then repoints
    the table at it in one catalog operation, so a concurrent query sees
    either the previous complete version or the new one, never a mix.
    """
    spark = df.sparkSession
    versions = _OwnVersions(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = new_version(path, batch_id)
        batch.write.parquet(version)
        if not spark.catalog.tableExists(table):
            spark.sql(
                f"CREATE TABLE {table} USING parquet LOCATION '{version}'"
            )
        else:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {table}")
        versions.published(version)

    return stream_writer(df, checkpoint, "complete", trigger, name).foreachBatch(publish).start()
