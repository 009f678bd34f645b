"""Update-mode results as a log of changes that merges itself.

Each micro-batch writes the groups that changed into a folder of its own. Every
``FANOUT`` batches the folders so far are merged into one that keeps each group's
latest value, and ``FANOUT`` such folders become one again. Readers therefore open at most
``FANOUT - 1`` folders per level, however long the stream has been running, and each
change is rewritten once per level.

A folder is named for the first and last batch in it and counts once it is finished.
Merged folders take the place of those they were made from, so readers see every batch
once. Replaced folders stay until the next merge, for readers that still scan them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.sinks import delete_folder, stream_writer

FANOUT = 16
_BATCH = "change_batch"


class Changes(NamedTuple):
    """A finished folder with the changes of some consecutive micro-batches."""

    first: int
    last: int
    path: str


def change_folders(spark: SparkSession, path: str) -> list[Changes]:
    """The folders that together hold every batch of a change log once."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*-*-*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = []
    for mark in files.globStatus(pattern) or ():
        folder = mark.getPath().getParent()
        first, last, _ = folder.getName().split("-")
        finished.append((int(first), -int(last), -mark.getModificationTime(), folder.toString()))
    chosen: list[Changes] = []
    for first, last, _, folder in sorted(finished):
        if not chosen or first > chosen[-1].last:
            chosen.append(Changes(first, -last, folder))
    return chosen


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's latest values, and the batch they come from. Partitions keep only
    their newest change per group before the shuffle."""
    values = [c for c in changes.columns if c not in keys and c != _BATCH]
    return changes.groupBy(*keys).agg(*[F.max_by(c, _BATCH).alias(c) for c in values], F.max(_BATCH).alias(_BATCH))


class ChangeLog:
    """Writes the changes of one stream. ``view`` names a catalog view of the latest
    values, which is replaced with each batch."""

    def __init__(self, path: str, keys: Sequence[str], view: str | None = None):
        self.path, self.keys, self.view = path.rstrip("/"), list(keys), view
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _write(self, changes: DataFrame, first: int, last: int) -> None:
        name = f"{first:012d}-{last:012d}-{uuid.uuid4().hex}"
        changes.write.parquet(f"{self.path}/{name}")
        self._written.add(name)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch, and merge folders when it is time. A replayed batch is
        written again and counts once."""
        spark = batch.sparkSession
        self._write(batch.withColumn(_BATCH, F.lit(batch_id).cast("long")), batch_id, batch_id)
        span = 1
        while self.keys and (batch_id + 1) % (span * FANOUT) == 0:
            span *= FANOUT
        if span > 1:
            self._merge(spark, batch_id + 1 - span, batch_id)
        if self.view:
            self._publish(spark)

    def _merge(self, spark: SparkSession, first: int, last: int) -> None:
        parts = [c.path for c in change_folders(spark, self.path) if first <= c.first and c.last <= last]
        self._write(_latest(spark.read.parquet(*parts), self.keys), first, last)
        for folder in self._replaced:
            delete_folder(spark, folder)
        # Folders of earlier runs stay; readers pass them over.
        self._replaced = [p for p in parts if p.rpartition("/")[2] in self._written]

    def _publish(self, spark: SparkSession) -> None:
        parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{c.path}`" for c in change_folders(spark, self.path))
        columns = [c for c in spark.sql(parts).columns if c != _BATCH]
        latest = ", ".join(f"`{c}`" if c in self.keys else f"max_by(`{c}`, {_BATCH}) AS `{c}`" for c in columns)
        keys = ", ".join(f"`{k}`" for k in self.keys)
        spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS SELECT {latest} FROM ({parts}) GROUP BY {keys}")


def to_changes(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    keys: Sequence[str] = (),
    view: str | None = None,
) -> StreamingQuery:
    """Write an update-mode aggregate as a change log, which ``read_latest`` reads.

    ``keys`` are the columns that tell its groups apart. Without them folders are never
    merged. With ``view``, SQL can read the latest values under that name while the
    stream runs; each query sees whole micro-batches.
    """
    if view and not keys:
        raise ValueError("a view of the latest values needs the groups' keys")
    log = ChangeLog(path, keys, view)
    return stream_writer(df, checkpoint, "update", trigger, name).foreachBatch(log.write).start()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest value of every group that ``to_changes`` wrote."""
    folders = [c.path for c in change_folders(spark, path)]
    if not folders:
        raise FileNotFoundError(f"no finished changes in {path}")
    changes = spark.read.parquet(*folders)
    return _latest(changes, keys).select(*keys, *[c for c in changes.columns if c not in keys and c != _BATCH])
