"""Repairs of a folder that a stream landed, without touching the stream's files.

A repair compares how often each row was landed with how often it should be there,
and writes only the differences, as a new version under the landing folder. Readers
take the newest finished version along with the landed files. They see all of a
repair or nothing of it, and the stream can go on landing rows. The next repair
starts from the landed files again, so rows that the stream lands late by itself
are not counted twice for longer than until then.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.session import run_folder
from tidemark.sources.files import read_output
from tidemark.streaming.sinks import new_version, read_snapshot

#: Copies that should be there, and how many more that is than were landed.
_COPIES, _CHANGE = "__copies", "__change"


class Repaired(NamedTuple):
    """Rows that a repair added to what readers see, and rows that it removed."""

    added: int
    removed: int


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/_repairs"


def _newest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The differences that readers apply now; none before the first repair."""
    full = StructType([*schema.fields, StructField(_COPIES, LongType()), StructField(_CHANGE, LongType())])
    try:
        return read_snapshot(spark, _versions(path), full)
    except FileNotFoundError:
        return spark.createDataFrame([], full)


def read_repaired(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a landing folder with its newest repair applied."""
    landed, repair = read_output(spark, path, schema), _newest(spark, path, schema)
    wrong = repair.where(F.col(_CHANGE) < 0).alias("wrong")
    same = [F.col(f"landed.{c}").eqNullSafe(F.col(f"wrong.{c}")) for c in schema.names]
    kept = landed.alias("landed").join(wrong, same, "left_anti")
    copies = F.when(F.col(_CHANGE) > 0, F.col(_CHANGE)).otherwise(F.col(_COPIES)).cast("int")
    more = repair.select(*schema.names, F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy"))
    return kept.union(more.drop("__copy"))


def repair(spark: SparkSession, path: str, expected: DataFrame) -> Repaired:
    """Make readers of a landing folder see exactly the rows of ``expected``, repeated
    ones as often as there. Nothing is written when they do already.

    Rows are counted in one aggregation, reduced in each partition first, so a row with
    very many copies costs no more than others.
    """
    schema = expected.schema
    names = schema.names
    counted = (
        expected.select(*names, F.lit(1).alias("e"), F.lit(0).alias("l"))
        .union(read_output(spark, path, schema).select(*names, F.lit(0).alias("e"), F.lit(1).alias("l")))
        .groupBy(*names).agg(F.sum("e").alias(_COPIES), (F.sum("e") - F.sum("l")).alias(_CHANGE))
        .where(F.col(_CHANGE) != 0))
    before = _newest(spark, path, schema)
    found = run_folder(spark, "repair")
    counted.write.parquet(found)
    after = spark.read.schema(before.schema).parquet(found)
    moved = (after.select(*names, F.col(_CHANGE).alias("n")).union(before.select(*names, (-F.col(_CHANGE)).alias("n")))
             .groupBy(*names).agg(F.sum("n").alias("n")).where("n != 0")
             .agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first())
    result = Repaired(*(int(n or 0) for n in moved))
    if any(result):
        after.write.parquet(new_version(_versions(path), time.time_ns()))
    return result
