"""Late rows correcting what was landed or billed before."""

import datetime as dt
import random

import pytest

from tests.oracle import duck, spark_rows
from tidemark.plans import attribution
from tidemark.schemas import ATTRIBUTION
from tidemark.streaming.repair import read_repaired, repair

START = dt.datetime(2024, 4, 1, 23, 59, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_repaired_landing_equals_attribution_without_lateness(spark, tables_dir):
    got = spark_rows(attribution.attribution_late_repair(spark, tables_dir))
    assert got and got == duck(tables_dir, attribution.CLICK_ATTRIBUTION_OUTER_PAIRS_SQL)


def test_repair_adds_and_removes_once_and_counts_copies(spark, scratch):
    def rows(*found):
        return spark.createDataFrame(
            [(i, 5, at(i), c, c and 5, at(i + 1) if c else None) for i, c in found], ATTRIBUTION)

    landed = [(1, None), (1, None), (2, 20), (3, None), (4, None), (4, None), (4, None)]
    rows(*landed).write.parquet(scratch)
    assert spark_rows(read_repaired(spark, scratch, ATTRIBUTION)) == spark_rows(rows(*landed))
    expected = rows((1, 10), (1, 10), (2, 20), (2, 20), (3, None), (4, None), (4, None), (6, None))
    assert repair(spark, scratch, expected) == (4, 3)
    assert spark_rows(read_repaired(spark, scratch, ATTRIBUTION)) == spark_rows(expected)
    assert repair(spark, scratch, expected) == (0, 0)
    # The stream lands a row by itself that the repair had added.
    rows((6, None)).write.mode("append").parquet(scratch)
    assert repair(spark, scratch, expected) == (0, 1)
    assert spark_rows(read_repaired(spark, scratch, ATTRIBUTION)) == spark_rows(expected)
