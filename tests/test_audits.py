"""Audits that account for every offset and every impression."""

import datetime as dt
import random

import pytest

from tests.oracle import duck, spark_rows
from tidemark.plans import attribution, audits


def test_every_undelivered_offset_has_its_reason(spark, tables_dir):
    got = spark_rows(audits.hit_delivery_audit(spark, tables_dir))
    assert got and got == duck(tables_dir, audits.HIT_DELIVERY_AUDIT_SQL)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_runs_do_not_depend_on_stretches(spark, scratch, stretch):
    """Made-up offsets with gaps, one of them billions long."""
    rng = random.Random(stretch)
    rows = [(p, o + (5_000_000_000 if p == 2 and o > 60 else 0), rng.choice([None, None, "retry", "unreadable"]))
            for p in (1, 2) for o in range(3, 120) if rng.random() < 0.8]
    expected = []
    for p in (1, 2):
        last = None
        for _, offset, reason in sorted(r for r in rows if r[0] == p):
            if last and offset > last[1] + 1:
                expected.append((p, last[1] + 1, offset - 1, "missing"))
            if last and offset == last[1] + 1 and reason == last[2]:
                last[1] = offset
            else:
                expected.append(last := [offset, offset, reason, p])
    expected = sorted((r[3], *r[:3]) if isinstance(r, list) else r for r in expected)
    frame = spark.createDataFrame(rows, "partition int, offset long, reason string").repartition(3)
    got = audits.undelivered_offsets(frame, scratch, stretch)
    assert spark_rows(got) == sorted((r for r in expected if r[3]), key=repr)


def test_every_impression_has_one_outcome(spark, tables_dir):
    got = spark_rows(audits.impression_outcomes(spark, tables_dir))
    assert got and got == duck(tables_dir, audits.IMPRESSION_OUTCOMES_SQL)


def test_impressions_of_the_last_seconds_wait(spark, scratch):
    """Made-up feeds whose last impressions could still get a click."""
    def at(seconds):
        return dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    shown = [(1, 7, at(0)), (1, 7, at(0)), (2, 7, at(20)), (3, 7, at(95)), (4, None, at(96)), (5, 8, at(99))]
    clicked = [(1, 7, at(5)), (2, 8, at(100)), (3, -1, at(500))]
    for name, rows in (("ad_impressions", shown), ("ad_clicks", clicked)):
        schema = attribution.FEEDS[name]
        spark.createDataFrame([(*r, r[2]) for r in rows], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    found = {r.impressionId: r.outcome for r in audits.impression_outcomes(spark, scratch).collect()}
    assert found == {1: "clicked", 2: "unclicked", 3: "waiting", 4: "waiting", 5: "clicked"}
