import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tidemark.operators import interval_join, windowed_count

T0 = datetime(2024, 4, 1, tzinfo=timezone.utc)


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(microseconds=round(seconds * 1_000_000))


def us(value):
    """Microseconds since the epoch for datetimes (naive ones are local time,
    as Spark returns them); other values unchanged."""
    if isinstance(value, datetime):
        return (value.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)
    return value


def norm(rows):
    return sorted([tuple(us(v) for v in r) for r in rows], key=repr)


def _frames(spark, imps, clicks):
    left = spark.createDataFrame(imps, "impressionId bigint, impressionAdId bigint, impressionTime timestamp")
    right = spark.createDataFrame(clicks, "clickId bigint, clickAdId bigint, clickTime timestamp")
    return left, right


def _brute(imps, clicks, within_s, outer):
    out = []
    for i in imps:
        hits = [
            c for c in clicks
            if i[1] is not None and c[1] == i[1] and i[2] <= c[2] <= i[2] + timedelta(seconds=within_s)
        ]
        out += [(*i, *c) for c in hits]
        if outer and not hits:
            out.append((*i, None, None, None))
    return norm(out)


# Made-up impressions and clicks around the inclusive 10 s bound.
EDGE_IMPS = [(1, 1, at(0)), (2, 2, at(0)), (3, 3, at(0)), (4, 4, at(0)), (5, 5, at(0)), (6, None, at(0)), (7, 1, at(0))]
EDGE_CLICKS = [
    (10, 1, at(0)),
    (11, 2, at(10)),
    (12, 3, at(10.000001)),
    (13, 4, at(-0.000001)),
    (14, 5, at(1)),
    (15, 5, at(2)),
    (16, None, at(0)),
]


@pytest.mark.parametrize("how", ["inner", "left_outer"])
@pytest.mark.parametrize("bucket", [None, 0, "3 seconds"])
def test_interval_join_bounds_are_inclusive(spark, how, bucket):
    left, right = _frames(spark, EDGE_IMPS, EDGE_CLICKS)
    out = interval_join(left, right, "impressionAdId", "clickAdId", "impressionTime", "clickTime", "10 seconds", how, bucket)
    got = norm(out.collect())
    assert got == _brute(EDGE_IMPS, EDGE_CLICKS, 10, how == "left_outer")


def test_interval_join_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    imps = [(i, rng.choice([1, 1, 1, 2, 3, None]), at(rng.uniform(0, 120))) for i in range(300)]
    imps += imps[:20]  # exact repeats
    clicks = [(100 + j, rng.choice([1, 1, 2, 3, None]), at(rng.uniform(0, 130))) for j in range(200)]
    left, right = _frames(spark, imps, clicks)
    for how in ("inner", "left_outer"):
        out = interval_join(left, right, "impressionAdId", "clickAdId", "impressionTime", "clickTime", "10 seconds", how)
        got = norm(out.collect())
        assert got == _brute(imps, clicks, 10, how == "left_outer")


def test_interval_join_rejects_unknown_type(spark):
    left, right = _frames(spark, EDGE_IMPS, EDGE_CLICKS)
    with pytest.raises(ValueError):
        interval_join(left, right, "impressionAdId", "clickAdId", "impressionTime", "clickTime", how="full")


def test_interval_join_plan_has_no_python_or_cartesian(spark):
    left, right = _frames(spark, EDGE_IMPS, EDGE_CLICKS)
    out = interval_join(left, right, "impressionAdId", "clickAdId", "impressionTime", "clickTime")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _brute_windows(times, size, slide):
    counts = {}
    for t in times:
        t_us = us(t)
        start = (t_us // slide) * slide
        while start > t_us - size:
            counts[start] = counts.get(start, 0) + 1
            start -= slide
    return counts


@pytest.mark.parametrize("size,slide", [(10, None), (10, 5), (10, 3)])
def test_windowed_count_matches_brute_force(spark, size, slide):
    rng = random.Random(size * 10 + (slide or 0))
    times = [at(rng.uniform(-30, 60)) for _ in range(200)] + [at(0), at(10), at(5)]
    df = spark.createDataFrame([(t, "k") for t in times], "ts timestamp, key string")
    out = windowed_count(df, "ts", ["key"], f"{size} seconds", f"{slide} seconds" if slide else None)
    got = {us(r.window.start): r["count"] for r in out.collect()}
    assert got == _brute_windows(times, size * 1_000_000, (slide or size) * 1_000_000)


def test_windowed_count_rejects_slide_larger_than_size(spark):
    df = spark.createDataFrame([(at(0),)], "ts timestamp")
    with pytest.raises(ValueError):
        windowed_count(df, "ts", [], "5 seconds", "10 seconds")


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(at(1), None), (at(2), None), (at(3), 1)], "ts timestamp, k bigint")
    got = sorted(((r.k, r["count"]) for r in windowed_count(df, "ts", ["k"]).collect()), key=repr)
    assert got == sorted([(None, 2), (1, 1)], key=repr)


def test_sample_keyed_is_repeatable_and_keeps_repeats_together(spark):
    import math

    from tidemark.operators import sample

    df = spark.range(20_000).select((F.col("id") % 5000).alias("k"))
    first = sorted(r.k for r in sample(df, 10, key="k").collect())
    assert first == sorted(r.k for r in sample(df, 10, key="k").collect())
    assert all(first.count(k) == 4 for k in set(first))
    n = df.count()
    k = sample(df, 10).count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1


def test_long_windows_are_counted_by_panes(spark, tables_dir):
    clicks = spark.read.parquet(f"{tables_dir}/ad_clicks.parquet")
    for size, slide in (("1 hour", "14 minutes"), ("70 minutes", "15 minutes"), ("1 day", "1 hour")):
        plain = clicks.groupBy(F.window("clickTime", size, slide).alias("window"), "clickAdId").count()
        assert spark_rows(windowed_count(clicks, "clickTime", ["clickAdId"], size, slide)) == spark_rows(plain)
    plan = windowed_count(clicks, "clickTime", [], "1 hour", "5 seconds")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("partial_count") > plan.rindex("Expand")  # counted below the copying
