"""Streaming semantics: watermarks, output modes, exactly-once sinks."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators import windowed_count
from tidemark.plans import attribution, hits
from tidemark.schemas import CLICKS, IMPRESSIONS, KAFKA_RECORDS
from tidemark.sources import read_events, read_output
from tidemark.streaming import drain, read_latest, to_changes, to_parquet

T0 = datetime(2024, 4, 1, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(microseconds=round(seconds * 1_000_000))


def us(v):
    return (v.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)


def _feed(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_outer_attribution_releases_unmatched_rows_by_watermark(spark, scratch):
    # Made-up impressions and clicks: both feeds also hold a row at 100 s, so
    # the final watermark is 90 s and impressions up to 79.999 s are final.
    imps = [
        (1, 1, at(0)), (2, 2, at(0)), (3, 3, at(0)), (4, None, at(0)),
        (5, 5, at(79.999)), (6, 6, at(79.999001)), (7, 7, at(100)),
    ]
    clicks = [
        (11, 1, at(10)), (12, 2, at(10.000001)), (13, 3, at(-0.000001)),
        (14, None, at(0)), (17, 8, at(100)),
    ]
    _feed(spark, f"{scratch}/imps", [(*r, at(0)) for r in imps], IMPRESSIONS)
    _feed(spark, f"{scratch}/clicks", [(*r, at(0)) for r in clicks], CLICKS)
    query = attribution.start_attribution(
        read_events(spark, f"{scratch}/imps", IMPRESSIONS),
        read_events(spark, f"{scratch}/clicks", CLICKS),
        checkpoint=f"{scratch}/ckpt",
        path=f"{scratch}/out",
        join="left_outer",
    )
    drain(query)
    got = sorted((r.impressionId, r.clickId) for r in read_output(spark, f"{scratch}/out").collect())
    assert got == [(1, 11), (2, None), (3, None), (4, None), (5, None)]


def test_unknown_sink_or_join_is_rejected(spark, scratch):
    _feed(spark, f"{scratch}/imps", [(1, 1, at(0), at(0))], IMPRESSIONS)
    _feed(spark, f"{scratch}/clicks", [(1, 1, at(0), at(0))], CLICKS)
    imps = read_events(spark, f"{scratch}/imps", IMPRESSIONS)
    clicks = read_events(spark, f"{scratch}/clicks", CLICKS)
    for kwargs in ({"sink": "console"}, {"join": "full"}):
        try:
            attribution.start_attribution(imps, clicks, f"{scratch}/c", path=f"{scratch}/o", **kwargs)
        except ValueError:
            continue
        raise AssertionError(f"accepted {kwargs}")


def test_late_row_dropped_after_watermark_moves(spark, scratch):
    # One made-up click per run: at 100 s, then 95 s (within the 10 s
    # allowance, counted), then 5 s (far behind the watermark, dropped).
    folder = f"{scratch}/late"
    counts = None
    for i, t in enumerate([100, 95, 5]):
        _feed(spark, folder, [(i, 1, at(t), at(i))], CLICKS)
        stream = read_events(spark, folder, CLICKS, 1).withWatermark("clickTime", "10 seconds")
        counts = windowed_count(stream, "clickTime", [], "10 seconds")
        drain(to_changes(counts, f"{scratch}/changes", f"{scratch}/ckpt"))
    latest = {us(r.window.start): r["count"] for r in read_latest(spark, f"{scratch}/changes", ["window"]).collect()}
    assert latest == {us(at(100)): 1, us(at(90)): 1}


def test_file_sink_lands_each_row_once_across_restarts(spark, scratch):
    folder = f"{scratch}/clicks"
    for part in range(3):
        _feed(spark, folder, [(part * 10 + k, 1, at(k), at(part)) for k in range(5)] * 2, CLICKS)
        drain(to_parquet(read_events(spark, folder, CLICKS, 1), f"{scratch}/out", f"{scratch}/ckpt"))
    landed = read_output(spark, f"{scratch}/out", CLICKS)
    assert landed.count() == 30
    assert landed.select("clickId").distinct().count() == 15


def test_landing_read_of_one_partition_prunes_folders(spark, tables_dir, scratch):
    records = read_events(spark, tables_dir, KAFKA_RECORDS, glob="hit_records.parquet")
    drain(hits.start_landing(hits.topic_records(records), f"{scratch}/hits", f"{scratch}/ckpt"))
    one = hits.hits_of_zip_day(spark, f"{scratch}/hits", "04410", "2024-04-03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zip" in plan
    assert one.count() == hits.read_landing(spark, f"{scratch}/hits").where(
        (F.col("zip") == "04410") & (F.col("day") == "2024-04-03")).count() > 0
    assert all(r.zip == "04410" and r.day == "2024-04-03" for r in one.collect())


def test_complete_mode_keeps_latest_versions_only(spark, scratch):
    from tidemark.streaming import read_snapshot, to_snapshots

    folder = f"{scratch}/feed"
    for part in range(4):
        _feed(spark, folder, [(part, part % 2, at(part), at(part))], CLICKS)
    stream = read_events(spark, folder, CLICKS, 1)
    counts = windowed_count(stream, "clickTime", ["clickAdId"], "10 seconds")
    drain(to_snapshots(counts, f"{scratch}/snap", f"{scratch}/ckpt"))
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    versions = os.listdir(f"{local}/snap")
    assert len(versions) == 2
    got = sorted((r.clickAdId, r["count"]) for r in read_snapshot(spark, f"{scratch}/snap").collect())
    assert got == [(0, 2), (1, 2)]


def test_landing_and_quarantine_run_side_by_side(spark, scratch):
    # Made-up records: one good hit, one truncated payload, one without zip.
    good = b'{"zip":"04410","hittime":"2024-04-03 10:00:00"}'
    rows = [
        (None, good, "web_hits", 0, 1, at(0), 0),
        (None, b'{"zip":"1","hit', "web_hits", 0, 2, at(1), 0),
        (None, b'{"hittime":"2024-04-03 10:00:00"}', "web_hits", 0, 3, at(2), 0),
    ]
    _feed(spark, f"{scratch}/records", rows, KAFKA_RECORDS)
    feed = hits.topic_records(read_events(spark, f"{scratch}/records", KAFKA_RECORDS))
    for query in hits.start_landing_with_quarantine(feed, f"{scratch}/hits", f"{scratch}/bad", f"{scratch}/ckpt"):
        drain(query)
    landed = sorted(((r.zip, r.day) for r in hits.read_landing(spark, f"{scratch}/hits").collect()), key=repr)
    assert landed == sorted([("04410", "2024-04-03"), (None, None), (None, "2024-04-03")], key=repr)
    bad = sorted((r.offset, r.reason) for r in read_output(spark, f"{scratch}/bad").collect())
    assert bad == [(2, "bad_json"), (3, "no_zip")]


def test_many_small_folders_are_written_by_several_tasks(spark, scratch):
    # Made-up clicks, each with an ad of its own: few bytes, but a folder each.
    _feed(spark, f"{scratch}/clicks", [(i, i, at(i), at(i)) for i in range(40)], CLICKS)
    clicks = read_events(spark, f"{scratch}/clicks", CLICKS)
    drain(to_parquet(clicks, f"{scratch}/out", f"{scratch}/ckpt", partition_by=["clickAdId"]))
    landed = read_output(spark, f"{scratch}/out")
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)
    assert landed.count() == 40
    assert landed.select(task).distinct().count() > 1
