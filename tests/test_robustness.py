"""Tables in many files, malformed payloads, late clicks without an ad, and replays."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.payload import json_fields
from tidemark.functions.times import day_of
from tidemark.plans import attribution, hits
from tidemark.schemas import CLICKS, IMPRESSIONS, KAFKA_RECORDS
from tidemark.streaming import drain, read_latest, read_snapshot
from tidemark.sources import read_events
from tidemark.operators.joins import interval_join
from tidemark.streaming.sinks import to_parquet


def rows(frame):
    return Counter(map(repr, frame.collect()))


@pytest.fixture(scope="module")
def in_folders(spark, tables_dir):
    """The stored tables, each as a folder of 70 files."""
    from tidemark.session import run_folder

    folder = run_folder(spark, "folders")
    for name, key in (("ad_impressions", "impressionId"), ("ad_clicks", "clickId"), ("hit_records", "offset")):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(70, key).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [attribution.click_attribution, attribution.unclicked_impressions, hits.hit_quarantine,
                                 hits.zip_hit_window_counts])
def test_a_table_in_many_files_gives_the_same_rows(spark, tables_dir, in_folders, job):
    found = rows(job(spark, in_folders))
    assert found and found == rows(job(spark, tables_dir))


@pytest.mark.parametrize("text, zip_code", [
    ('{"zip":"1"}\n', "1"), ('\t{"zip":"1"}', "1"), ('{"zip":"1"}{"zip":"2"}', None), ('{"zip":"1"} junk }', None),
    ("{'zip':'1'}", None), ('{"zip":"1"}]', None), ('{"zip":"1"},{"zip":"2"}', None), ('[{"zip":"1"}]', None),
    ('{"zip":NaN}', None), ('{"zip":""}', ""), ("", None), (None, None),
])
def test_only_one_whole_json_object_is_read(spark, text, zip_code):
    frame = spark.createDataFrame([(text,)], "value string")
    assert frame.select(json_fields("value", ["zip"])["zip"]).first()[0] == zip_code


def test_a_time_with_a_line_break_is_unreadable(spark):
    frame = spark.createDataFrame([("2024-04-01 00:00:00\n",), ("2024-04-01 00:00:00",)], "t string")
    assert [r[0] for r in frame.select(day_of("t")).collect()] == [None, "2024-04-01"]


def feed(spark, folder, seconds, schema):
    """A made-up feed of (id, ad, second)."""
    data = [(i, ad, s, s) for i, ad, s in seconds]
    names = schema.fieldNames()
    frame = spark.createDataFrame(data, f"{names[0]} long, {names[1]} long, {names[2]} long, {names[3]} long")
    frame.select(names[0], names[1], *[F.timestamp_seconds(n).alias(n) for n in names[2:]]).coalesce(1).write.parquet(folder)
    return read_events(spark, folder, schema)


def test_a_late_click_without_an_ad_moves_the_watermark(spark, scratch):
    start = 1_711_929_600
    shown = feed(spark, f"{scratch}/i", [(1, 7, start), (2, 8, start + 1), (3, 9, start + 500)], IMPRESSIONS)
    clicks = feed(spark, f"{scratch}/c", [(1, 7, start + 2), (2, None, start + 500)], CLICKS)
    joined = interval_join(
        shown.drop("receivedTime").withWatermark("impressionTime", "10 seconds"),
        clicks.drop("receivedTime").withWatermark("clickTime", "10 seconds"),
        "impressionAdId", "clickAdId", "impressionTime", "clickTime", how="left_outer")
    drain(to_parquet(joined, f"{scratch}/out", f"{scratch}/ckpt"))
    found = spark.read.parquet(f"{scratch}/out").select("impressionId", "clickId").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, 1), (2, None)]


def test_zips_that_cannot_name_a_folder_are_landed(spark, scratch):
    zips = ["1" * 300, "", "02134", "ü/=" * 20]
    made = [(f'{{"zip":"{z}","hittime":"2024-04-01 00:00:00"}}',) for z in zips]
    records = spark.createDataFrame(made, "v string").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit(hits.TOPIC).alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit("2024-04-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    records.write.parquet(f"{scratch}/topic")
    drain(hits.start_landing(read_events(spark, f"{scratch}/topic", KAFKA_RECORDS), f"{scratch}/hits", f"{scratch}/ckpt"))
    assert sorted(r.zip for r in hits.read_landing(spark, f"{scratch}/hits").collect()) == sorted(zips)
    for z in zips:
        assert hits.hits_of_zip_day(spark, f"{scratch}/hits", z, "2024-04-01").count() == 1


def test_zip_counts_in_each_mode(spark, tables_dir, scratch):
    def start(mode, **more):
        return hits.start_zip_counts(hits.hit_stream(spark, tables_dir), f"{scratch}/{mode}", f"{scratch}/c-{mode}", mode, **more)

    drain(start("update"))
    drain(start("complete"))
    latest = read_latest(spark, f"{scratch}/update", ["window", "zip"]).select("window", "zip", "count")
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
    whole = read_snapshot(spark, f"{scratch}/complete").select("window", "zip", "count")
    assert rows(latest) == rows(whole) and whole.count()
    with pytest.raises(ValueError):
        start("append")
    with pytest.raises(ValueError):
        start("other")


def test_an_unfinished_version_is_not_read(spark, tables_dir, scratch):
    drain(hits.start_zip_counts(hits.hit_stream(spark, tables_dir), f"{scratch}/v", f"{scratch}/c", "complete"))
    before = rows(read_snapshot(spark, f"{scratch}/v"))
    os.makedirs(f"{scratch.removeprefix('file:')}/v/000000000099-unfinished")
    assert rows(read_snapshot(spark, f"{scratch}/v")) == before


def test_a_folder_with_few_hits_gets_one_file(spark, scratch):
    # Made-up hits of one zip on one day.
    spark.range(40).select(
        F.lit(None).cast("binary").alias("key"),
        F.lit('{"zip":"02134","hittime":"2024-04-01 00:00:00"}').cast("binary").alias("value"),
        F.lit(hits.TOPIC).alias("topic"), (F.col("id") % 4).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.lit("2024-04-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.parquet(f"{scratch}/topic")
    drain(hits.start_landing(read_events(spark, f"{scratch}/topic", KAFKA_RECORDS), f"{scratch}/hits", f"{scratch}/ckpt"))
    landed = hits.read_landing(spark, f"{scratch}/hits")
    assert landed.count() == 40 and len(landed.inputFiles()) == 1
