"""Clean hits, visits, last-touch credit and daily reports on small made-up rows."""

from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans import attribution, hits, visits
from tidemark.schemas import CLICKS, IMPRESSIONS, KAFKA_RECORDS

START = datetime(2024, 4, 1, 23, 50, tzinfo=timezone.utc)


def record(offset, value, ms=0, key=b"k"):
    return (key, None if value is None else value.encode(), "web_hits", 0, offset, START + timedelta(milliseconds=ms), 0)


def test_clean_hits_drop_retries_and_type_fields(spark):
    payloads = [
        '{"zip":"04410","hittime":"2024-04-01 10:00:00"}',
        '{"zip":4410,"hittime":1711932051.605266}',
        '{"zip":"4410","hittime":"1711932051"}',
        '{"zip":" 04410-1234 ","hittime":1e300}',
        '{"zip":100000}', '{"zip":"1"', None, "",
    ]
    rows = [record(i, p, 1000 * i) for i, p in enumerate(payloads)]
    # Sent again after 50 ms, across the end of a minute, and after 51 ms.
    rows += [record(20, payloads[0], 59_980), record(21, payloads[0], 60_030), record(22, payloads[0], 60_081)]
    clean, unreadable = visits.split_readable(spark.createDataFrame(rows, KAFKA_RECORDS))
    got = {r.offset: (r.zip, r.hitTime and r.hitTime.astimezone(timezone.utc)) for r in clean.collect()}
    ten = datetime(2024, 4, 1, 10, tzinfo=timezone.utc)
    number = datetime(2024, 4, 1, 0, 40, 51, 605266, timezone.utc)
    assert got == {0: ("04410", ten), 1: ("04410", number), 2: (None, None), 3: ("04410", None), 4: (None, None),
                   20: ("04410", ten), 22: ("04410", ten)}
    assert {r.offset for r in unreadable.collect()} == {5, 6, 7}


def test_visit_ends_after_exactly_the_idle_time(spark):
    minutes = [0, 29, 59, 88.99999, 200, 200]
    rows = [("a", START + timedelta(minutes=m), 0, i, f"/{i}") for i, m in enumerate(minutes)]
    rows += [("A", START, 0, 9, None), (None, START, 0, 10, "/"), ("b", None, 0, 11, "/")]
    frame = spark.createDataFrame(rows, "visitor string, hitTime timestamp, partition int, offset long, page string")
    got = sorted((r.visitor, r.hits, r.entryPage or "", r.exitPage or "") for r in visits.visits(frame).collect())
    assert got == [("A", 1, "", ""), ("a", 2, "/0", "/1"), ("a", 2, "/2", "/3"), ("a", 2, "/4", "/5")]


def test_last_touch_credits_each_click_once(spark):
    def at(seconds):
        return START + timedelta(seconds=seconds)
    impressions = [(1, 7, at(0)), (1, 7, at(0)), (3, 7, at(5)), (2, 7, at(5)), (4, 8, at(59)), (5, None, at(5))]
    clicks = [(1, 7, at(5)), (1, 7, at(5)), (2, 7, at(4.999)), (3, 7, at(15)), (4, 7, at(15.000001)),
              (5, 8, at(69)), (6, 9, at(5)), (7, -7, at(5)), (8, None, at(5))]
    got = attribution.credit_last_touch(
        spark.createDataFrame([(*r, r[2]) for r in impressions], IMPRESSIONS),
        spark.createDataFrame([(*r, r[2]) for r in clicks], CLICKS))
    assert {r.clickId: r.impressionId for r in got.collect()} == {1: 2, 2: 1, 3: 2, 4: None, 5: 4, 6: None}
    assert got.count() == 6


def test_daily_report_of_an_existing_folder(spark, tables_dir, scratch):
    from tests.oracle import duck, spark_rows
    from tidemark.streaming import drain

    drain(hits.start_prefix_landing(hits.hit_stream(spark, tables_dir), f"{scratch}/hits", f"{scratch}/checkpoint"))
    landed = hits.open_prefix_landing(spark, f"{scratch}/hits", "landed_for_report")
    assert spark_rows(hits.daily_hits(landed)) == duck(tables_dir, hits.DAILY_HITS_SQL)
    assert spark.sql("SELECT count(*) FROM landed_for_report").first()[0] == landed.count()
    with pytest.raises(Exception, match="no-such-folder"):
        hits.open_prefix_landing(spark, f"{scratch}/no-such-folder")
