import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.functions import day_of, json_fields, parse_event_time
from tidemark.functions.payload import is_json_object
from tidemark.session import duration_us

SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a\tb", ["a\tb"]),
    ("", [""]),
    ("a b  ", ["a", "b"]),
    ("   ", []),
    ("a b c", ["a b", "c"]),
    ("Ka ka", ["Ka", "ka"]),
]


JSON_CASES = [
    ('{"zip":"02134","hittime":"2018-05-12 10:00:00"}', "02134", "2018-05-12 10:00:00"),
    ('{"zip":94105}', "94105", None),
    ('{"zip":{"a": 1}}', '{"a":1}', None),
    ('{"zip":null}', None, None),
    ("{}", None, None),
    ('{"ZIP":"1"}', None, None),
    ("{bad", None, None),
    ('{"zip":"1","hittime":"2024-04-01 00:00:00","ua":"abc', None, None),
    ("", None, None),
    (None, None, None),
    ('{"zip":" 04410 "}', " 04410 ", None),
    ('{"zip":"\\u00e9"}', "é", None),
    ('{"zip":"1"} trailing', None, None),
    ("[1,2]", None, None),
    ('"04410"', None, None),
]


def test_json_fields_reads_top_level_fields_as_text(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in JSON_CASES], "p string")
    got = df.select(json_fields("p", ["zip", "hittime"]).alias("f")).collect()
    assert [(r.f.zip, r.f.hittime) for r in got] == [(z, h) for _, z, h in JSON_CASES]


def test_is_json_object(spark):
    rows = [('{"a":1}', True), ("{", False), ("", False), (None, False), ("[]", False), ('{"a":1}x', False)]
    df = spark.createDataFrame([(p,) for p, _ in rows], "p string")
    assert [r.ok for r in df.select(is_json_object("p").alias("ok")).collect()] == [o for _, o in rows]


DAY_CASES = [
    ("2018-05-12 10:00:00", "2018-05-12"),
    ("2018-05-12T23:30:00-07:00", "2018-05-13"),
    ("2024-04-01T01:48:53.225Z", "2024-04-01"),
    ("2024-04-01 23:59:59.999999", "2024-04-01"),
    ("2024-04-01T00:30:00+01:00", "2024-03-31"),
    ("junk", None),
    ("n/a", None),
    ("1526173858", None),
    ("", None),
    (None, None),
    ("2024-13-45 25:61:00", None),
    ("2024-02-30 10:00:00", None),
    ("2024-04-01", None),
    ("2024-04-01 10:00", None),
    ("2024-04-01T10:00:00.1234567", None),
    (" 2024-04-01 10:00:00", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_day_of_is_utc_date_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(h,) for h, _ in DAY_CASES], "h string")
        got = [r.day for r in df.select(day_of("h").alias("day")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [d for _, d in DAY_CASES]


def test_parse_event_time_keeps_microseconds(spark):
    df = spark.createDataFrame([("2024-04-01 00:40:51.605266",)], "h string")
    us = df.select(F.unix_micros(parse_event_time("h")).alias("us")).first().us
    assert us == 1711932051605266


def test_durations():
    assert duration_us("10 seconds") == 10_000_000
    assert duration_us("1 minute") == 60_000_000
    assert duration_us("1 hour") == 3_600_000_000
    assert duration_us("500 ms") == 500_000
    assert duration_us(2.5) == 2_500_000
    with pytest.raises(ValueError):
        duration_us("ten seconds")


def test_payload_is_parsed_once_whatever_its_fields_are_called(spark):
    from tidemark.plans.hits import with_hit_fields

    rows = [(b'{"zip":"1","_corrupt_payload":"x"}',), (b'{"zip":"1"',), (b'{"zip":"1"} {}',), (b"",), (None,)]
    hits = with_hit_fields(spark.createDataFrame(rows, "value binary"), day=True, validity="whole")
    assert [(r.zip, r.whole) for r in hits.collect()] == [("1", True)] + [(None, False)] * 4
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
