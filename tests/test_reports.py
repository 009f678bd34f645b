"""Retention, click-rate and word-pair reports, compared with SQL."""

import datetime as dt

from tests.oracle import duck, spark_rows
from tidemark.plans import rates, visits, word_pairs


def rounded(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


def test_visitor_retention(spark, tables_dir):
    got = rounded(spark_rows(visits.visitor_retention(spark, tables_dir)))
    assert got and got == rounded(duck(tables_dir, visits.VISITOR_RETENTION_SQL))


def test_weeks_start_on_monday(spark):
    """Made-up hits around midnight between Sunday and Monday."""
    def at(day, hour=0):
        return dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)

    hits = [("a", at(7, 23)), ("a", at(8)), ("a", at(22)), ("b", at(1)), ("A", at(8)), (None, at(8)), ("c", None)]
    found = visits.retention(spark.createDataFrame(hits, "visitor string, hitTime timestamp"))
    assert spark_rows(found) == [("2024-04-01", 0, 2, 2, 1.0), ("2024-04-01", 1, 1, 2, 0.5),
                                 ("2024-04-01", 3, 1, 2, 0.5), ("2024-04-08", 0, 1, 1, 1.0)]


def test_click_rate_shifts(spark, tables_dir):
    got = rounded(spark_rows(rates.click_rate_shifts(spark, tables_dir)))
    assert got and got == rounded(duck(tables_dir, rates.CLICK_RATE_SHIFTS_SQL))
    assert any(r[3] for r in got)


def test_clicks_across_stretches_and_copies(spark):
    """Made-up rows: the click at 60 s belongs to impressions of two stretches."""
    def at(seconds):
        return dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    shown = [(1, 7, at(50)), (1, 7, at(50)), (2, 7, at(49.9)), (3, 7, at(60)), (4, 7, at(61)), (5, None, at(60)), (6, 0, at(60))]
    clicked = [(1, 7, at(60)), (2, 7, at(60)), (3, 0, at(60))]
    found = rates.daily_click_rates(
        spark.createDataFrame(shown, "impressionId long, impressionAdId long, impressionTime timestamp"),
        spark.createDataFrame(clicked, "clickId long, clickAdId long, clickTime timestamp"))
    assert {r.impressionAdId: (r.impressions, r.clicked) for r in found.collect()} == {7: (4, 2), 0: (1, 0)}


def test_fixed_phrases(spark, tables_dir):
    got = rounded(spark_rows(word_pairs.fixed_phrases(spark, tables_dir)))
    assert got and got == rounded(duck(tables_dir, word_pairs.FIXED_PHRASES_SQL))


def test_pairs_skip_extra_spaces(spark, scratch):
    lines = spark.createDataFrame([(" a  b\tc  d ",), ("a",), ("",), ("  ",)], "value string")
    assert spark_rows(word_pairs.neighbours(lines)) == [("a", "b\tc"), ("b\tc", "d")]
    assert word_pairs.associated_pairs(word_pairs.neighbours(lines.where("value = ''")), f"{scratch}/none").count() == 0
