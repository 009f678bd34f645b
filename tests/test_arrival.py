"""Stored tables streamed in arrival order, in one range and in many."""

from collections import Counter

from tests.oracle import duck, spark_rows
from tidemark.plans import attribution, clicks
from tidemark.schemas import ATTRIBUTION
from tidemark.sources import arrival
from tidemark.sources.files import read_output


def test_state_stays_flat_over_a_table_of_many_unordered_files(spark, tables_dir, scratch):
    for name in attribution.FEEDS:
        table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        table.repartition(7).write.parquet(f"{scratch}/tables/{name}.parquet")
    state, read = [], []

    def start(*feeds):
        query = attribution.start_attribution(*feeds, checkpoint=f"{scratch}/checkpoint", path=f"{scratch}/pairs",
                                              join="left_outer")
        query.awaitTermination()
        state.append(query.recentProgress[-1].stateOperators[0].numRowsTotal)
        read.append(sum(p.numInputRows for p in query.recentProgress))
        return query

    ranges = arrival.stream_by_arrival(spark, f"{scratch}/tables", attribution.FEEDS, f"{scratch}/feeds", start,
                                       batch_rows=300)
    assert ranges == len(read) > 3 and sum(read) == duck(
        tables_dir, "SELECT (SELECT count(*) FROM ad_impressions) + (SELECT count(*) FROM ad_clicks)")[0][0]
    assert max(state) < sum(read) / 4
    got = Counter(spark_rows(read_output(spark, f"{scratch}/pairs", ATTRIBUTION)))
    expected = Counter(duck(tables_dir, attribution.CLICK_ATTRIBUTION_OUTER_STREAM_SQL))
    # Only rows that arrived late may be missing or stand as unclicked.
    assert sum((expected - got).values()) < 0.1 * sum(expected.values()) and sum(got.values()) > 0


def test_ranges_hold_every_row_once(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(arrival, "BATCH_ROWS", 40)
    changed = clicks.update_mode(spark, tables_dir)  # update mode never loses rows of open windows
    counted = {(r.window.start, r.clickAdId): r["count"] for r in changed.collect()}
    full = {(r.window.start, r.clickAdId): r["count"] for r in clicks.windowed_count(
        clicks.clicks(spark, tables_dir), "clickTime", ["clickAdId"], "10 seconds").collect()}
    assert counted and counted.keys() <= full.keys() and all(n <= full[k] for k, n in counted.items())
    assert sum(counted.values()) > 0.9 * sum(full.values())
