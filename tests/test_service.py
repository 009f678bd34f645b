"""The web-hit service, the change log behind it, and attribution without clicks."""

import datetime as dt

import pytest

from tests.oracle import duck, spark_rows
from tidemark.plans import attribution, service
from tidemark.schemas import CLICKS, IMPRESSIONS, KAFKA_RECORDS, PREFIX_LANDED_HITS
from tidemark.sources import read_events, read_output
from tidemark.streaming import drain, read_latest
from tidemark.streaming.changes import FANOUT, ChangeLog, change_folders

T0 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_service_lands_and_counts_every_record(spark, tables_dir):
    got = spark_rows(service.web_hits_service(spark, tables_dir))
    assert sum(r[1] for r in got) == duck(tables_dir, "SELECT count(*) FROM hit_records WHERE topic = 'web_hits'")[0][0]
    assert len(got) > 10 and all(counted == 2 * landed for _, landed, counted in got)


def test_live_counts_during_the_run_and_after_a_restart(spark, scratch):
    """Made-up hits that come in while the service runs."""
    def send(*zips):
        rows = [(None, b'{"zip":"%s"}' % z.encode() if z else b"{cut", "web_hits", 0, i, at(i), 0) for i, z in enumerate(zips)]
        spark.createDataFrame(rows, KAFKA_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def start():
        return service.start_web_hits(read_events(spark, f"{scratch}/topic", KAFKA_RECORDS), f"{scratch}/job",
                                      "100 milliseconds", "live_hits")

    def live():
        return {r.zip: r.n for r in spark.sql("SELECT zip, sum(count) AS n FROM live_hits GROUP BY zip").collect()}

    send("02134", "02134", None)
    running = start()
    try:
        running.wait_for_input()
        assert live() == {"02134": 4, None: 2} and all(q.isActive for q in running)
        send("02134", "94103")
        running.wait_for_input()
        assert live() == {"02134": 6, None: 2, "94103": 2}
    finally:
        running.stop()
    send("94103")
    running = start()
    try:
        running.wait_for_input()
    finally:
        running.stop()
    assert live() == {"02134": 6, None: 2, "94103": 4}
    assert read_output(spark, f"{scratch}/job/hits", PREFIX_LANDED_HITS).count() == 6
    spark.sql("DROP VIEW live_hits")


def test_change_log_stays_short_and_keeps_latest_values(spark, scratch):
    expected, log = {}, ChangeLog(f"{scratch}/log", ["k"])
    for batch in range(2 * FANOUT + 3):
        rows = [(batch % 5, batch), (None, -batch), (100 + batch, None)]
        expected |= dict(rows)
        if batch == FANOUT + 4:
            log = ChangeLog(f"{scratch}/log", ["k"])  # as after a restart
        frame = spark.createDataFrame(rows, "k int, v int").coalesce(1)
        log.write(frame, batch)
        if batch in (3, FANOUT - 1, FANOUT + 4):
            log.write(frame, batch)  # replayed
    folders = change_folders(spark, f"{scratch}/log")
    assert [(c.first, c.last) for c in folders] == [(0, 15), (16, 31), (32, 32), (33, 33), (34, 34)]
    assert {r.k: r.v for r in read_latest(spark, f"{scratch}/log", ["k"]).collect()} == expected


@pytest.mark.parametrize("silence", [None, "1 minute"])
def test_unclicked_impressions_while_clicks_are_silent(spark, scratch, silence):
    """Made-up feeds. Clicks stop after the first batch and return in the last one."""
    def send(name, schema, rows):
        spark.createDataFrame([(*r, r[2]) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        drain(attribution.start_attribution(
            read_events(spark, f"{scratch}/i", IMPRESSIONS), read_events(spark, f"{scratch}/c", CLICKS),
            f"{scratch}/checkpoint", path=f"{scratch}/pairs", join="left_outer", silence=silence))
        return {(r.impressionId, r.clickId) for r in read_output(spark, f"{scratch}/pairs").collect()}

    send("i", IMPRESSIONS, [(1, 7, at(0)), (2, 7, at(20))])
    send("c", CLICKS, [(1, 7, at(3))])
    assert run() == {(1, 1)}
    send("i", IMPRESSIONS, [(3, 7, at(100)), (4, None, at(300))])
    assert run() == ({(1, 1), (2, None), (3, None)} if silence else {(1, 1)})
    send("i", IMPRESSIONS, [(5, 8, at(400))])
    send("c", CLICKS, [(2, 8, at(405))])
    found = run()
    assert (5, 2) in found and (3, None) in found and len(found) == 5


def test_silence_is_no_shorter_than_the_delay(spark, tables_dir):
    with pytest.raises(ValueError):
        attribution.attribute_clicks(attribution.impression_stream(spark, tables_dir),
                                     attribution.click_stream(spark, tables_dir), silence="5 seconds")
