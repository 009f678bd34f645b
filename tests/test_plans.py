"""Jobs over the stored tables checked against DuckDB SQL of the same rules."""

import hashlib
import math

import pytest

from tests.oracle import duck, spark_rows
from tidemark.plans import attribution, clicks, hits, visits


def test_landing_keeps_zip_text_and_counts_every_record(spark, tables_dir):
    landed = hits.landed_hits_per_zip_day(spark, tables_dir)
    assert spark_rows(landed) == duck(tables_dir, hits.LANDED_HITS_PER_ZIP_DAY_SQL)


def test_quarantine_reasons_follow_check_order(spark, tables_dir):
    listed = {(r.partition, r.offset): r.reason for r in hits.hit_quarantine(spark, tables_dir).collect()}
    fields = {(r.partition, r.offset): r for r in hits.day_bucket(spark, tables_dir).collect()}
    zips = {(r.partition, r.offset): r.zip for r in hits.json_extract(spark, tables_dir).collect()}
    payloads = {(r.partition, r.offset): r.payload for r in hits.decode_payloads(spark, tables_dir).collect()}
    for key, payload in payloads.items():
        if payload is None or payload == "":
            expected = "null_payload"
        elif not payload.lstrip(" ").startswith("{") or not payload.rstrip(" ").endswith("}"):
            expected = "bad_json"
        elif zips[key] is None:
            expected = listed.get(key) if listed.get(key) in ("bad_json", "no_zip") else "no_zip"
        elif fields[key].day is None:
            expected = "no_day"
        else:
            expected = listed.get(key) if listed.get(key) == "bad_json" else None
        assert listed.get(key) == expected, (key, payload)


def test_random_click_sample_is_within_bounds(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/ad_clicks.parquet").count()
    k = clicks.sample_stream(spark, tables_dir).count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1


def test_estimated_clicks_are_scaled_keyed_sample(spark, tables_dir):
    got = {(r.windowStart, r.clickAdId): r.estimatedClicks
           for r in attribution.estimated_clicks_per_ad_hour(spark, tables_dir).collect()}
    sample = spark.read.parquet(f"{tables_dir}/ad_clicks.parquet").collect()
    kept = [
        r for r in sample
        if r.clickAdId is not None and r.clickAdId > 0
        and int(hashlib.md5(str(r.clickId).encode()).hexdigest()[:8], 16) % 100 < 10
    ]
    assert sum(got.values()) == 10 * len(kept)
    assert all(v % 10 == 0 and v > 0 for v in got.values())


def test_attribution_lag_stats_bounds_and_quantiles(spark, tables_dir):
    got = {(r.day, r.impressionAdId): r for r in attribution.attribution_lag_stats(spark, tables_dir).collect()}
    exact = duck(tables_dir, attribution.ATTRIBUTION_LAG_BOUNDS_SQL)
    assert len(got) == len(exact)
    for day, ad, pairs, lo, hi in exact:
        r = got[(day, ad)]
        assert (r.pairs, r.minLagMs, r.maxLagMs) == (pairs, lo, hi)
        assert lo <= r.medianLagMs <= r.p95LagMs <= hi
        assert 0 <= lo and hi <= 10_000


def test_sampled_attribution_keeps_whole_pairs_of_kept_clicks(spark, tables_dir):
    full = duck(tables_dir, attribution.CLICK_ATTRIBUTION_PAIRS_SQL)
    got = spark_rows(attribution.sampled_click_attribution(spark, tables_dir))
    assert set(got) <= set(full)
    kept = {r[3] for r in got}
    assert sorted((r for r in full if r[3] in kept), key=repr) == got
    m = len({r[3] for r in full})
    assert abs(len(kept) - 0.1 * m) <= 5 * math.sqrt(0.09 * m) + 1


def test_click_estimates_stay_within_bound(spark, tables_dir):
    true = {
        (w, ad): c for w, ad, c in duck(tables_dir, """
            SELECT time_bucket(INTERVAL 1 HOUR, clickTime::TIMESTAMP), clickAdId, count(*)
            FROM ad_clicks WHERE clickAdId > 0 GROUP BY ALL""")
    }
    est = {(w, ad): e for w, ad, e in spark_rows(attribution.estimated_clicks_per_ad_hour(spark, tables_dir))}
    assert set(est) <= set(true)
    for group, c in true.items():
        e = est.get(group, 0)
        assert e % 10 == 0 and abs(e - c) <= 10 * (5 * math.sqrt(0.09 * c) + 1)
