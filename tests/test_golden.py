"""Replays of two recorded attribution runs (one inner, one left outer).

The inputs are rebuilt from the recorded runs: impression n at t0 + 200 n ms,
and the click on ad n at t1 + 200 (n + 40) ms, with only the clicked ads
recorded in each batch. One file per side per batch is streamed one file per
trigger, with 10 s lateness allowances and a 10 s bound. Per batch, the rows
emitted and the watermark must match the recorded figures.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans import attribution
from tidemark.schemas import CLICKS, IMPRESSIONS
from tidemark.sources import read_events
from tidemark.streaming import drain

BATCH2 = {
    "inner": [53, 69, 70, 79, 93, 102, 123, 131, 140, 144, 153],
    "outer": [81, 84, 111, 147, 148, 157, 160, 167, 171, 184, 193, 194],
}
RUNS = {
    "inner": {
        "t0": 1526173858929,
        "t1": 1526173858999,
        "impressions": [(0, 79), (80, 204), (205, 329), (330, 454)],
        "clicked": [[13, 22], BATCH2["inner"], [n + 125 for n in BATCH2["inner"]],
                    [n + 250 for n in BATCH2["inner"]]],
        # Rows emitted per recorded batch, and the watermark each batch ran with.
        "emitted": [2, 11, 11, 11],
        "watermarks": [None, "01:11:01.399", "01:11:27.599", "01:11:52.599"],
    },
    "outer": {
        "t0": 1526193449950,
        "t1": 1526193450061,
        "impressions": [(0, 124), (125, 249), (250, 374), (375, 499)],
        "clicked": [[27, 28, 37, 40, 47, 51, 64, 73, 74], BATCH2["outer"],
                    [n + 125 for n in BATCH2["outer"]], [n + 250 for n in BATCH2["outer"]]],
        "emitted": [9, 12 + 15, 12 + 108, 12 + 113],
        "watermarks": [None, "06:37:42.861", "06:38:06.861", "06:38:31.861"],
    },
}


def _batch_rows(spark, out, batch_id):
    """Rows a file sink committed in one micro-batch, from its commit log."""
    log = out[len("file:"):] if out.startswith("file:") else out
    with open(f"{log}/_spark_metadata/{batch_id}", encoding="utf-8") as f:
        entries = [json.loads(line) for line in f.read().splitlines()[1:] if line.strip()]
    paths = [e["path"] for e in entries]
    return spark.read.parquet(*paths).count() if paths else 0


def _ms(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


@pytest.mark.parametrize("run", ["inner", "outer"])
def test_replay_matches_recorded_batches(spark, scratch, run):
    spec = RUNS[run]
    for batch, ((lo, hi), clicked) in enumerate(zip(spec["impressions"], spec["clicked"])):
        imps = [(n, n, _ms(spec["t0"] + 200 * n), _ms(spec["t0"])) for n in range(lo, hi + 1)]
        clicks = [(n + 40, n, _ms(spec["t1"] + 200 * (n + 40)), _ms(spec["t1"])) for n in clicked]
        spark.createDataFrame(imps, IMPRESSIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/imps")
        spark.createDataFrame(clicks, CLICKS).coalesce(1).write.mode("append").parquet(f"{scratch}/clicks")
    query = attribution.start_attribution(
        read_events(spark, f"{scratch}/imps", IMPRESSIONS, 1),
        read_events(spark, f"{scratch}/clicks", CLICKS, 1),
        checkpoint=f"{scratch}/ckpt",
        path=f"{scratch}/out",
        join="left_outer" if run == "outer" else "inner",
    )
    drain(query)
    data_batches = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(data_batches) == 4
    for p, emitted, watermark in zip(data_batches, spec["emitted"], spec["watermarks"]):
        assert _batch_rows(spark, f"{scratch}/out", p["batchId"]) == emitted
        logged = "1970-01-01T00:00:00.000Z" if watermark is None else f"2018-05-13T{watermark}Z"
        assert p["eventTime"]["watermark"] == logged
    lags = {
        (r.clickTime - r.impressionTime) // timedelta(milliseconds=1)
        for r in spark.read.parquet(f"{scratch}/out").where("clickId IS NOT NULL").collect()
    }
    assert lags == {spec["t1"] - spec["t0"] + 8000}
