"""Single-feed jobs over the click and impression feeds.

Projections, filters and derived keys; random and repeatable sampling;
windowed counts per ad in each streaming output mode; and the Parquet sinks
(plain and day-partitioned) with their committed read-back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.times import time_offset, utc_day
from tidemark.operators.sampling import sample
from tidemark.operators.windows import windowed_count
from tidemark.plans.attribution import click_stream, impression_stream, valid_clicks
from tidemark.schemas import CLICKS, IMPRESSIONS
from tidemark.session import run_folder
from tidemark.sources.arrival import stream_by_arrival
from tidemark.sources.files import read_output, stored_table
from tidemark.streaming.changes import read_latest, to_changes
from tidemark.streaming.runner import drain
from tidemark.streaming.sinks import read_snapshot, to_parquet, to_snapshots

PARTITIONED_CLICKS = StructType([*CLICKS.fields, StructField("day", StringType())])


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_table(spark, tables_dir, "ad_clicks", CLICKS)


def impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_table(spark, tables_dir, "ad_impressions", IMPRESSIONS)


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with a positive ad id; invalid ids are dropped."""
    return valid_clicks(clicks(spark, tables_dir))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks projected to a join side's own column names."""
    return clicks(spark, tables_dir).select(
        F.col("clickId").alias("id"),
        F.col("clickAdId").alias("adId"),
        F.col("clickTime").alias("eventTime"),
    )


def key_offset(spark: SparkSession, tables_dir: str, n: int = 40) -> DataFrame:
    """Each click's ad id shifted down by ``n``."""
    return clicks(spark, tables_dir).select(
        "clickId", "clickAdId", (F.col("clickAdId") - F.lit(n).cast("bigint")).alias("shiftedAdId")
    )


def attribution_end(
    spark: SparkSession, tables_dir: str, within: str = "10 seconds"
) -> DataFrame:
    """Each impression's time and the end of its attribution period."""
    return impressions(spark, tables_dir).select(
        "impressionId", "impressionTime", time_offset("impressionTime", within).alias("attributionEnd")
    )


def sample_stream(spark: SparkSession, tables_dir: str, percent: float = 10) -> DataFrame:
    """A stream of clicks keeping each row independently with probability
    ``percent``/100; returns the landed sample."""
    run = run_folder(spark, "sample_stream")
    sampled = sample(click_stream(spark, tables_dir), percent)
    drain(to_parquet(sampled, f"{run}/sample", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/sample", CLICKS)


def sample_stream_keyed(spark: SparkSession, tables_dir: str, percent: int = 10) -> DataFrame:
    """Repeatable sample of clicks chosen by a hash of the click id."""
    return sample(clicks(spark, tables_dir), percent, key="clickId")


def sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad in 10 s windows sliding by 5 s of click time."""
    return windowed_count(clicks(spark, tables_dir), "clickTime", ["clickAdId"], "10 seconds", "5 seconds")


def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per ad in 10 s tumbling windows of impression time."""
    return windowed_count(impressions(spark, tables_dir), "impressionTime", ["impressionAdId"], "10 seconds")


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions read as a stream with a declared schema; returns every row
    read once all files are processed."""
    run = run_folder(spark, "event_stream")
    drain(to_parquet(impression_stream(spark, tables_dir), f"{run}/events", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/events", IMPRESSIONS)


def land_clicks(spark: SparkSession, tables_dir: str, job: str = "parquet_sink") -> str:
    """Append the click stream to a Parquet folder with its own checkpoint and
    return the folder."""
    run = run_folder(spark, job)
    drain(to_parquet(click_stream(spark, tables_dir), f"{run}/clicks", f"{run}/checkpoint"))
    return f"{run}/clicks"


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click stream landed once per row in a checkpointed Parquet folder."""
    return read_output(spark, land_clicks(spark, tables_dir), CLICKS)


def parquet_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the clicks sink folder with an explicit schema, honouring
    the sink's commit log so files of unfinished batches are skipped."""
    return read_output(spark, land_clicks(spark, tables_dir, "parquet_readback"), CLICKS)


def partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click stream landed under ``day=yyyy-MM-dd`` folders of click time."""
    run = run_folder(spark, "partitioned_sink")
    stream = click_stream(spark, tables_dir).withColumn("day", utc_day("clickTime"))
    drain(to_parquet(stream, f"{run}/clicks", f"{run}/checkpoint", partition_by=["day"]))
    return read_output(spark, f"{run}/clicks", PARTITIONED_CLICKS)


def watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks per 10 s tumbling window under a 10 s lateness allowance,
    update mode; state of windows the allowance has passed is dropped."""
    run = run_folder(spark, "watermark_late_data")

    def start(clicks: DataFrame) -> StreamingQuery:
        stream = valid_clicks(clicks).withWatermark("clickTime", "10 seconds")
        counts = windowed_count(stream, "clickTime", [], "10 seconds")
        return to_changes(counts, f"{run}/changes", f"{run}/checkpoint", keys=["window"])

    stream_by_arrival(spark, tables_dir, {"ad_clicks": CLICKS}, f"{run}/feed", start)
    return read_latest(spark, f"{run}/changes", ["window"])


def append_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad in 10 s tumbling windows, each group landed once after the
    lateness allowance has passed its window."""
    run = run_folder(spark, "append_mode")

    def start(clicks: DataFrame) -> StreamingQuery:
        stream = clicks.withWatermark("clickTime", "10 seconds")
        counts = windowed_count(stream, "clickTime", ["clickAdId"], "10 seconds")
        return to_parquet(counts, f"{run}/counts", f"{run}/checkpoint")

    stream_by_arrival(spark, tables_dir, {"ad_clicks": CLICKS}, f"{run}/feed", start)
    return read_output(spark, f"{run}/counts")


def complete_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per ad in 10 s tumbling windows, the whole table re-emitted
    and replaced in the sink on each trigger."""
    run = run_folder(spark, "complete_mode")
    counts = windowed_count(
        impression_stream(spark, tables_dir), "impressionTime", ["impressionAdId"], "10 seconds"
    )
    drain(to_snapshots(counts, f"{run}/snapshots", f"{run}/checkpoint"))
    return read_snapshot(spark, f"{run}/snapshots")


def update_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad in 10 s tumbling windows under a 10 s allowance, only
    changed groups emitted each trigger; the sink keeps the latest value per
    group."""
    run = run_folder(spark, "update_mode")

    def start(clicks: DataFrame) -> StreamingQuery:
        stream = clicks.withWatermark("clickTime", "10 seconds")
        counts = windowed_count(stream, "clickTime", ["clickAdId"], "10 seconds")
        return to_changes(counts, f"{run}/changes", f"{run}/checkpoint", keys=["window", "clickAdId"])

    stream_by_arrival(spark, tables_dir, {"ad_clicks": CLICKS}, f"{run}/feed", start)
    return read_latest(spark, f"{run}/changes", ["window", "clickAdId"])


# Oracles for DuckDB over the stored tables.
FILTER_ROWS_SQL = "SELECT * FROM ad_clicks WHERE clickAdId > 0"

PROJECT_RENAME_SQL = "SELECT clickId AS id, clickAdId AS adId, clickTime AS eventTime FROM ad_clicks"

KEY_OFFSET_SQL = "SELECT clickId, clickAdId, clickAdId - 40 AS shiftedAdId FROM ad_clicks"

TIME_OFFSET_SQL = """
SELECT impressionId, impressionTime, impressionTime + INTERVAL 10 SECOND AS attributionEnd
FROM ad_impressions
"""

SAMPLE_STREAM_KEYED_SQL = """
SELECT * FROM ad_clicks
WHERE ('0x' || substr(md5(clickId::VARCHAR), 1, 8))::BIGINT % 100 < 10
"""

SLIDING_COUNT_SQL = """
SELECT {'start': to_timestamp((epoch_us(clickTime) // 5000000 - k) * 5),
        'end': to_timestamp((epoch_us(clickTime) // 5000000 - k) * 5 + 10)} AS window,
       clickAdId, count(*) AS count
FROM ad_clicks, range(2) r(k) GROUP BY ALL
"""

TUMBLING_COUNT_SQL = """
SELECT {'start': to_timestamp(epoch_us(impressionTime) // 10000000 * 10),
        'end': to_timestamp(epoch_us(impressionTime) // 10000000 * 10 + 10)} AS window,
       impressionAdId, count(*) AS count
FROM ad_impressions GROUP BY ALL
"""

# Append mode over the whole feed: only windows the final watermark (latest
# click time in whole ms minus 10 s) has closed.
APPEND_MODE_SQL = """
SELECT {'start': to_timestamp(epoch_us(clickTime) // 10000000 * 10),
        'end': to_timestamp(epoch_us(clickTime) // 10000000 * 10 + 10)} AS window,
       clickAdId, count(*) AS count
FROM ad_clicks
WHERE (epoch_us(clickTime) // 10000000 * 10 + 10) * 1000
      <= (SELECT epoch_ms(max(clickTime)) - 10000 FROM ad_clicks)
GROUP BY ALL
"""


def clicks_to_jdbc(spark: SparkSession, tables_dir: str, target) -> DataFrame:
    """Append the click stream, unchanged, to an existing SQL table exactly
    once per row, and return the table's contents."""
    from tidemark.streaming.jdbc import to_jdbc

    run = run_folder(spark, "jdbc_sink")
    drain(to_jdbc(click_stream(spark, tables_dir), target, f"{run}/checkpoint"))
    return target.read(spark)

EVENT_STREAM_SQL = "SELECT * FROM ad_impressions"

CLICKS_SQL = "SELECT * FROM ad_clicks"

PARTITIONED_SINK_SQL = """
SELECT *, strftime(timezone('UTC', clickTime), '%Y-%m-%d') AS day FROM ad_clicks
"""

# Streams over the stored feeds run as one data batch, so no row is late and
# every window is counted whole.
UPDATE_MODE_SQL = """
SELECT {'start': to_timestamp(epoch_us(clickTime) // 10000000 * 10),
        'end': to_timestamp(epoch_us(clickTime) // 10000000 * 10 + 10)} AS window,
       clickAdId, count(*) AS count
FROM ad_clicks GROUP BY ALL
"""

WATERMARK_LATE_DATA_SQL = """
SELECT {'start': to_timestamp(epoch_us(clickTime) // 10000000 * 10),
        'end': to_timestamp(epoch_us(clickTime) // 10000000 * 10 + 10)} AS window,
       count(*) AS count
FROM ad_clicks WHERE clickAdId > 0 GROUP BY ALL
"""
