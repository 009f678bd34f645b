"""Web-hit processing: records of a Kafka topic whose payload is a JSON hit.

Each record's payload is decoded as UTF-8 and parsed once; ``zip`` and
``hittime`` are its top-level fields as text (see
``tidemark.functions.payload.json_fields``), and ``day`` is the UTC date of
``hittime`` when it is a readable time. Malformed payloads and unreadable
times give NULLs and never fail a job.

Jobs:

* windowed zip counts on the record time (update, append and complete modes,
  and a live catalog table), or on the payload's own hit time;
* a landing zone: every record's ``hittime``, ``zip`` and ``day`` as Parquet
  partitioned by zip and day, exactly once, and the usual reads of it;
* a quarantine listing of records that cannot give a zip or a day;
* producer retries per Kafka partition and hour.

The stored topic dump stands in for the broker: it is read as a file stream
with Kafka's record schema (``tidemark.sources.kafka.read_kafka`` reads the
real topic and gives the same columns).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.payload import decode_payload, fields_of, json_fields, parsed_object
from tidemark.functions.times import parse_event_time, utc_day
from tidemark.operators.joins import interval_join
from tidemark.operators.windows import windowed_count
from tidemark.schemas import KAFKA_RECORDS, LANDED_HITS, PREFIX_LANDED_HITS
from tidemark.session import duration_text, run_folder
from tidemark.sources.arrival import stream_by_arrival
from tidemark.sources.files import read_output, stored_stream, stored_table
from tidemark.streaming.changes import read_latest, to_changes
from tidemark.streaming.runner import drain
from tidemark.streaming.sinks import (
    read_snapshot,
    to_live_table,
    to_parquet,
    to_snapshots,
)

TOPIC = "web_hits"
HIT_FIELDS = ("zip", "hittime")


def topic_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records of one topic."""
    return records.where(F.col("topic") == F.lit(topic))


def with_hit_fields(records: DataFrame, day: bool = False, validity: str | None = None) -> DataFrame:
    """Records plus ``zip`` and ``hittime`` (and ``day``) from their payload;
    with ``validity``, also a column of that name telling whether the payload
    is one complete JSON object."""
    payload = decode_payload("value")
    # Spark keeps filters and fields above an explode, so that none repeats the parsing.
    out = records.select("*", F.explode(F.array(parsed_object(payload, HIT_FIELDS))).alias("__parsed"))
    hit = fields_of(F.col("__parsed"), payload, HIT_FIELDS, validity)
    out = out.withColumns({n: hit[n] for n in [*HIT_FIELDS, *filter(None, [validity])]}).drop("__parsed")
    if day:
        out = out.withColumn("day", utc_day(parse_event_time("hittime")))
    return out


def with_zip(records: DataFrame) -> DataFrame:
    """All record columns plus ``zip`` from the payload."""
    return records.withColumn("zip", json_fields(decode_payload("value"), ["zip"])["zip"])


#: Longest zip, in bytes, that names a folder. Escaping can triple it.
FOLDER_BYTES = 80
#: Neighbouring offsets whose hits share a file, where they share a folder.
FILE_OFFSETS = 200_000


def landing_rows(records: DataFrame) -> DataFrame:
    """``hittime, exact_zip, zip, day`` for each record, which is what the landing
    zone stores, with the record's ``partition`` and ``offset``. A zip that can't name a folder, empty or very long, is kept as
    ``exact_zip`` in the folder of records without a zip."""
    fits = F.octet_length("zip").between(1, FOLDER_BYTES)
    return with_hit_fields(records, day=True).select(
        "hittime",
        F.when(~fits, F.col("zip")).alias("exact_zip"),
        F.when(fits, F.col("zip")).alias("zip"),
        "day",
        "partition",
        "offset",
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Records that cannot give a zip or a day, with the first failing check.

    Checks, in order: ``null_payload`` (value NULL or empty), ``bad_json`` (not
    one complete JSON object), ``no_zip``, ``no_day``. Passing records are
    left out.
    """
    payload = decode_payload("value")
    hit = with_hit_fields(records.withColumn("payload", payload), day=True, validity="__whole")
    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == F.lit("")), F.lit("null_payload"))
        .when(~F.col("__whole"), F.lit("bad_json"))
        .when(F.col("zip").isNull(), F.lit("no_zip"))
        .when(F.col("day").isNull(), F.lit("no_day"))
    )
    return (
        hit.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "payload", "reason")
    )


def hit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic dump read as a stream with Kafka's record schema."""
    return topic_records(stored_stream(spark, tables_dir, "hit_records", KAFKA_RECORDS))


def hits_by_arrival(
    spark: SparkSession, tables_dir: str, run: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run a stream over the stored topic dump in the order of its record times."""
    stream_by_arrival(spark, tables_dir, {"hit_records": KAFKA_RECORDS}, f"{run}/feed",
                      lambda records: start(topic_records(records)), order="timestamp")


def hit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic dump as a batch table of the topic's records."""
    return topic_records(stored_table(spark, tables_dir, "hit_records", KAFKA_RECORDS))


def zip_counts(
    records: DataFrame,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    time_col: str = "timestamp",
    delay: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Records per zip in event-time windows of ``time_col`` (the record time
    by default)."""
    hits = with_zip(records)
    if delay is not None:
        hits = hits.withWatermark(time_col, duration_text(delay))
    return windowed_count(hits, time_col, ["zip"], size, slide, ordered=ordered)


def start_landing(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land ``hittime`` under ``zip=.../day=...`` folders, exactly once per
    record. Returns the running query.

    Most of the many folders get a few hits, which go to one file. Only folders with
    hits from distant offsets are split over several.
    """
    stretch = F.floor(F.col("offset") / FILE_OFFSETS)
    rows = landing_rows(records).withColumn("stretch", stretch).drop("partition", "offset")
    return to_parquet(rows, path, checkpoint, partition_by=["zip", "day"], trigger=trigger, spread_by=["stretch"])


def start_prefix_landing(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, files_per_folder: int = 4
) -> StreamingQuery:
    """Land ``hittime`` and ``zip`` under ``zip_prefix=.../day=...`` folders, exactly once
    per record. Returns the running query.

    The prefix is the first digit in the zip, so a day has at most eleven folders
    however dirty the zips are, and the files keep each zip as it came. A
    micro-batch writes up to ``files_per_folder`` files to each.
    """
    prefix = F.nullif(F.regexp_extract("zip", "[0-9]", 0), F.lit(""))
    rows = with_hit_fields(records, day=True).select(
        "hittime", "zip", prefix.alias("zip_prefix"), "day", "partition", "offset"
    )
    return to_parquet(
        rows, path, checkpoint, ["zip_prefix", "day"], files_per_folder, trigger,
        spread_by=["partition", "offset"],
    )


def open_prefix_landing(spark: SparkSession, path: str, view: str = "landed_hits") -> DataFrame:
    """An existing folder of ``start_prefix_landing``, also open to SQL as ``view``.
    Only committed files are seen. A missing folder raises Spark's error with its path."""
    landed = read_output(spark, path, PREFIX_LANDED_HITS)
    landed.createOrReplaceTempView(view)
    return landed


def daily_hits(landed: DataFrame) -> DataFrame:
    """Hits per day of a landing folder, with the number of distinct zips, and the zip
    with most hits (the first in code point order among equals) and its hits."""
    per_zip = landed.groupBy("day", "zip").agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-hits, zip) has the most hits and then the first zip.
    top = F.min(F.when(F.col("zip").isNotNull(), F.struct((-F.col("n")).alias("n"), "zip")))
    return per_zip.groupBy("day").agg(
        F.sum("n").alias("hits"), F.count("zip").alias("zips"), top.alias("top")
    ).select("day", "hits", "zips", F.col("top.zip").alias("topZip"),
             F.coalesce(-F.col("top.n"), F.lit(0)).alias("topZipHits"))


def start_landing_with_quarantine(
    records: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the landing job and, next to it, the quarantine listing of
    records that cannot give a zip or a day. Each has its own checkpoint and
    lands exactly once; the landing keeps every record flowing, whatever the
    quarantine finds. Returns both running queries."""
    landing = start_landing(records, landing_path, f"{checkpoint_root}/landing", trigger)
    listing = to_parquet(
        quarantine_rows(records), quarantine_path, f"{checkpoint_root}/quarantine", trigger=trigger
    )
    return landing, listing


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landed hits, with zip and day read as text (leading zeros kept)."""
    hits = read_output(spark, path, LANDED_HITS)
    return hits.select("hittime", F.coalesce("exact_zip", "zip").alias("zip"), "day")


def hits_per_zip_day(spark: SparkSession, path: str) -> DataFrame:
    """Hits per zip and day in an existing landing folder."""
    return read_landing(spark, path).groupBy("zip", "day").agg(F.count(F.lit(1)).alias("hits"))


def hits_of_zip_day(spark: SparkSession, path: str, zip_code: str, day: str) -> DataFrame:
    """Hits of one zip on one day in an existing landing folder. Only the one
    partition folder is listed and read."""
    hits = read_output(spark, path, LANDED_HITS)
    fits = 1 <= len(zip_code.encode()) <= FOLDER_BYTES
    same = F.col("zip" if fits else "exact_zip") == F.lit(zip_code)
    where = same if fits else F.col("zip").isNull() & same
    return hits.where(where & (F.col("day") == F.lit(day))).select(
        "hittime", F.coalesce("exact_zip", "zip").alias("zip"), "day"
    )


def start_zip_counts(
    records: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    delay: str | None = None,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count records per zip and window into ``path``; returns the running query.

    ``update`` writes changed groups (``read_latest``), ``complete`` the whole table
    each time (``read_snapshot``), and ``append`` each window once it is final, which
    takes a lateness allowance ``delay``.
    """
    sinks = {"update": partial(to_changes, keys=["window", "zip"]), "complete": to_snapshots, "append": to_parquet}
    if mode not in sinks:
        raise ValueError(f"unknown output mode {mode!r}; use one of {', '.join(sinks)}")
    if mode == "append" and delay is None:
        raise ValueError("append mode needs a lateness allowance (delay)")
    return sinks[mode](zip_counts(records, size, slide, delay=delay), path, checkpoint, trigger=trigger)


def _run(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


def kafka_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic exactly once, as delivered by the stream."""
    run = _run(spark, "kafka_records")
    drain(to_parquet(hit_stream(spark, tables_dir), f"{run}/records", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/records", KAFKA_RECORDS)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload bytes as UTF-8 text."""
    return stored_table(spark, tables_dir, "hit_records").select(
        "partition", "offset", decode_payload("value").alias("payload")
    )


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``zip`` and ``hittime`` of each record's payload as text."""
    return with_hit_fields(stored_table(spark, tables_dir, "hit_records")).select(
        "partition", "offset", "zip", "hittime"
    )


def day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's raw ``hittime`` and its UTC day, NULL when unreadable."""
    return with_hit_fields(stored_table(spark, tables_dir, "hit_records"), day=True).select(
        "partition", "offset", "hittime", "day"
    )


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All record columns plus the payload's zip."""
    return with_zip(stored_table(spark, tables_dir, "hit_records"))


def zip_hit_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per zip in 10 s windows sliding by 5 s of record time, emitted
    in update mode; returns the last value of every group."""
    run = _run(spark, "zip_hit_window_counts")
    hits_by_arrival(spark, tables_dir, run, lambda hits: start_zip_counts(hits, f"{run}/changes", f"{run}/checkpoint"))
    return read_latest(spark, f"{run}/changes", ["window", "zip"])


def zip_hit_window_counts_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``zip_hit_window_counts`` with a 10 s lateness allowance, each window
    emitted once when final (append mode)."""
    run = _run(spark, "zip_hit_window_counts_append")
    hits_by_arrival(spark, tables_dir, run, lambda hits: start_zip_counts(
        hits, f"{run}/counts", f"{run}/checkpoint", "append", "10 seconds"))
    return read_output(spark, f"{run}/counts")


def zip_hit_counts_by_hittime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per zip in 10 s windows sliding by 5 s of the payload's own hit
    time, final windows only under a 10 s allowance; records without a
    readable hit time are left out."""
    run = _run(spark, "zip_hit_counts_by_hittime")
    hits = (
        with_hit_fields(hit_stream(spark, tables_dir))
        .withColumn("hitTime", parse_event_time("hittime"))
        .where(F.col("hitTime").isNotNull())
        .withWatermark("hitTime", "10 seconds")
    )
    counts = windowed_count(hits, "hitTime", ["zip"], "10 seconds", "5 seconds")
    drain(to_parquet(counts, f"{run}/counts", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/counts")


def sorted_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per zip in 10 s tumbling windows of record time, the whole
    result re-emitted ordered by window on each trigger (complete mode)."""
    run = _run(spark, "sorted_windows")
    counts = zip_counts(hit_stream(spark, tables_dir), slide=None, ordered=True)
    drain(to_snapshots(counts, f"{run}/snapshots", f"{run}/checkpoint"))
    return read_snapshot(spark, f"{run}/snapshots").orderBy("window")


def live_table_sql(
    spark: SparkSession, tables_dir: str, database: str | None = None
) -> DataFrame:
    """Keep the tumbling zip counts in the catalog table ``zip_hits_live``,
    replaced atomically on each trigger, and return ``SELECT *`` on it.

    Without ``database`` the table is published in a new database of this
    run, kept under the shared checkpoint folder.
    """
    run = _run(spark, "live_table_sql")
    if database is None:
        database = f"tidemark_{uuid.uuid4().hex[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run}/catalog'")
    table = f"{database}.zip_hits_live"
    counts = zip_counts(hit_stream(spark, tables_dir), slide=None)
    drain(to_live_table(counts, table, f"{run}/versions", f"{run}/checkpoint"))
    return spark.sql(f"SELECT * FROM {table}")


def _landed(spark: SparkSession, tables_dir: str) -> str:
    """Land every record of the stored topic in a new folder."""
    run = _run(spark, "hit_landing")
    drain(start_landing(hit_stream(spark, tables_dir), f"{run}/hits", f"{run}/checkpoint"))
    return f"{run}/hits"


def hit_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record's hittime, zip and day as Parquet partitioned by zip
    and day, and read the committed folder back."""
    return read_landing(spark, _landed(spark, tables_dir))


def landed_hits_per_zip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per zip and day counted over the landing folder."""
    return hits_per_zip_day(spark, _landed(spark, tables_dir))


def landed_hits_one_partition(
    spark: SparkSession, tables_dir: str, zip_code: str = "04410", day: str = "2024-04-03"
) -> DataFrame:
    """Landed hits of one zip on one day."""
    return hits_of_zip_day(spark, _landed(spark, tables_dir), zip_code, day)


def hit_landing_by_zip_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record's hittime and exact zip as Parquet partitioned by the
    zip's first digit and day, and read the committed folder back."""
    run = _run(spark, "hit_landing_by_zip_prefix")
    drain(start_prefix_landing(hit_stream(spark, tables_dir), f"{run}/hits", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/hits", PREFIX_LANDED_HITS)


def zip_counts_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final zip counts of ``start_zip_counts`` in each output mode, append under a
    10 s lateness allowance. Shows that the modes agree on every final window."""
    run = _run(spark, "zip_counts_by_mode")
    runs = {
        mode: start_zip_counts(hit_stream(spark, tables_dir), f"{run}/{mode}", f"{run}/checkpoint-{mode}",
                               mode, "10 seconds" if mode == "append" else None)
        for mode in ("update", "complete", "append")
    }
    for query in runs.values():
        drain(query)
    results = {
        "update": read_latest(spark, f"{run}/update", ["window", "zip"]),
        "complete": read_snapshot(spark, f"{run}/complete"),
        "append": read_output(spark, f"{run}/append"),
    }
    update, complete, append = (
        counts.select(F.lit(mode).alias("mode"), "window", "zip", "count") for mode, counts in results.items()
    )
    return update.unionByName(complete).unionByName(append)


def hit_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload cannot give a zip or a day, with the first reason.

    Runs as its own stream over the topic next to the landing job, which keeps
    landing every record; the listing lands exactly once in its own folder.
    """
    run = _run(spark, "hit_quarantine")
    bad = quarantine_rows(hit_stream(spark, tables_dir))
    drain(to_parquet(bad, f"{run}/quarantine", f"{run}/checkpoint"))
    return read_output(spark, f"{run}/quarantine")


# Oracles for DuckDB over the stored tables. The zip is read the way the
# payload parser reads it: text as is, numbers and objects as JSON text.
_VALID_SQL = (
    "CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
    "THEN decode(value)::JSON END"
)


def _field_sql(name: str) -> str:
    j = f"(CASE WHEN json_type({_VALID_SQL}) = 'OBJECT' THEN {_VALID_SQL} END)"
    return (
        f"CASE json_type({j}, '$.{name}') "
        f"WHEN 'VARCHAR' THEN json_extract_string({j}, '$.{name}') "
        f"WHEN 'NULL' THEN NULL "
        f"ELSE json_extract({j}, '$.{name}')::VARCHAR END"
    )


_ZIP_SQL = _field_sql("zip")
_HITTIME_SQL = _field_sql("hittime")

DECODE_PAYLOAD_SQL = """
SELECT "partition", "offset", decode(value) AS payload FROM hit_records
"""

JSON_EXTRACT_SQL = f"""
SELECT "partition", "offset", {_ZIP_SQL} AS zip, {_HITTIME_SQL} AS hittime
FROM hit_records
"""

# The readable time forms, converted to UTC; the day is its calendar date.
def _hit_ts_sql(h: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({h}, "
        r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') "
        rf"THEN try_cast(CASE WHEN regexp_matches({h}, '(Z|[+-]\d{{2}}:\d{{2}})$') "
        rf"THEN {h} ELSE {h} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _hit_day_sql(h: str) -> str:
    return f"strftime(timezone('UTC', {_hit_ts_sql(h)}), '%Y-%m-%d')"


DAY_BUCKET_SQL = f"""
SELECT "partition", "offset", h AS hittime, {_hit_day_sql('h')} AS day
FROM (SELECT "partition", "offset", {_HITTIME_SQL} AS h FROM hit_records)
"""

LANDED_HITS_PER_ZIP_DAY_SQL = f"""
SELECT zip, day, count(*) AS hits FROM (
  SELECT {_ZIP_SQL} AS zip, {_hit_day_sql('h')} AS day
  FROM (SELECT *, {_HITTIME_SQL} AS h FROM hit_records WHERE topic = 'web_hits')
) GROUP BY ALL
"""

ZIP_HIT_WINDOW_COUNTS_SQL = f"""
SELECT {{'start': to_timestamp((epoch_us("timestamp") // 5000000 - k) * 5),
         'end': to_timestamp((epoch_us("timestamp") // 5000000 - k) * 5 + 10)}} AS window,
       {_ZIP_SQL} AS zip, count(*) AS count
FROM hit_records, range(2) r(k)
WHERE topic = 'web_hits'
GROUP BY ALL
"""

_SLIDING = """{{'start': to_timestamp(s), 'end': to_timestamp(s + 10)}} AS window"""

ZIP_HIT_WINDOW_COUNTS_APPEND_SQL = f"""
SELECT {_SLIDING.format()} , zip, count(*) AS count
FROM (SELECT (epoch_us("timestamp") // 5000000 - k) * 5 AS s, {_ZIP_SQL} AS zip
      FROM hit_records, range(2) r(k) WHERE topic = 'web_hits')
WHERE (s + 10) * 1000 <= (SELECT epoch_ms(max("timestamp")) - 10000 FROM hit_records
                          WHERE topic = 'web_hits')
GROUP BY ALL
"""

ZIP_HIT_COUNTS_BY_HITTIME_SQL = f"""
WITH hits AS (
  SELECT {_ZIP_SQL} AS zip, {_hit_ts_sql(_HITTIME_SQL)} AS t
  FROM hit_records WHERE topic = 'web_hits'
)
SELECT {_SLIDING.format()}, zip, count(*) AS count
FROM (SELECT (epoch_us(t) // 5000000 - k) * 5 AS s, zip FROM hits, range(2) r(k)
      WHERE t IS NOT NULL)
WHERE (s + 10) * 1000 <= (SELECT epoch_ms(max(t)) - 10000 FROM hits)
GROUP BY ALL
"""

TUMBLING_ZIP_COUNTS_SQL = f"""
SELECT {{'start': to_timestamp(epoch_us("timestamp") // 10000000 * 10),
         'end': to_timestamp(epoch_us("timestamp") // 10000000 * 10 + 10)}} AS window,
       {_ZIP_SQL} AS zip, count(*) AS count
FROM hit_records WHERE topic = 'web_hits' GROUP BY ALL
"""

KAFKA_RECORDS_SQL = "SELECT * FROM hit_records WHERE topic = 'web_hits'"

DERIVE_COLUMN_SQL = f"SELECT *, {_ZIP_SQL} AS zip FROM hit_records"

LANDED_HITS_SQL = f"""
SELECT h AS hittime, {_ZIP_SQL} AS zip, {_hit_day_sql('h')} AS day
FROM (SELECT *, {_HITTIME_SQL} AS h FROM hit_records WHERE topic = 'web_hits')
"""

HIT_LANDING_BY_ZIP_PREFIX_SQL = f"""
SELECT hittime, zip, nullif(regexp_extract(zip, '[0-9]'), '') AS zip_prefix, day FROM ({LANDED_HITS_SQL})
"""

DAILY_HITS_SQL = f"""
SELECT day, sum(n)::BIGINT AS hits, count(zip) AS zips,
       first(zip ORDER BY n DESC, zip) FILTER (WHERE zip IS NOT NULL) AS topZip,
       coalesce(max(n) FILTER (WHERE zip IS NOT NULL), 0) AS topZipHits
FROM (SELECT day, zip, count(*) AS n FROM ({LANDED_HITS_SQL}) GROUP BY ALL) GROUP BY day
"""

ZIP_COUNTS_BY_MODE_SQL = f"""
SELECT 'update' AS mode, * FROM ({ZIP_HIT_WINDOW_COUNTS_SQL})
UNION ALL SELECT 'complete', * FROM ({ZIP_HIT_WINDOW_COUNTS_SQL})
UNION ALL SELECT 'append', * FROM ({ZIP_HIT_WINDOW_COUNTS_APPEND_SQL})
"""

LANDED_HITS_ONE_PARTITION_SQL = f"""
SELECT * FROM ({LANDED_HITS_SQL}) WHERE zip = '04410' AND day = '2024-04-03'
"""

# First failing check per record: empty payload, not one complete JSON object,
# no zip, no readable day.
HIT_QUARANTINE_SQL = f"""
SELECT "partition", "offset", payload, reason FROM (
  SELECT "partition", "offset", decode(value) AS payload,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_payload'
         WHEN NOT (json_valid(decode(value)) AND ltrim(decode(value), ' ') LIKE '{{%'
                   AND rtrim(decode(value), ' ') LIKE '%}}') THEN 'bad_json'
         WHEN {_ZIP_SQL} IS NULL THEN 'no_zip'
         WHEN {_hit_day_sql(_HITTIME_SQL)} IS NULL THEN 'no_day'
    END AS reason
  FROM hit_records WHERE topic = 'web_hits'
) WHERE reason IS NOT NULL
"""


def hit_retry_duplicates(
    spark: SparkSession, tables_dir: str, within: str = "50 milliseconds"
) -> DataFrame:
    """Records and producer retries per Kafka partition and hour of record time.

    A retry is a record whose key and payload equal those of another record
    produced no more than ``within`` before it (or at the same time with a
    smaller partition and offset). Found by an interval self-join on a hash of
    key and payload, checked exactly afterwards; the join's time buckets keep
    a hot key from landing in one task. Sizes the deduplication a consumer
    needs. Tombstones (NULL payloads) are never retries.
    """
    records = hit_table(spark, tables_dir).select("key", "value", "partition", "offset", "timestamp")
    sig = F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(), F.col("value"))
    with_sig = records.where(F.col("value").isNotNull()).withColumn("sig", sig)
    first = with_sig.select(*[F.col(c).alias(f"a_{c}") for c in with_sig.columns])
    later = with_sig.select(*[F.col(c).alias(f"b_{c}") for c in with_sig.columns])
    pairs = interval_join(first, later, "a_sig", "b_sig", "a_timestamp", "b_timestamp", within)
    earlier = (F.col("a_timestamp") < F.col("b_timestamp")) | (
        (F.col("a_timestamp") == F.col("b_timestamp"))
        & (
            (F.col("a_partition") < F.col("b_partition"))
            | ((F.col("a_partition") == F.col("b_partition")) & (F.col("a_offset") < F.col("b_offset")))
        )
    )
    retries = (
        pairs.where(F.col("a_key").eqNullSafe(F.col("b_key")) & (F.col("a_value") == F.col("b_value")) & earlier)
        .select(
            F.col("b_partition").alias("partition"),
            F.col("b_offset").alias("offset"),
            F.col("b_timestamp").alias("timestamp"),
        )
        .dropDuplicates(["partition", "offset"])
    )
    hour = F.window("timestamp", "1 hour")
    tagged = records.select("partition", hour.alias("w"), F.lit(1).alias("r"), F.lit(0).alias("d")).unionByName(
        retries.select("partition", hour.alias("w"), F.lit(0).alias("r"), F.lit(1).alias("d"))
    )
    return tagged.groupBy("partition", "w").agg(
        F.sum("r").cast("bigint").alias("records"), F.sum("d").cast("bigint").alias("retries")
    ).select("partition", F.col("w.start").alias("hourStart"), "records", "retries")


HIT_RETRY_DUPLICATES_SQL = """
WITH r AS (
  SELECT "partition" AS p, "offset" AS o, key, value, "timestamp" AS t
  FROM hit_records WHERE topic = 'web_hits'
), retries AS (
  SELECT DISTINCT b.p, b.o, b.t
  FROM r a JOIN r b
    ON a.key IS NOT DISTINCT FROM b.key AND a.value = b.value
   AND b.t >= a.t AND b.t <= a.t + INTERVAL 50 MILLISECOND
   AND (a.t < b.t OR (a.t = b.t AND (a.p < b.p OR (a.p = b.p AND a.o < b.o))))
), tagged AS (
  SELECT p, t, 1 AS rec, 0 AS dup FROM r
  UNION ALL
  SELECT p, t, 0, 1 FROM retries
)
SELECT p AS "partition", to_timestamp(epoch_us(t) // 3600000000 * 3600) AS hourStart,
       sum(rec) AS records, sum(dup) AS retries
FROM tagged GROUP BY ALL
"""
