"""Click attribution: match ad clicks to the impressions of their ad shortly before.

A click on ad ``a`` at time ``c`` is attributed to every impression of ``a``
shown at ``t`` with ``t <= c <= t + within`` (10 s by default, both bounds
inclusive). Clicks with a NULL or non-positive ad id are invalid and dropped
first. Every matching pair of input rows is a result row: two clicks give two
rows, repeated rows give repeated pairs, and there is no first-click ranking.

The streaming jobs read both feeds as event streams with a lateness allowance
on each event time. The join keeps its state bounded: once the watermark has
passed ``t + within`` an impression can gain no more clicks and is dropped from
state (in the outer form it is emitted once with empty click columns first).
The batch backfills run the same join over whole tables with no lateness
cut-off. Both use the time-bucketed interval join of
``tidemark.operators.joins``, which splits a hot ad over many tasks.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tidemark.functions.sampling import keyed_sample, random_sample
from tidemark.functions.times import utc_day
from tidemark.operators.joins import interval_join
from tidemark.schemas import ATTRIBUTION, CLICKS, IMPRESSIONS
from tidemark.session import duration_text, duration_us, interval, run_folder
from tidemark.sources.arrival import stream_by_arrival
from tidemark.sources.files import read_output, stored_stream, stored_table
from tidemark.streaming.jdbc import JdbcTarget, to_jdbc
from tidemark.streaming.repair import Repaired, read_repaired, repair
from tidemark.streaming.sinks import to_parquet, to_table

Duration = str | int | float | timedelta

SINKS = ("parquet", "table", "jdbc")

#: The two feeds and their schemas.
FEEDS = {"ad_impressions": IMPRESSIONS, "ad_clicks": CLICKS}

IMPRESSION_COLUMNS = ["impressionId", "impressionAdId", "impressionTime"]
CLICK_COLUMNS = ["clickId", "clickAdId", "clickTime"]

# Pairs of the batch backfill, for DuckDB over the stored tables.
CLICK_ATTRIBUTION_PAIRS_SQL = """
SELECT i.impressionId, i.impressionAdId, i.impressionTime,
       c.clickId, c.clickAdId, c.clickTime
FROM ad_impressions i
JOIN ad_clicks c
  ON c.clickAdId = i.impressionAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 10 SECOND
WHERE c.clickAdId > 0
"""

# Outer backfill: every impression with its clicks, or once with NULL clicks.
CLICK_ATTRIBUTION_OUTER_PAIRS_SQL = """
SELECT i.impressionId, i.impressionAdId, i.impressionTime,
       c.clickId, c.clickAdId, c.clickTime
FROM ad_impressions i
LEFT JOIN (SELECT * FROM ad_clicks WHERE clickAdId > 0) c
  ON c.clickAdId = i.impressionAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 10 SECOND
"""

# The outer stream once all input is read: pairs, plus unmatched impressions
# the final watermark has released (impressionTime <= W - 10 s - 1 ms, W being
# the smaller of both feeds' latest event times in whole ms minus 10 s).
CLICK_ATTRIBUTION_OUTER_STREAM_SQL = """
WITH c AS (SELECT * FROM ad_clicks WHERE clickAdId > 0),
w AS (
  SELECT least((SELECT epoch_ms(max(impressionTime)) FROM ad_impressions),
               (SELECT epoch_ms(max(clickTime)) FROM c)) - 10000 AS wm
)
SELECT i.impressionId, i.impressionAdId, i.impressionTime,
       c.clickId, c.clickAdId, c.clickTime
FROM ad_impressions i
LEFT JOIN c
  ON c.clickAdId = i.impressionAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 10 SECOND
CROSS JOIN w
WHERE c.clickId IS NOT NULL
   OR epoch_us(i.impressionTime) <= (w.wm - 10000 - 1) * 1000
"""

UNCLICKED_IMPRESSIONS_SQL = f"""
SELECT impressionId, impressionAdId, impressionTime
FROM ({CLICK_ATTRIBUTION_OUTER_STREAM_SQL})
WHERE clickId IS NULL
"""

# Impressions and attributed clicks per ad and hour of impression time.
ATTRIBUTED_CLICKS_PER_AD_HOUR_SQL = f"""
WITH imp AS (
  SELECT time_bucket(INTERVAL 1 HOUR, impressionTime::TIMESTAMP) AS windowStart,
         impressionAdId, count(*) AS impressions
  FROM ad_impressions GROUP BY ALL
), clk AS (
  SELECT time_bucket(INTERVAL 1 HOUR, impressionTime::TIMESTAMP) AS windowStart,
         impressionAdId, count(*) AS clicks
  FROM ({CLICK_ATTRIBUTION_PAIRS_SQL}) GROUP BY ALL
)
SELECT imp.windowStart, imp.windowStart + INTERVAL 1 HOUR AS windowEnd,
       imp.impressionAdId, imp.impressions, coalesce(clk.clicks, 0) AS clicks
FROM imp LEFT JOIN clk
  ON imp.windowStart = clk.windowStart
 AND imp.impressionAdId IS NOT DISTINCT FROM clk.impressionAdId
"""


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a positive ad id; NULL, zero and negative ids are left by an
    upstream offset and match nothing."""
    return clicks.where(F.col("clickAdId") > 0)


def with_heartbeats(clicks: DataFrame, impressions: DataFrame, behind: Duration) -> DataFrame:
    """A click stream that moves on in time while no clicks come: each impression adds a
    row without a click, dated ``behind`` before it. Such rows have no ad, so they match
    nothing and are dropped before the join's shuffle."""
    at = F.col("impressionTime") - interval(behind)
    none = [F.lit(None).cast(clicks.schema[c].dataType).alias(c) for c in ("clickId", "clickAdId")]
    return clicks.select(*CLICK_COLUMNS).union(impressions.select(*none, at.alias("clickTime")))


def attribute_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    within: Duration = "10 seconds",
    delay: Duration | None = "10 seconds",
    keep_unclicked: bool = False,
    drop_invalid: bool = True,
    silence: Duration | None = None,
) -> DataFrame:
    """Impression-click pairs, as ``impressionId, impressionAdId,
    impressionTime, clickId, clickAdId, clickTime``.

    Works on batch tables and on streams. On streams ``delay`` is the lateness
    allowance on both event times; it bounds the join state and, with
    ``keep_unclicked``, decides when an impression without a click is final and
    emitted with NULL click columns. Batch input ignores the allowance.

    The slower feed holds back both. With ``silence``, clicks hold back impressions by no
    more than that, so results and state go on while the click feed is down. Clicks
    that come more than ``silence`` behind the latest impression are then late.
    """
    imp = impressions.select(*IMPRESSION_COLUMNS)
    clk = valid_clicks(clicks) if drop_invalid else clicks
    clk = clk.select(*CLICK_COLUMNS)
    if delay is not None:
        if silence is not None:
            if duration_us(silence) < duration_us(delay):
                raise ValueError("silence must not be shorter than delay")
            behind = timedelta(microseconds=duration_us(silence) - duration_us(delay))
            clk = with_heartbeats(clk, impressions, behind)
        imp = imp.withWatermark("impressionTime", duration_text(delay))
        clk = clk.withWatermark("clickTime", duration_text(delay))
    how = "left_outer" if keep_unclicked else "inner"
    return interval_join(
        imp, clk, "impressionAdId", "clickAdId", "impressionTime", "clickTime", within, how
    )


def start_attribution(
    impressions: DataFrame,
    clicks: DataFrame,
    checkpoint: str,
    sink: str = "parquet",
    path: str | None = None,
    table: str | None = None,
    target: JdbcTarget | None = None,
    join: str = "inner",
    within: Duration = "10 seconds",
    delay: Duration = "10 seconds",
    trigger: dict | None = None,
    drop_invalid: bool = True,
    silence: Duration | None = None,
) -> StreamingQuery:
    """Start the attribution stream into a sink and return the running query.

    ``sink`` is ``"parquet"`` (needs ``path``), ``"table"`` (needs ``table``)
    or ``"jdbc"`` (needs ``target``); ``join`` is ``"inner"`` or
    ``"left_outer"``. Unknown names are rejected before anything starts. Give
    each job its own checkpoint: inner and outer runs never share one. ``silence``
    is how long impressions wait for a click feed that is down.
    """
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; use one of {', '.join(SINKS)}")
    if join not in ("inner", "left_outer"):
        raise ValueError(f"unknown join {join!r}; use 'inner' or 'left_outer'")
    pairs = attribute_clicks(
        impressions, clicks, within, delay, join == "left_outer", drop_invalid, silence
    )
    if sink == "parquet":
        if not path:
            raise ValueError("the parquet sink needs a path")
        return to_parquet(pairs, path, checkpoint, trigger=trigger)
    if sink == "table":
        if not table:
            raise ValueError("the table sink needs a table name")
        return to_table(pairs, table, checkpoint, trigger=trigger)
    if target is None:
        raise ValueError("the jdbc sink needs a target")
    return to_jdbc(pairs, target, checkpoint, trigger=trigger)


def impression_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored impressions read as an event stream."""
    return stored_stream(spark, tables_dir, "ad_impressions", IMPRESSIONS)


def click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clicks read as an event stream."""
    return stored_stream(spark, tables_dir, "ad_clicks", CLICKS)


def _landed_attribution(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    join: str,
    within: Duration = "10 seconds",
    drop_invalid: bool = True,
    sample_percent: float | None = None,
) -> DataFrame:
    run = run_folder(spark, job)

    def start(impressions: DataFrame, clicks: DataFrame) -> StreamingQuery:
        if sample_percent is not None:
            clicks = clicks.where(random_sample(sample_percent))
        return start_attribution(impressions, clicks, f"{run}/checkpoint", path=f"{run}/pairs", join=join,
                                 within=within, drop_invalid=drop_invalid)

    stream_by_arrival(spark, tables_dir, FEEDS, f"{run}/feeds", start)
    return read_output(spark, f"{run}/pairs", ATTRIBUTION)


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream impressions and clicks, land matched pairs as checkpointed
    Parquet, and read the committed folder back."""
    return _landed_attribution(spark, tables_dir, "click_attribution", "inner")


def click_attribution_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``click_attribution``, also landing each impression that got no
    click once the watermark shows none can still arrive."""
    return _landed_attribution(spark, tables_dir, "click_attribution_outer", "left_outer")


def unclicked_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions the outer attribution stream finalized without a click."""
    landed = click_attribution_outer(spark, tables_dir)
    return landed.where(F.col("clickId").isNull()).select(*IMPRESSION_COLUMNS)


def sampled_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution of a random 10 percent sample of clicks: each click is kept
    independently before the join, and a kept click gets all its pairs."""
    return _landed_attribution(
        spark, tables_dir, "sampled_click_attribution", "inner", sample_percent=10
    )


def interval_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-stream inner interval join with a 1 minute bound and no filter."""
    return _landed_attribution(
        spark, tables_dir, "interval_join_inner", "inner", "1 minute", drop_invalid=False
    )


def interval_join_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-stream left outer interval join with a 1 minute bound and no
    filter: pairs plus impressions released unmatched by the watermark."""
    return _landed_attribution(
        spark, tables_dir, "interval_join_left_outer", "left_outer", "1 minute",
        drop_invalid=False,
    )


def click_attribution_batch(
    spark: SparkSession, tables_dir: str, within: Duration = "10 seconds"
) -> DataFrame:
    """Backfill over the whole stored tables, with no lateness cut-off."""
    return attribute_clicks(
        stored_table(spark, tables_dir, "ad_impressions"),
        stored_table(spark, tables_dir, "ad_clicks"),
        within,
        delay=None,
    )


def click_attribution_outer_batch(
    spark: SparkSession, tables_dir: str, within: Duration = "10 seconds"
) -> DataFrame:
    """Outer backfill: every impression with its clicks, or once with NULL
    click columns when it has none."""
    return attribute_clicks(
        stored_table(spark, tables_dir, "ad_impressions"),
        stored_table(spark, tables_dir, "ad_clicks"),
        within,
        delay=None,
        keep_unclicked=True,
    )


def repair_attribution(spark: SparkSession, path: str, impressions: DataFrame, clicks: DataFrame,
                       within: Duration = "10 seconds") -> Repaired:
    """Bring a folder that the outer attribution stream landed to what a stream
    without any lateness would have given.

    Pairs that late rows missed and impressions still waiting for a click are added,
    and impressions that stand as unclicked although they were clicked are removed.
    ``read_attribution`` then reads the folder as repaired. A second run changes nothing.
    """
    expected = attribute_clicks(impressions, clicks, within, delay=None, keep_unclicked=True)
    return repair(spark, path, expected)


def read_attribution(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder of landed attribution rows, with its newest repair."""
    return read_repaired(spark, path, ATTRIBUTION)


def attribution_late_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the outer attribution of both feeds, repair the folder from the stored
    tables, and read it back."""
    run = run_folder(spark, "attribution_late_repair")
    path = f"{run}/pairs"
    stream_by_arrival(spark, tables_dir, FEEDS, f"{run}/feeds", lambda *feeds: start_attribution(
        *feeds, checkpoint=f"{run}/checkpoint", path=path, join="left_outer"))
    repair_attribution(spark, path, stored_table(spark, tables_dir, "ad_impressions", IMPRESSIONS),
                       stored_table(spark, tables_dir, "ad_clicks", CLICKS))
    return read_attribution(spark, path)


def credit_last_touch(
    impressions: DataFrame, clicks: DataFrame, within: Duration = "10 seconds"
) -> DataFrame:
    """Each valid click once, with the latest impression of its ad in the period
    ``within`` before it, or NULLs. Of equal times the smallest ``impressionId`` wins,
    and redelivered copies count once.

    No pairs are built. Both feeds are read in time order per ad and time bucket,
    carrying the latest impression along. An impression whose period reaches into the
    next bucket stands in both, so a hot ad spreads over many tasks.
    """
    period = duration_us(within)
    bucket = 6 * period
    imp = impressions.where("impressionAdId > 0").dropDuplicates(["impressionId"])
    clk = valid_clicks(clicks).dropDuplicates(["clickId"])
    start = F.unix_micros("impressionTime")
    touches = imp.select(
        F.col("impressionAdId").alias("ad"), start.alias("at"), F.lit(0).alias("kind"),
        F.explode(F.sequence(F.floor(start / bucket), F.floor((start + period) / bucket))).alias("bucket"),
        F.struct("impressionId", "impressionTime").alias("touch"),
        *[F.lit(None).cast(clicks.schema[c].dataType).alias(c) for c in ("clickId", "clickTime")],
    )
    at = F.unix_micros("clickTime")
    credited = clk.select(
        F.col("clickAdId").alias("ad"), at.alias("at"), F.lit(1).alias("kind"), F.floor(at / bucket).alias("bucket"),
        F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"), "clickId", "clickTime",
    )
    # Impressions come before clicks of the same time, the smallest id last.
    so_far = Window.partitionBy("ad", "bucket").orderBy("at", "kind", F.desc("touch.impressionId"))
    latest = F.last("touch", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    rows = touches.unionByName(credited).withColumn("latest", latest).where("kind = 1")
    fits = F.unix_micros("latest.impressionTime") >= F.col("at") - period
    return rows.select(
        "clickId", F.col("ad").alias("clickAdId"), "clickTime",
        F.when(fits, F.col("latest.impressionId")).alias("impressionId"),
        F.when(fits, F.col("latest.impressionTime")).alias("impressionTime"),
    )


def last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid click credited to the latest impression of its ad in the 10 s
    before it, for billing."""
    return credit_last_touch(
        stored_table(spark, tables_dir, "ad_impressions"), stored_table(spark, tables_dir, "ad_clicks")
    )


LAST_TOUCH_ATTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT ON (impressionId) * FROM ad_impressions),
c AS (SELECT DISTINCT ON (clickId) * FROM ad_clicks WHERE clickAdId > 0)
SELECT c.clickId, c.clickAdId, c.clickTime, i.impressionId, i.impressionTime
FROM c LEFT JOIN i
  ON i.impressionAdId = c.clickAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 10 SECOND
QUALIFY row_number() OVER (PARTITION BY c.clickId ORDER BY i.impressionTime DESC NULLS LAST, i.impressionId) = 1
"""


def count_attributed_clicks(
    impressions: DataFrame, clicks: DataFrame, within: Duration = "10 seconds", every: Duration = "1 hour"
) -> DataFrame:
    """Impressions and attributed clicks per ad and window of impression time, as
    ``windowStart, windowEnd, impressionAdId, impressions, clicks``.

    No pairs are built. Clicks of an ad are numbered in time order within stretches of
    time. An impression's clicks are the number reached at the end of its period less
    the number before it. One whose period reaches into the next stretch has its end
    there, so a hot ad spreads over many tasks.
    """
    period = duration_us(within)
    stretch = 6 * period
    own, end = F.floor(F.col("at") / stretch), F.floor((F.col("at") + period) / stretch)

    def event(bucket: Column, at: Column, turn: int, sign: int) -> Column:
        return F.struct(bucket.alias("bucket"), at.alias("at"), F.lit(turn).alias("turn"), F.lit(sign).alias("sign"))

    # Starts come before clicks of the same time, ends after them.
    start, close = event(own, F.col("at"), 0, -1), event(end, F.col("at") + period, 2, 1)
    rest = event(own, (own + 1) * stretch, 2, 1)  # all clicks up to the end of the first stretch
    shown = impressions.select(
        F.col("impressionAdId").alias("ad"), F.unix_micros("impressionTime").alias("at"),
        F.window("impressionTime", duration_text(every)).alias("w")
    ).select("ad", "w", F.explode(F.when(own == end, F.array(start, close)).otherwise(F.array(start, rest, close))).alias("e"))
    at = F.unix_micros("clickTime")
    clicked = valid_clicks(clicks).select(
        F.col("clickAdId").alias("ad"), F.lit(None).cast(shown.schema["w"].dataType).alias("w"),
        event(F.floor(at / stretch), at, 1, 0).alias("e"))
    rows = shown.union(clicked).select("ad", "w", "e.*")
    so_far = Window.partitionBy("ad", "bucket").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum((F.col("turn") == 1).cast("long")).over(so_far)
    return (
        rows.withColumn("reached", reached).where("turn != 1").groupBy("w", "ad")
        .agg(F.count_if(F.col("turn") == 0).alias("impressions"), F.sum(F.col("sign") * F.col("reached")).alias("clicks"))
        .select(F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"),
                F.col("ad").alias("impressionAdId"), "impressions", "clicks"))


def attributed_clicks_per_ad_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and attributed clicks per ad in hourly windows of impression
    time."""
    return count_attributed_clicks(
        stored_table(spark, tables_dir, "ad_impressions"), stored_table(spark, tables_dir, "ad_clicks"))


def estimated_clicks_per_ad_hour(
    spark: SparkSession, tables_dir: str, percent: float = 10
) -> DataFrame:
    """Clicks per ad and hour estimated from a repeatable sample keyed by click
    id, scaled up by ``100 / percent``; the same input always gives the same
    estimates."""
    clicks = valid_clicks(stored_table(spark, tables_dir, "ad_clicks"))
    sampled = clicks.where(keyed_sample("clickId", percent))
    scale = 100 / percent
    return sampled.groupBy(F.window("clickTime", "1 hour").alias("w"), "clickAdId").agg(
        F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("estimatedClicks")
    ).select(F.col("w.start").alias("windowStart"), "clickAdId", "estimatedClicks")


def click_attribution_live_table(
    spark: SparkSession, tables_dir: str, database: str | None = None
) -> DataFrame:
    """Run the attribution stream into the catalog table ``impression_click``,
    which SQL can query during the run, and return ``SELECT *`` on it.

    Without ``database`` the table is published in a new database of this
    run, kept under the shared checkpoint folder.
    """
    run = run_folder(spark, "click_attribution_live_table")
    if database is None:
        database = f"tidemark_{uuid.uuid4().hex[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run}/catalog'")
    table = f"{database}.impression_click"
    stream_by_arrival(spark, tables_dir, FEEDS, f"{run}/feeds", lambda *feeds: start_attribution(
        *feeds, checkpoint=f"{run}/checkpoint", sink="table", table=table))
    return spark.sql(f"SELECT * FROM {table}")


def click_attribution_to_jdbc(
    spark: SparkSession,
    tables_dir: str,
    target: JdbcTarget,
    join: str = "inner",
) -> DataFrame:
    """Run the attribution stream into an existing SQL table, exactly once per
    pair across retries and restarts, and return the table's contents."""
    run = run_folder(spark, f"click_attribution_jdbc_{join}")
    stream_by_arrival(spark, tables_dir, FEEDS, f"{run}/feeds", lambda *feeds: start_attribution(
        *feeds, checkpoint=f"{run}/checkpoint", sink="jdbc", target=target, join=join))
    return target.read(spark)


def attribution_lag_stats(
    spark: SparkSession, tables_dir: str, within: Duration = "10 seconds"
) -> DataFrame:
    """Distribution of click lag after the attributed impression, per ad and
    UTC day of impression: pairs, and min, median, 95th percentile and max lag
    in milliseconds. Watches clock skew and whether the attribution bound
    fits the traffic.

    Quantiles come from a fixed-size sketch (``percentile_approx``), merged
    partially before the shuffle, so a hot ad's day is never collected into
    one list.
    """
    pairs = click_attribution_batch(spark, tables_dir, within)
    lag_ms = (F.unix_micros("clickTime") - F.unix_micros("impressionTime")) / F.lit(1000.0)
    return (
        pairs.select(utc_day("impressionTime").alias("day"), "impressionAdId", lag_ms.alias("lagMs"))
        .groupBy("day", "impressionAdId")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.min("lagMs").alias("minLagMs"),
            F.percentile_approx("lagMs", [0.5, 0.95], 10_000).alias("q"),
            F.max("lagMs").alias("maxLagMs"),
        )
        .select(
            "day",
            "impressionAdId",
            "pairs",
            "minLagMs",
            F.col("q")[0].alias("medianLagMs"),
            F.col("q")[1].alias("p95LagMs"),
            "maxLagMs",
        )
    )


# Exact parts of the lag distribution (the quantiles are sketched).
ATTRIBUTION_LAG_BOUNDS_SQL = f"""
SELECT strftime(timezone('UTC', impressionTime), '%Y-%m-%d') AS day, impressionAdId,
       count(*) AS pairs,
       min((epoch_us(clickTime) - epoch_us(impressionTime)) / 1000.0) AS minLagMs,
       max((epoch_us(clickTime) - epoch_us(impressionTime)) / 1000.0) AS maxLagMs
FROM ({CLICK_ATTRIBUTION_PAIRS_SQL}) GROUP BY ALL
"""


def _arrival_lateness(
    feeds: DataFrame,
    names: list[str],
    delay: Duration = "10 seconds",
    step: Duration = "1 minute",
) -> DataFrame:
    """Mark each row of tagged feeds (``feed`` among ``names``, ``eventTime``,
    ``receivedTime``) late when its event time is more than ``delay`` before the smallest, over
    feeds, of the latest event time among rows received strictly earlier.

    The latest earlier event time of each feed is found in two levels, so no
    single task sees the whole arrival sequence: the maxima of whole earlier
    arrival steps (one row per ``step`` of arrival time, a table bounded by the
    time span, not the data), and a running maximum inside the row's own step
    (a window partitioned by step).
    """
    step_us = duration_us(step)
    rows = feeds.withColumns(
        {
            "__step": F.floor(F.unix_micros("receivedTime") / F.lit(step_us)).cast("bigint"),
            "__r": F.unix_micros("receivedTime"),
            "__t": F.unix_micros("eventTime"),
        }
    )
    per_step = rows.groupBy("__step").agg(
        *[F.max(F.when(F.col("feed") == f, F.col("__t"))).alias(f"__m_{i}") for i, f in enumerate(names)]
    )
    earlier_steps = Window.orderBy("__step").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_step.select(
        "__step", *[F.max(f"__m_{i}").over(earlier_steps).alias(f"__p_{i}") for i in range(len(names))]
    )
    earlier_in_step = Window.partitionBy("__step").orderBy("__r").rangeBetween(Window.unboundedPreceding, -1)
    marked = rows.select(
        "*",
        *[F.max(F.when(F.col("feed") == f, F.col("__t"))).over(earlier_in_step).alias(f"__w_{i}")
          for i, f in enumerate(names)],
    ).join(prefix, "__step", "left")
    latest = [F.greatest(F.col(f"__p_{i}"), F.col(f"__w_{i}")) for i in range(len(names))]
    watermark = F.least(*latest) - F.lit(duration_us(delay))
    any_missing = F.lit(False)
    for col in latest:
        any_missing = any_missing | col.isNull()
    late = F.when(any_missing, F.lit(False)).otherwise(F.col("__t") < watermark)
    return marked.withColumn("late", late).drop(*[c for c in marked.columns if c.startswith("__")])


def late_rows_per_feed(
    spark: SparkSession, tables_dir: str, delay: Duration = "10 seconds"
) -> DataFrame:
    """Rows per feed and hour of arrival that came later than the lateness
    allowance, judged in arrival order as the attribution stream judges them
    (impressions, and clicks with a valid ad id). Used to tune the allowance:
    ``lateRows`` rows would be dropped or left unmatched by the stream."""
    imp = stored_table(spark, tables_dir, "ad_impressions").select(
        F.lit("impressions").alias("feed"),
        F.col("impressionTime").alias("eventTime"),
        "receivedTime",
    )
    clk = valid_clicks(stored_table(spark, tables_dir, "ad_clicks")).select(
        F.lit("clicks").alias("feed"), F.col("clickTime").alias("eventTime"), "receivedTime"
    )
    marked = _arrival_lateness(imp.unionByName(clk), ["impressions", "clicks"], delay)
    hour = F.window("receivedTime", "1 hour")
    return marked.groupBy("feed", hour.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("lateRows"),
    ).select("feed", F.col("w.start").alias("hourStart"), "rows", "lateRows")


# Arrival-order lateness for DuckDB: the latest earlier event time per feed by
# a running maximum over all rows ordered by arrival (strictly earlier).
LATE_ROWS_PER_FEED_SQL = """
WITH feeds AS (
  SELECT 'impressions' AS feed, epoch_us(impressionTime) AS t, epoch_us(receivedTime) AS r
  FROM ad_impressions
  UNION ALL
  SELECT 'clicks', epoch_us(clickTime), epoch_us(receivedTime) FROM ad_clicks WHERE clickAdId > 0
), marked AS (
  SELECT feed, t, r,
    max(CASE WHEN feed = 'impressions' THEN t END) OVER w AS mi,
    max(CASE WHEN feed = 'clicks' THEN t END) OVER w AS mc
  FROM feeds
  WINDOW w AS (ORDER BY r RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed, to_timestamp((r // 3600000000) * 3600) AS hourStart, count(*) AS rows,
       count(*) FILTER (WHERE mi IS NOT NULL AND mc IS NOT NULL AND t < least(mi, mc) - 10000000)
         AS lateRows
FROM marked GROUP BY ALL
"""

# The one-minute stream-stream joins with no filter.
INTERVAL_JOIN_INNER_SQL = """
SELECT i.impressionId, i.impressionAdId, i.impressionTime,
       c.clickId, c.clickAdId, c.clickTime
FROM ad_impressions i
JOIN ad_clicks c
  ON c.clickAdId = i.impressionAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 1 MINUTE
"""

INTERVAL_JOIN_LEFT_OUTER_SQL = """
WITH w AS (
  SELECT least((SELECT epoch_ms(max(impressionTime)) FROM ad_impressions),
               (SELECT epoch_ms(max(clickTime)) FROM ad_clicks)) - 10000 AS wm
)
SELECT i.impressionId, i.impressionAdId, i.impressionTime,
       c.clickId, c.clickAdId, c.clickTime
FROM ad_impressions i
LEFT JOIN ad_clicks c
  ON c.clickAdId = i.impressionAdId
 AND c.clickTime >= i.impressionTime
 AND c.clickTime <= i.impressionTime + INTERVAL 1 MINUTE
CROSS JOIN w
WHERE c.clickId IS NOT NULL
   OR epoch_us(i.impressionTime) <= (w.wm - 60000 - 1) * 1000
"""

# Ten times the clicks of the repeatable 10 percent sample, per ad and hour.
ESTIMATED_CLICKS_PER_AD_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, clickTime::TIMESTAMP) AS windowStart, clickAdId,
       10 * count(*) AS estimatedClicks
FROM ad_clicks
WHERE clickAdId > 0
  AND ('0x' || substr(md5(clickId::VARCHAR), 1, 8))::BIGINT % 100 < 10
GROUP BY ALL
"""
