"""Audits that account for every row: where did it end up, and why.

``hit_delivery_audit`` lists the topic offsets without a row in the clean hit table.
``impression_outcomes`` tells for each impression what the outer attribution stream did
with it, also for those that the stopped stream still holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.payload import decode_payload, is_json_object
from tidemark.plans.attribution import FEEDS, IMPRESSION_COLUMNS, start_attribution
from tidemark.plans.hits import hit_table
from tidemark.plans.visits import mark_retries
from tidemark.schemas import ATTRIBUTION, IMPRESSIONS
from tidemark.session import run_folder
from tidemark.sources.arrival import stream_by_arrival
from tidemark.sources.files import read_output, stored_table

#: Offsets of a Kafka partition that one task looks at together.
STRETCH = 1_000_000


def _joined(runs: DataFrame, *group: str) -> DataFrame:
    """Runs (``first``, ``last``, ``reason``, ``stretch``) of each group with touching
    runs of one reason made one, and what no run covers between two as ``missing``. The
    gaps inside a stretch that is given by its outer runs only are not looked at."""
    order = Window.partitionBy(*group).orderBy("first")
    last, stretch = F.lag("last").over(order), F.lag("stretch").over(order)
    touches = (F.col("first") == last + 1) & F.col("reason").eqNullSafe(F.lag("reason").over(order))
    gap = (F.col("first") > last + 1) & ((F.col("stretch") != stretch) | F.lit("stretch" in group))
    numbered = runs.select(
        *runs.columns, F.coalesce(touches, F.lit(False)).alias("touches"),
        F.when(gap, F.struct((last + 1).alias("first"), (F.col("first") - 1).alias("last"),
                             F.lit("missing").alias("reason"))).alias("gap")
    ).withColumn("run", F.sum((~F.col("touches")).cast("long")).over(order))
    own = F.struct("first", "last", "reason")
    keys = dict.fromkeys([*group, "stretch"])
    return (
        numbered.select(*keys, "run", F.explode(F.array_compact(F.array(own, "gap"))).alias("r"))
        .groupBy(*group, "run", (F.col("r.reason").eqNullSafe("missing")).alias("gap"))
        .agg(F.min("r.first").alias("first"), F.max("r.last").alias("last"), F.first("r.reason").alias("reason"),
             *([] if "stretch" in group else [F.min("stretch").alias("stretch")]))
        .select(*keys, "first", "last", "reason"))


def undelivered_offsets(records: DataFrame, scratch: str, stretch: int = STRETCH) -> DataFrame:
    """Longest runs of offsets without a delivered row, per Kafka partition, from
    ``partition, offset, reason`` with a NULL reason for delivered rows: ``partition,
    firstOffset, lastOffset, reason``. Offsets that no row has are ``missing``.

    Runs are found in stretches of offsets, and then joined across their borders from the
    outer runs of each stretch alone. So no task sees a whole partition, and a run may be
    billions of offsets long. ``scratch`` is a new folder for the runs of the stretches.
    """
    rows = records.select("partition", F.floor(F.col("offset") / stretch).alias("stretch"),
                          F.col("offset").alias("first"), F.col("offset").alias("last"), "reason")
    own = Window.partitionBy("partition", "stretch")
    outer = (F.col("first") == F.min("first").over(own)) | (F.col("last") == F.max("last").over(own))
    runs = _joined(rows, "partition", "stretch").withColumn("outer", outer).where("outer OR reason IS NOT NULL")
    runs.write.parquet(scratch)
    runs = records.sparkSession.read.schema(runs.schema).parquet(scratch)
    across = _joined(runs.where("outer").drop("outer"), "partition")
    return runs.where("NOT outer").drop("outer").unionByName(across).where("reason IS NOT NULL").select(
        "partition", F.col("first").alias("firstOffset"), F.col("last").alias("lastOffset"), "reason")


def hit_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of topic offsets that is not in the clean hit table: ``missing`` from
    the topic, ``unreadable``, or a producer's ``retry``."""
    readable = F.coalesce(is_json_object(decode_payload("value")), F.lit(False))
    records = mark_retries(hit_table(spark, tables_dir)).select(
        "partition", "offset", F.when(~readable, "unreadable").when(F.col("retry"), "retry").alias("reason"))
    return undelivered_offsets(records, f"{run_folder(spark, 'hit_delivery_audit')}/runs")


HIT_DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT *, value IS NOT NULL AND json_valid(decode(value)) AND
            json_type(CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END) = 'OBJECT' AS readable
  FROM hit_records WHERE topic = 'web_hits'
), reasons AS (
  SELECT "partition" AS p, "offset" AS first, "offset" AS last,
         CASE WHEN readable IS NOT TRUE THEN 'unreadable' WHEN EXISTS (
           SELECT 1 FROM r s WHERE s."partition" = r."partition" AND s."offset" < r."offset"
             AND s.key IS NOT DISTINCT FROM r.key AND s.value = r.value
             AND s."timestamp" BETWEEN r."timestamp" - INTERVAL 50 MILLISECOND AND r."timestamp") THEN 'retry' END AS reason
  FROM r
), gaps AS (
  SELECT p, lag(last) OVER (PARTITION BY p ORDER BY first) + 1 AS first, first - 1 AS last, 'missing' AS reason FROM reasons
), found AS (
  SELECT * FROM reasons UNION ALL SELECT * FROM gaps WHERE first <= last
), opened AS (
  SELECT *, reason IS DISTINCT FROM lag(reason) OVER (PARTITION BY p ORDER BY first) AS opens FROM found
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY p ORDER BY first) AS run FROM opened
)
SELECT p AS "partition", min(first) AS firstOffset, max(last) AS lastOffset, reason
FROM numbered WHERE reason IS NOT NULL GROUP BY p, run, reason
"""


def held_impressions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Impressions that a stopped outer attribution stream still holds for a click, read
    from its join state. Some may have landed with an earlier click already. The
    checkpoint is not changed, so the stream can go on from it."""
    held = spark.read.format("statestore").option("joinSide", "left").load(checkpoint)
    return held.select(*[F.col(f"value.{c}").alias(c) for c in IMPRESSION_COLUMNS])


def outcomes(impressions: DataFrame, landed: DataFrame, held: DataFrame) -> DataFrame:
    """Each impression once, with its ``outcome``: landed as ``clicked`` or
    ``unclicked``, ``waiting`` in the stream's state, or dropped as ``late``."""
    clicked = F.when(F.col("clickId").isNotNull(), 3).otherwise(2)
    seen = (
        impressions.select(*IMPRESSION_COLUMNS, F.lit(0).alias("found"))
        .union(landed.select(*IMPRESSION_COLUMNS, clicked)).union(held.select(*IMPRESSION_COLUMNS, F.lit(1))))
    names = F.array(*map(F.lit, ("late", "waiting", "unclicked", "clicked")))
    return seen.groupBy("impressionId").agg(
        F.first("impressionAdId").alias("impressionAdId"), F.first("impressionTime").alias("impressionTime"),
        F.max("found").alias("found")).select(*IMPRESSION_COLUMNS, names[F.col("found")].alias("outcome"))


def impression_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every impression once the outer attribution stream has stopped."""
    run = run_folder(spark, "impression_outcomes")
    stream_by_arrival(spark, tables_dir, FEEDS, f"{run}/feeds", lambda *feeds: start_attribution(
        *feeds, checkpoint=f"{run}/checkpoint", path=f"{run}/pairs", join="left_outer"))
    return outcomes(stored_table(spark, tables_dir, "ad_impressions", IMPRESSIONS),
                    read_output(spark, f"{run}/pairs", ATTRIBUTION), held_impressions(spark, f"{run}/checkpoint"))


# As the stream decides once all input is read: it has released what can gain no click
# under the final watermark.
IMPRESSION_OUTCOMES_SQL = """
WITH c AS (SELECT * FROM ad_clicks WHERE clickAdId > 0),
w AS (
  SELECT least((SELECT epoch_ms(max(impressionTime)) FROM ad_impressions),
               (SELECT epoch_ms(max(clickTime)) FROM c)) - 10000 AS wm
), i AS (SELECT DISTINCT ON (impressionId) * FROM ad_impressions)
SELECT impressionId, impressionAdId, impressionTime,
  CASE WHEN EXISTS (SELECT 1 FROM c WHERE clickAdId = impressionAdId AND clickTime >= impressionTime
                    AND clickTime <= impressionTime + INTERVAL 10 SECOND) THEN 'clicked'
       WHEN epoch_us(impressionTime) <= (wm - 10000 - 1) * 1000 THEN 'unclicked' ELSE 'waiting' END AS outcome
FROM i, w
"""
