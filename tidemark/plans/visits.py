"""Analyst tables from the raw hit topic: clean, typed hits, and visitors' visits.

``clean_hits`` leaves out producer retries and sets unreadable records apart.
``visitor_visits`` groups what remains into visits with Spark's session windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.payload import decode_payload, fields_of, json_fields, json_numbers, parsed_object
from tidemark.functions.times import parse_event_time
from tidemark.plans.hits import hit_table
from tidemark.session import duration_text, duration_us, run_folder

FIELDS = ("zip", "hittime", "visitor", "page")
#: Last second that a time can have, at the end of the year 9999.
LAST_SECOND = 253_402_300_799


def mark_retries(records: DataFrame, within: str = "50 milliseconds") -> DataFrame:
    """Records of one topic with ``retry``, true for producer retries: those whose
    partition holds a lower offset with the same key and payload, no more than
    ``within`` earlier.

    Records are compared in buckets of a minute, so that a payload sent all the time
    does not land in one task. Those near a bucket's end stand in the next one too.
    """
    bucket, reach = 60_000_000, duration_us(within)
    at = F.unix_micros("timestamp")
    own = F.floor(at / bucket)
    dealt = records.withColumns({"__at": at, "__own": own}).withColumn(
        "__bucket", F.explode(F.sequence(own, F.floor((at + reach) / bucket))))
    alike = Window.partitionBy("partition", "key", "value", "__bucket").orderBy("__at").rangeBetween(-reach, 0)
    first = dealt.withColumn("__first", F.min("offset").over(alike))
    own_rows = first.where(F.col("__bucket") == F.col("__own"))
    return own_rows.select(*records.columns, (F.col("__first") != F.col("offset")).alias("retry"))


def five_digits(text: Column, number: Column) -> Column:
    """A zip as five digits: from ``NNNNN`` or ``NNNNN-NNNN`` with outer spaces, or from
    a whole number up to 99999, which gets its zeros back. All else gives NULL."""
    as_text = F.when(F.trim(text).rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(F.trim(text), 1, 5))
    return F.when(number.isNull(), as_text).when(text.rlike(r"^[0-9]{1,5}\z"), F.lpad(text, 5, "0"))


def hit_time(text: Column, number: Column) -> Column:
    """A hit's time, from readable text or from seconds since 1970 in UTC."""
    seconds = F.when(F.abs(number) <= LAST_SECOND, number)
    return F.coalesce(F.timestamp_micros(F.round(seconds * 1_000_000).cast("bigint")),
                      F.when(number.isNull(), parse_event_time(text)))


def split_readable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean table of a topic's records, and the records whose payload is not one
    complete JSON object (``partition, offset, payload``)."""
    payload = decode_payload("value")
    parsed = F.struct(parsed_object(payload, FIELDS).alias("object"), payload.alias("payload"),
                      json_numbers(payload, ["zip", "hittime"]).alias("number"))
    # Spark keeps filters above an explode, so that none repeats the parsing.
    hits = mark_retries(records).where("NOT retry").select("partition", "offset", F.explode(F.array(parsed)).alias("hit"))
    text = fields_of(F.col("hit.object"), F.col("hit.payload"), FIELDS, "whole")
    clean = hits.where(text["whole"]).select(
        "partition", "offset",
        hit_time(text["hittime"], F.col("hit.number.hittime")).alias("hitTime"),
        five_digits(text["zip"], F.col("hit.number.zip")).alias("zip"),
        text["visitor"].alias("visitor"), text["page"].alias("page"),
    )
    whole = json_fields(payload, [], "whole")["whole"]
    return clean, records.where(~whole).select("partition", "offset", payload.alias("payload"))


def clean_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per readable hit, retries dropped. Writes the clean table and a
    table of unreadable records, and returns the clean one."""
    run = run_folder(spark, "clean_hits")
    clean, unreadable = split_readable(hit_table(spark, tables_dir))
    clean.write.parquet(f"{run}/hits")
    unreadable.write.parquet(f"{run}/unreadable")
    return spark.read.schema(clean.schema).parquet(f"{run}/hits")


def visits(hits: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Visits of each visitor, apart by ``idle`` or more without a hit, from clean hits.
    Hits without visitor or time are left out.

    Spark merges sessions on each input partition first, so that a visitor with very
    many hits costs one row per visit and partition.
    """
    hits.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    order = F.struct("hitTime", "partition", "offset")
    # A hit exactly one gap later would still join the session.
    gap = duration_text((duration_us(idle) - 1) / 1_000_000)
    return (
        hits.where("visitor IS NOT NULL AND hitTime IS NOT NULL")
        .groupBy("visitor", F.session_window("hitTime", gap))
        .agg(F.min("hitTime").alias("visitStart"), F.max("hitTime").alias("visitEnd"),
             F.count(F.lit(1)).alias("hits"), F.min_by("page", order).alias("entryPage"),
             F.max_by("page", order).alias("exitPage"))
        .drop("session_window")
    )


def visitor_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's visits, separated by 30 idle minutes, with length, number of
    hits, and first and last page."""
    return visits(clean_hits(spark, tables_dir))


def retention(hits: DataFrame) -> DataFrame:
    """How many visitors first seen in one week have hits in each later week, from clean
    hits: ``cohortWeek`` (the Monday, UTC), ``weeksLater``, ``visitors``, ``cohortSize`` and
    ``share``. Hits without visitor or time are left out, and weeks without a hit have
    no row.

    Visitors are shuffled once, each with the set of their weeks.
    """
    week = F.floor((F.floor(F.unix_micros("hitTime") / 86_400_000_000) + 3) / 7)  # day 0 was a Thursday
    seen = (
        hits.where("visitor IS NOT NULL AND hitTime IS NOT NULL")
        .groupBy("visitor").agg(F.collect_set(week).alias("weeks"))
        .select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week")))
    counted = seen.groupBy("first", "week").agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("week") == F.col("first"), F.col("visitors"))).over(Window.partitionBy("first"))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("first") * 7 - 3).cast("int"))
    return counted.withColumn("cohortSize", size).select(
        monday.cast("string").alias("cohortWeek"), (F.col("week") - F.col("first")).cast("int").alias("weeksLater"),
        "visitors", "cohortSize", (F.col("visitors") / F.col("cohortSize")).alias("share"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week, how many of the visitors first seen in it came back in each later
    week."""
    return retention(clean_hits(spark, tables_dir))


_DOCUMENT = "(CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END)"

CLEAN_HITS_SQL = rf"""
WITH r AS (
  SELECT *, {_DOCUMENT} AS doc FROM hit_records WHERE topic = 'web_hits'
), hits AS (
  SELECT "partition", "offset", json_type(doc, '$.zip') AS zip_type, json_type(doc, '$.hittime') AS time_type,
         doc->>'$.zip' AS z, doc->>'$.hittime' AS h, doc->>'$.visitor' AS visitor, doc->>'$.page' AS page
  FROM r WHERE json_type(doc) = 'OBJECT' AND NOT EXISTS (
    SELECT 1 FROM r s WHERE s."partition" = r."partition" AND s."offset" < r."offset"
      AND s.key IS NOT DISTINCT FROM r.key AND s.value = r.value
      AND s."timestamp" BETWEEN r."timestamp" - INTERVAL 50 MILLISECOND AND r."timestamp")
)
SELECT "partition", "offset",
  CASE WHEN time_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN make_timestamptz(round(h::DOUBLE * 1000000)::BIGINT)
       WHEN time_type = 'VARCHAR' AND
            regexp_full_match(h, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
       THEN try_cast(CASE WHEN regexp_matches(h, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN h ELSE h || 'Z' END AS TIMESTAMPTZ)
  END AS hitTime,
  CASE WHEN zip_type = 'VARCHAR' AND regexp_full_match(trim(z, ' '), '\d{{5}}(-\d{{4}})?') THEN trim(z, ' ')[:5]
       WHEN zip_type IN ('UBIGINT', 'BIGINT') AND z::BIGINT BETWEEN 0 AND 99999 THEN lpad(z, 5, '0') END AS zip,
  visitor, page
FROM hits
"""

VISITOR_VISITS_SQL = f"""
WITH h AS (SELECT * FROM ({CLEAN_HITS_SQL}) WHERE visitor IS NOT NULL AND hitTime IS NOT NULL),
gaps AS (
  SELECT *, coalesce(hitTime - lag(hitTime) OVER w >= INTERVAL 30 MINUTE, true) AS opens
  FROM h WINDOW w AS (PARTITION BY visitor ORDER BY hitTime, "partition", "offset")
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY visitor ORDER BY hitTime, "partition", "offset") AS visit FROM gaps
)
SELECT visitor, min(hitTime) AS visitStart, max(hitTime) AS visitEnd, count(*) AS hits,
       first(page ORDER BY hitTime, "partition", "offset") AS entryPage,
       last(page ORDER BY hitTime, "partition", "offset") AS exitPage
FROM numbered GROUP BY visitor, visit
"""

VISITOR_RETENTION_SQL = f"""
WITH h AS (
  SELECT DISTINCT visitor, date_trunc('week', hitTime)::DATE AS week
  FROM ({CLEAN_HITS_SQL}) WHERE visitor IS NOT NULL AND hitTime IS NOT NULL
), c AS (SELECT visitor, week, min(week) OVER (PARTITION BY visitor) AS first FROM h),
n AS (SELECT first, week, count(*) AS visitors FROM c GROUP BY ALL)
SELECT strftime(n.first, '%Y-%m-%d') AS cohortWeek, ((n.week - n.first) // 7)::INT AS weeksLater, n.visitors,
       s.visitors AS cohortSize, n.visitors / s.visitors AS share
FROM n JOIN n s ON s.first = n.first AND s.week = n.first
"""
