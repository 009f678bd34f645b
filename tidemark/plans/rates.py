"""Click rates of ads, and how far each day's rate moved from the week before.

A sudden fall points to a broken ad or landing page, a sudden rise to abuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.attribution import Duration, valid_clicks
from tidemark.session import duration_us
from tidemark.sources.files import stored_table

_DAY = 86_400_000_000

CLICK_RATE_SHIFTS_SQL = """
WITH i AS (SELECT DISTINCT ON (impressionId) * FROM ad_impressions WHERE impressionAdId IS NOT NULL),
daily AS (
  SELECT impressionTime::DATE AS day, impressionAdId, count(*) AS impressions,
         count(*) FILTER (EXISTS (
           SELECT 1 FROM ad_clicks c WHERE c.clickAdId > 0 AND c.clickAdId = i.impressionAdId
             AND c.clickTime BETWEEN i.impressionTime AND i.impressionTime + INTERVAL 10 SECOND)) AS clicked
  FROM i GROUP BY ALL
), both_periods AS (
  SELECT d.day, d.impressionAdId, d.impressions, d.clicked,
         sum(b.impressions)::BIGINT AS n0, sum(b.clicked)::BIGINT AS c0
  FROM daily d JOIN daily b ON b.impressionAdId = d.impressionAdId AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
), p AS (SELECT *, (clicked + c0) / (impressions + n0) AS p FROM both_periods)
SELECT strftime(day, '%Y-%m-%d') AS day, impressionAdId, impressions, clicked, n0 AS baseImpressions, c0 AS baseClicked,
       CASE WHEN p > 0 AND p < 1
            THEN (clicked / impressions - c0 / n0) / sqrt(p * (1 - p) * (1 / impressions + 1 / n0)) END AS shift
FROM p
"""


def daily_click_rates(impressions: DataFrame, clicks: DataFrame, within: Duration = "10 seconds") -> DataFrame:
    """``impressionAdId``, ``day`` (days since 1970, UTC), ``impressions``, and how many of
    them were ``clicked`` in the period ``within`` after them. Copies count once, and
    impressions without an ad are left out.

    No pairs are built. Both feeds are read backwards in time per ad and stretch of time,
    carrying the next click along. A click whose period began in the stretch before
    stands there too, so a hot ad spreads over many tasks.
    """
    period = duration_us(within)
    stretch = 6 * period
    at = F.unix_micros("impressionTime")
    shown = impressions.where("impressionAdId IS NOT NULL").select(
        F.col("impressionAdId").alias("ad"), F.floor(at / stretch).alias("stretch"), at.alias("at"),
        F.lit(1).alias("kind"), F.col("impressionId").alias("id"))
    at = F.unix_micros("clickTime")
    clicked = valid_clicks(clicks).select(
        F.col("clickAdId").alias("ad"),
        F.explode(F.sequence(F.floor((at - period) / stretch), F.floor(at / stretch))).alias("stretch"),
        at.alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"))
    # Clicks come before impressions of the same time; copies of an impression are neighbours.
    back = Window.partitionBy("ad", "stretch").orderBy(F.desc("at"), "kind", "id")
    following = F.last(F.when(F.col("kind") == 0, F.col("at")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    copy = F.lag("id").over(back).eqNullSafe(F.col("id"))
    rows = shown.union(clicked).select("*", following.alias("following"), copy.alias("copy"))
    return rows.where("kind = 1 AND NOT copy").groupBy(
        F.col("ad").alias("impressionAdId"), F.floor(F.col("at") / _DAY).alias("day")
    ).agg(F.count(F.lit(1)).alias("impressions"),
          F.count_if(F.col("following") <= F.col("at") + period).alias("clicked"))


def rate_shifts(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each ad's click rate per day against the ``days`` calendar days before, as a
    two-proportion z-score ``shift``: beyond 3 either way is hardly chance. It is NULL when
    none or all of both periods' impressions were clicked. Days without an earlier
    impression to compare with have no row."""
    before = Window.partitionBy("impressionAdId").orderBy("day").rangeBetween(-days, -1)
    both = daily.withColumns({
        "baseImpressions": F.sum("impressions").over(before), "baseClicked": F.sum("clicked").over(before)
    }).where("baseImpressions > 0")
    n1, n0 = F.col("impressions"), F.col("baseImpressions")
    p = (F.col("clicked") + F.col("baseClicked")) / (n1 + n0)
    moved = F.col("clicked") / n1 - F.col("baseClicked") / n0
    shift = F.when((p > 0) & (p < 1), moved / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n0)))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).cast("string")
    return both.select(day.alias("day"), "impressionAdId", "impressions", "clicked", "baseImpressions",
                       "baseClicked", shift.alias("shift"))


def click_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's daily click rate, and how far it moved from the seven days before."""
    return rate_shifts(daily_click_rates(
        stored_table(spark, tables_dir, "ad_impressions"), stored_table(spark, tables_dir, "ad_clicks")))
