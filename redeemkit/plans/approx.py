"""Approximate per-shop and per-day reach, and per-shop median distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.functions import events as ev
from redeemkit.operators import sketches as sk
from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: distinct customers who received coupons and who redeemed them (about 1.6% error)."""
    log = inputs.coupon_log(spark, data_dir)
    s = log.groupBy("merchant_id").agg(
        sk.distinct_sketch(F.when(ev.received(), F.col("user_id"))).alias("__r"),
        sk.distinct_sketch(F.when(ev.redeemed(), F.col("user_id"))).alias("__d"))
    return s.select("merchant_id",
                    F.coalesce(sk.estimate("__r"), F.lit(0)).alias("receivers"),
                    F.coalesce(sk.estimate("__d"), F.lit(0)).alias("redeemers"))


def approx_merchant_distance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: redeemed coupons with a known distance, and their approximate median distance."""
    log = inputs.coupon_log(spark, data_dir)
    rows = log.where(ev.used() & F.col("distance").isNotNull())
    return rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("redeemed"),
        sk.approx_median(F.col("distance")).alias("median_distance"))


def _active_days(df: DataFrame) -> DataFrame:
    days = F.array_distinct(F.filter(F.array("date_received", "date_paid"), lambda d: d.isNotNull()))
    return df.select("user_id", F.explode(days).alias("day"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct customers active offline, online and in either (about 0.8% error).

    Each channel is sketched per day; the either-channel count is the
    estimate of the union of the two sketches, so no second distinct pass
    over the combined logs is needed.
    """
    off = _active_days(inputs.coupon_log(spark, data_dir)).groupBy("day").agg(
        sk.distinct_sketch(F.col("user_id"), sk.LG_K_2PCT).alias("__off"))
    on = _active_days(inputs.web_actions(spark, data_dir)).groupBy("day").agg(
        sk.distinct_sketch(F.col("user_id"), sk.LG_K_2PCT).alias("__on"))
    both = off.join(on, "day", "full")
    return both.select(
        "day",
        F.coalesce(sk.estimate("__off"), F.lit(0)).alias("offline_users"),
        F.coalesce(sk.estimate("__on"), F.lit(0)).alias("online_users"),
        sk.estimate(sk.union(F.col("__off"), F.col("__on"))).alias("all_users"))


APPROX_MERCHANT_REACH_EXACT_SQL = CLEAN_VIEWS_SQL + """
SELECT merchant_id,
  count(DISTINCT user_id) FILTER (WHERE date_received IS NOT NULL) AS receivers,
  count(DISTINCT user_id) FILTER (WHERE date_received IS NOT NULL AND date_paid IS NOT NULL) AS redeemers
FROM clean_log GROUP BY merchant_id"""

APPROX_DAILY_ACTIVE_USERS_EXACT_SQL = CLEAN_VIEWS_SQL + """
, a AS (SELECT user_id, date_received AS day, 'off' AS ch FROM clean_log WHERE date_received IS NOT NULL
        UNION ALL SELECT user_id, date_paid, 'off' FROM clean_log WHERE date_paid IS NOT NULL
        UNION ALL SELECT user_id, date_received, 'on' FROM clean_web WHERE date_received IS NOT NULL
        UNION ALL SELECT user_id, date_paid, 'on' FROM clean_web WHERE date_paid IS NOT NULL)
SELECT day, count(DISTINCT user_id) FILTER (WHERE ch = 'off') AS offline_users,
       count(DISTINCT user_id) FILTER (WHERE ch = 'on') AS online_users,
       count(DISTINCT user_id) AS all_users
FROM a GROUP BY day"""

APPROX_MERCHANT_DISTANCE_EXACT_SQL = CLEAN_VIEWS_SQL + """
SELECT merchant_id, count(*) AS redeemed, min(distance) AS min_distance, max(distance) AS max_distance,
       list(distance ORDER BY distance) AS distances
FROM clean_log WHERE coupon_id IS NOT NULL AND date_paid IS NOT NULL AND distance IS NOT NULL
GROUP BY merchant_id"""
