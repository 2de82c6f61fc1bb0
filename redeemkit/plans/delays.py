"""How the share of coupons redeemed grows with the days since receipt.

Coupons received lately could be watched for a few days only.  Leaving them
out wastes data, and counting them in full makes shops look worse than they
are.  So each coupon counts for as long as it was observed (the Kaplan-Meier
estimate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.functions.dates import raw_range_hint
from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL, SOURCE_COLS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS

LAST_DAY = dt.date(2016, 6, 30)


def redeemed_shares(receipts: DataFrame, keys: list[str], last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per ``keys`` and delay in days: coupons redeemed then, coupons still open, and the share redeemed so far.

    ``receipts`` has ``date_received``, up to ``last_day``, and ``date_paid``.  A
    purchase before the receipt leaves the row out; one after ``last_day`` was
    not observed yet.  Receipts are first counted per day, so a shop costs at
    most one row per day of observation.
    """
    last = F.lit(last_day)
    delay = F.when(F.col("date_paid") <= last, F.date_diff("date_paid", "date_received"))
    daily = (receipts.where((F.col("date_received") <= last) & (F.col("date_paid").isNull() | (F.col("date_paid") >= F.col("date_received"))))
             .select(*keys, delay.isNotNull().cast("long").alias("paid"), F.coalesce(delay, F.date_diff(last, "date_received")).alias("delay_days"))
             .groupBy(*keys, "delay_days").agg(F.sum("paid").alias("redeemed"), F.count(F.lit(1)).alias("leaving")))
    # A coupon is at risk until it is redeemed or no longer observed.
    from_here = Window.partitionBy(*keys).orderBy(F.desc("delay_days"))
    at_risk = daily.withColumn("at_risk", F.sum("leaving").over(from_here)).where("redeemed > 0")
    so_far = Window.partitionBy(*keys).orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    open_share = 1 - F.col("redeemed") / F.col("at_risk")
    # A product as a sum of logarithms; once every open coupon is redeemed, nothing is left.
    left = F.when(F.min(open_share).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(F.greatest(open_share, F.lit(1e-300)))).over(so_far)))
    return at_risk.select(*keys, "delay_days", "redeemed", "at_risk", (1 - left).alias("redeemed_share"))


def redemption_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the share of coupons redeemed within each number of days; equal receipts count once."""
    log = inputs.coupon_log(spark, data_dir, raw_range_hint(F.col("date_received"), None, LAST_DAY))
    return redeemed_shares(log.select(*SOURCE_COLUMNS).distinct(), ["merchant_id"])


REDEMPTION_DELAY_CURVE_SQL = CLEAN_VIEWS_SQL + f"""
, r AS (SELECT merchant_id, DATE '2016-06-30' - date_received AS follow_up,
               CASE WHEN date_paid <= DATE '2016-06-30' THEN date_paid - date_received END AS delay
        FROM (SELECT DISTINCT {SOURCE_COLS_SQL} FROM clean_log)
        WHERE date_received <= DATE '2016-06-30' AND (date_paid IS NULL OR date_paid >= date_received)),
d AS (SELECT merchant_id, delay, count(*) AS redeemed FROM r WHERE delay IS NOT NULL GROUP BY ALL),
c AS (SELECT d.merchant_id, d.delay, d.redeemed, count(*) AS at_risk
      FROM d JOIN r ON r.merchant_id = d.merchant_id AND r.follow_up >= d.delay AND (r.delay IS NULL OR r.delay >= d.delay) GROUP BY ALL)
SELECT merchant_id, CAST(delay AS INTEGER) AS delay_days, redeemed, at_risk,
       1 - product(1 - redeemed / at_risk) OVER (PARTITION BY merchant_id ORDER BY delay) AS redeemed_share
FROM c"""
