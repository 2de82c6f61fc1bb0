"""What was known of a receipt's customer, shop and pair before the day of receipt.

Features of a live system may not look ahead, so every count stops at the day
before.  All counts work on daily totals: the rows of a customer, shop or
pair are first counted per day, running sums go over these days, and a
receipt finds its counts by key and day.  A shop with a third of all rows
therefore costs one row a day in the running sum, and its receipts are dealt
by day as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL, SOURCE_COLS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import new_run_dir, staged

COUNTS = ["receipts", "purchases", "redemptions"]
#: Prefix of each group of counts, and the columns it is counted by.
KEYS = {"user": ["user_id"], "merchant": ["merchant_id"], "user_merchant": ["user_id", "merchant_id"]}


def daily_counts(log: DataFrame) -> DataFrame:
    """Per customer, shop and day: coupons received, purchases made, and purchases with a coupon."""
    event = lambda day, receipts, purchases, redemptions: F.struct(
        F.col(day).alias("day"), receipts.cast("long").alias("receipts"), purchases.cast("long").alias("purchases"),
        redemptions.cast("long").alias("redemptions"))
    zero, one = F.lit(0), F.lit(1)
    events = F.array(event("date_received", one, zero, zero),
                     event("date_paid", zero, one, F.col("coupon_id").isNotNull()))
    return (log.select("user_id", "merchant_id", F.inline(F.filter(events, lambda e: e["day"].isNotNull())))
            .groupBy("user_id", "merchant_id", "day").agg(*(F.sum(c).alias(c) for c in COUNTS)))


def before_each_day(daily: DataFrame, prefix: str) -> DataFrame:
    """Counts over all earlier days of the group ``prefix``, for each day on which a coupon was received."""
    keys = KEYS[prefix]
    per_day = daily if prefix == "user_merchant" else daily.groupBy(*keys, "day").agg(*(F.sum(c).alias(c) for c in COUNTS))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in COUNTS]
    if prefix == "user":
        last = F.max(F.when(F.col("purchases") > 0, F.col("day"))).over(earlier)
        known.append(F.date_diff("day", last).alias("days_since_purchase"))
    return per_day.select(*keys, "day", "receipts", *known).where("receipts > 0").drop("receipts")


def receipt_features(log: DataFrame) -> DataFrame:
    """Each row of ``log`` with a ``date_received``, and the counts of all rows before that day.

    ``log`` has the seven columns of a source row.  A row counts as a receipt
    from the day after ``date_received`` and as a purchase from the day after
    ``date_paid``.  ``log`` is read several times and should be a stored table.
    """
    daily = daily_counts(log)
    known = before_each_day(daily, "user_merchant")
    for prefix in ("merchant", "user"):
        known = known.join(before_each_day(daily, prefix), [*KEYS[prefix], "day"])
    # The counts meet first, so the receipts themselves are shuffled a single time.
    received = log.where(F.col("date_received").isNotNull())
    return received.join(known.withColumnRenamed("day", "date_received"), ["user_id", "merchant_id", "date_received"]).select(
        *SOURCE_COLUMNS, *(f"{prefix}_{c}" for prefix in KEYS for c in COUNTS), "days_since_purchase")


def point_in_time_receipt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features without look-ahead for every coupon received, in the log or among the offers.

    Log and offers form one history, in which equal rows count once.
    """
    log = inputs.coupon_log(spark, data_dir).select(*SOURCE_COLUMNS)
    offers = inputs.coupon_offers(spark, data_dir).withColumn("date_paid", F.lit(None).cast("date"))
    rows = log.unionByName(offers).distinct()
    return receipt_features(staged(rows, new_run_dir(spark, "point_in_time_receipt_features"), "rows"))


POINT_IN_TIME_RECEIPT_FEATURES_SQL = CLEAN_VIEWS_SQL + f"""
, one_log AS (SELECT {SOURCE_COLS_SQL} FROM clean_log
              UNION SELECT user_id, merchant_id, coupon_id, discount_raw, distance, date_received, NULL FROM clean_offers),
days AS (SELECT DISTINCT user_id, merchant_id, date_received AS d FROM one_log WHERE date_received IS NOT NULL),
of_user AS (
  SELECT k.user_id, k.d, count(*) FILTER (r.date_received < k.d) AS receipts, count(*) FILTER (r.date_paid < k.d) AS purchases,
         count(*) FILTER (r.date_paid < k.d AND r.coupon_id IS NOT NULL) AS redemptions, max(r.date_paid) FILTER (r.date_paid < k.d) AS last_paid
  FROM (SELECT DISTINCT user_id, d FROM days) k JOIN one_log r USING (user_id) GROUP BY ALL),
of_shop AS (
  SELECT k.merchant_id, k.d, count(*) FILTER (r.date_received < k.d) AS receipts, count(*) FILTER (r.date_paid < k.d) AS purchases,
         count(*) FILTER (r.date_paid < k.d AND r.coupon_id IS NOT NULL) AS redemptions
  FROM (SELECT DISTINCT merchant_id, d FROM days) k JOIN one_log r USING (merchant_id) GROUP BY ALL),
of_pair AS (
  SELECT k.user_id, k.merchant_id, k.d, count(*) FILTER (r.date_received < k.d) AS receipts, count(*) FILTER (r.date_paid < k.d) AS purchases,
         count(*) FILTER (r.date_paid < k.d AND r.coupon_id IS NOT NULL) AS redemptions
  FROM days k JOIN one_log r USING (user_id, merchant_id) GROUP BY ALL)
SELECT l.*, u.receipts AS user_receipts, u.purchases AS user_purchases, u.redemptions AS user_redemptions,
       m.receipts AS merchant_receipts, m.purchases AS merchant_purchases, m.redemptions AS merchant_redemptions,
       p.receipts AS user_merchant_receipts, p.purchases AS user_merchant_purchases, p.redemptions AS user_merchant_redemptions,
       CAST(l.date_received - u.last_paid AS INTEGER) AS days_since_purchase
FROM one_log l JOIN of_user u ON u.user_id = l.user_id AND u.d = l.date_received
JOIN of_shop m ON m.merchant_id = l.merchant_id AND m.d = l.date_received
JOIN of_pair p ON p.user_id = l.user_id AND p.merchant_id = l.merchant_id AND p.d = l.date_received"""
