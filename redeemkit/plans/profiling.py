"""Profiling reports of the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.functions import events as ev
from redeemkit.sources import inputs
from redeemkit.sources.raw import read_raw
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL

RAW_TABLES = ("coupon_log", "web_actions", "coupon_offers", "discount_codes")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, row count, non-null count (one pass over ``df``)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)]))
    return counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
                         stacked.alias("s")).select(
        "table_name", "s.column_name", "s.data_type", "row_count", "s.non_null")


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the four raw tables."""
    out = None
    for t in RAW_TABLES:
        p = profile_columns(read_raw(spark, data_dir, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw value of discount, distance and both dates, with its row count."""
    raw = read_raw(spark, data_dir, "coupon_log")
    cols = ["discount_raw", "distance", "date_received", "date_paid"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    return (raw.select(pairs.alias("p")).groupBy("p.column_name", "p.value")
            .agg(F.count(F.lit(1)).alias("rows")))


def unseen_offer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, shops and coupons of the offers that the offline log never mentions."""
    offers = read_raw(spark, data_dir, "coupon_offers")
    log = read_raw(spark, data_dir, "coupon_log")
    out = None
    for kind, col in (("user", "user_id"), ("merchant", "merchant_id"), ("coupon", "coupon_id")):
        wanted = offers.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("offers"))
        seen = log.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
        part = (wanted.join(seen, "id", "left_anti")
                .select(F.lit(kind).alias("kind"), "id", "offers"))
        out = part if out is None else out.unionByName(part)
    return out


def coupon_purchase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cleaned log in each (received, paid) cell; empty cells show 0."""
    log = inputs.coupon_log(spark, data_dir)
    cells = [(r, p) for r in (True, False) for p in (True, False)]
    counts = log.agg(*[
        ev.count_if((ev.received() if r else ~ev.received()) & (ev.paid() if p else ~ev.paid()))
        .alias(f"c{i}") for i, (r, p) in enumerate(cells)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("received"), F.lit(p).alias("paid"), F.col(f"c{i}").alias("rows"))
        for i, (r, p) in enumerate(cells)]))
    return counts.select(stacked.alias("s")).select("s.received", "s.paid", "s.rows")


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last receipt and purchase dates of the log and of the offers."""
    log = inputs.coupon_log(spark, data_dir).agg(
        F.lit("coupon_log").alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.min("date_received").alias("first_received"), F.max("date_received").alias("last_received"),
        F.min("date_paid").alias("first_paid"), F.max("date_paid").alias("last_paid"))
    offers = inputs.coupon_offers(spark, data_dir).agg(
        F.lit("coupon_offers").alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.min("date_received").alias("first_received"), F.max("date_received").alias("last_received"),
        F.lit(None).cast("date").alias("first_paid"), F.lit(None).cast("date").alias("last_paid"))
    return log.unionByName(offers)


def daily_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt day: coupons received, how many were ever redeemed, and the ratio."""
    log = inputs.coupon_log(spark, data_dir)
    return (log.where(ev.received()).groupBy("date_received")
            .agg(F.count(F.lit(1)).alias("received"), F.count("date_paid").alias("redeemed"))
            .withColumn("redeem_ratio", F.col("redeemed") / F.col("received")))


def redemption_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of receipt-to-purchase days."""
    gaps = inputs.coupon_log(spark, data_dir).where(ev.redeemed()).select(ev.gap().alias("g"))
    return gaps.agg(
        F.count(F.lit(1)).alias("n"), F.avg("g").alias("mean"), F.stddev_samp("g").alias("std"),
        F.min("g").alias("min"),
        F.percentile("g", F.lit(0.25)).alias("q25"), F.percentile("g", F.lit(0.5)).alias("median"),
        F.percentile("g", F.lit(0.75)).alias("q75"), F.max("g").alias("max"))


def online_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per online shop and month: clicks, purchases, receipts, coupon purchases, customers."""
    acts = inputs.web_actions(spark, data_dir)
    day = F.coalesce(F.col("date_paid"), F.col("date_received"))
    a = F.col("action")
    return (acts.where(day.isNotNull())
            .groupBy("merchant_id", F.trunc(day, "month").alias("month"))
            .agg(ev.count_if(a == 0).alias("clicks"), ev.count_if(a == 1).alias("purchases"),
                 ev.count_if(a == 2).alias("receipts"),
                 ev.count_if((a == 1) & F.col("coupon_id").isNotNull()).alias("coupon_purchases"),
                 F.count_distinct("user_id").alias("users")))


def _profile_sql() -> str:
    from redeemkit.sources.schemas import RAW_SCHEMAS
    parts = []
    for t in RAW_TABLES:
        for f in RAW_SCHEMAS[t].fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                         f"count({f.name}) AS non_null FROM {t}")
    return "\nUNION ALL ".join(parts)


TABLE_PROFILES_SQL = _profile_sql()

VALUE_DOMAINS_SQL = """
SELECT 'discount_raw' AS column_name, discount_raw AS value, count(*) AS rows FROM coupon_log GROUP BY ALL
UNION ALL SELECT 'distance', CAST(distance AS VARCHAR), count(*) FROM coupon_log GROUP BY ALL
UNION ALL SELECT 'date_received', date_received, count(*) FROM coupon_log GROUP BY ALL
UNION ALL SELECT 'date_paid', date_paid, count(*) FROM coupon_log GROUP BY ALL"""

UNSEEN_OFFER_ENTITIES_SQL = """
SELECT 'user' AS kind, user_id AS id, count(*) AS offers FROM coupon_offers
WHERE user_id NOT IN (SELECT user_id FROM coupon_log WHERE user_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'merchant', merchant_id, count(*) FROM coupon_offers
WHERE merchant_id NOT IN (SELECT merchant_id FROM coupon_log WHERE merchant_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'coupon', coupon_id, count(*) FROM coupon_offers
WHERE coupon_id NOT IN (SELECT coupon_id FROM coupon_log WHERE coupon_id IS NOT NULL) GROUP BY ALL"""

COUPON_PURCHASE_MATRIX_SQL = CLEAN_VIEWS_SQL + """
, cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) t(received, paid))
SELECT c.received, c.paid, count(l.user_id) AS rows
FROM cells c LEFT JOIN clean_log l
  ON (l.date_received IS NOT NULL) = c.received AND (l.date_paid IS NOT NULL) = c.paid
GROUP BY ALL"""

DATE_COVERAGE_SQL = CLEAN_VIEWS_SQL + """
SELECT 'coupon_log' AS table_name, count(*) AS rows, min(date_received) AS first_received,
       max(date_received) AS last_received, min(date_paid) AS first_paid, max(date_paid) AS last_paid
FROM clean_log
UNION ALL SELECT 'coupon_offers', count(*), min(date_received), max(date_received),
       CAST(NULL AS DATE), CAST(NULL AS DATE) FROM clean_offers"""

DAILY_REDEMPTION_SQL = CLEAN_VIEWS_SQL + """
SELECT date_received, count(*) AS received, count(date_paid) AS redeemed,
       count(date_paid) / count(*) AS redeem_ratio
FROM clean_log WHERE date_received IS NOT NULL GROUP BY ALL"""

REDEMPTION_GAP_SUMMARY_SQL = CLEAN_VIEWS_SQL + """
SELECT count(*) AS n, avg(g) AS mean, stddev_samp(g) AS std, min(g) AS min,
       quantile_cont(g, 0.25) AS q25, quantile_cont(g, 0.5) AS median,
       quantile_cont(g, 0.75) AS q75, max(g) AS max
FROM (SELECT CAST(date_paid - date_received AS INTEGER) AS g FROM clean_log
      WHERE date_received IS NOT NULL AND date_paid IS NOT NULL)"""

ONLINE_ACTION_SUMMARY_SQL = CLEAN_VIEWS_SQL + """
SELECT merchant_id, CAST(date_trunc('month', coalesce(date_paid, date_received)) AS DATE) AS month,
       count(*) FILTER (WHERE action = 0) AS clicks, count(*) FILTER (WHERE action = 1) AS purchases,
       count(*) FILTER (WHERE action = 2) AS receipts,
       count(*) FILTER (WHERE action = 1 AND coupon_id IS NOT NULL) AS coupon_purchases,
       count(DISTINCT user_id) AS users
FROM clean_web WHERE coalesce(date_paid, date_received) IS NOT NULL GROUP BY ALL"""
