"""Declared schemas: raw as delivered, and typed after validation."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COUPON_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("discount_raw", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_paid", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_WEB_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_raw", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_paid", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_COUPON_OFFERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("discount_raw", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("date_received", T.StringType()),
])

DISCOUNT_CODES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("discount_raw", T.StringType()),
])

RAW_SCHEMAS = {
    "coupon_log": RAW_COUPON_LOG,
    "web_actions": RAW_WEB_ACTIONS,
    "coupon_offers": RAW_COUPON_OFFERS,
    "discount_codes": DISCOUNT_CODES,
}

#: The seven columns that identify a source row of the offline log.
SOURCE_COLUMNS = ["user_id", "merchant_id", "coupon_id", "discount_raw",
                  "distance", "date_received", "date_paid"]

OFFER_COLUMNS = ["user_id", "merchant_id", "coupon_id", "discount_raw",
                 "distance", "date_received"]


def typed(raw: T.StructType) -> T.StructType:
    """The raw schema with every ``date_*`` column as DATE."""
    return T.StructType([
        T.StructField(f.name, T.DateType() if f.name.startswith("date_") else f.dataType)
        for f in raw.fields
    ])
