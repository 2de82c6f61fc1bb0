"""Cleaned inputs for the jobs: raw scan, optional pushed-down hint, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from redeemkit.sources.raw import read_raw
from redeemkit.sources.validate import clean


def cleaned(spark: SparkSession, data_dir: str, table: str,
            hint: Column | None = None) -> DataFrame:
    """Typed, validated rows of ``table``.

    ``hint`` is a predicate over the *raw* columns that every wanted row
    satisfies (see :func:`redeemkit.functions.dates.raw_range_hint`); it is
    applied before validation so that Parquet can skip row groups.  It must
    never exclude a row the caller's exact filter keeps.
    """
    raw = read_raw(spark, data_dir, table)
    if hint is not None:
        raw = raw.where(hint)
    return clean(raw, table)


def coupon_log(spark: SparkSession, data_dir: str, hint: Column | None = None) -> DataFrame:
    return cleaned(spark, data_dir, "coupon_log", hint)


def web_actions(spark: SparkSession, data_dir: str, hint: Column | None = None) -> DataFrame:
    return cleaned(spark, data_dir, "web_actions", hint)


def coupon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "coupon_offers")


def discount_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "discount_codes")
