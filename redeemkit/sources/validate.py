"""Validation rules of the three activity tables.

Each table has a *reason* expression: NULL for a good row, otherwise the
first rule the row breaks.  Good rows are converted to their typed form
(the text ``null`` becomes missing, compact dates become DATE); bad rows go
to a quarantine table with their raw values and the reason.  Both sides are
plain filters over one scan, so validation is a narrow, shuffle-free stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.dates import is_bad_compact, parse_compact
from redeemkit.sources.exports import NULL_TOKEN


def null_token_to_missing(c: Column) -> Column:
    return F.when(c != F.lit(NULL_TOKEN), c)


def _date_reason(name: str) -> tuple[Column, str]:
    return is_bad_compact(null_token_to_missing(F.col(name))), f"bad_{name}"


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _distance_rule() -> tuple[Column, str]:
    d = F.col("distance")
    return d.isNotNull() & ((d < 0) | (d > 10)), "distance_out_of_range"


def coupon_log_reason() -> Column:
    return _first_reason([_date_reason("date_received"), _date_reason("date_paid"),
                          _distance_rule()])


def web_actions_reason() -> Column:
    a = F.col("action")
    return _first_reason([_date_reason("date_received"), _date_reason("date_paid"),
                          (a.isNull() | ~a.isin(0, 1, 2), "bad_action")])


def coupon_offers_reason() -> Column:
    d = F.col("date_received")
    return _first_reason([(d.isNull() | is_bad_compact(d), "bad_date_received"),
                          _distance_rule()])


def typed_coupon_log(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id", "merchant_id", "coupon_id",
        null_token_to_missing(F.col("discount_raw")).alias("discount_raw"),
        "distance",
        parse_compact(null_token_to_missing(F.col("date_received"))).alias("date_received"),
        parse_compact(null_token_to_missing(F.col("date_paid"))).alias("date_paid"),
        "ingested_at",
    )


def typed_web_actions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id", "merchant_id", "action",
        null_token_to_missing(F.col("coupon_id")).alias("coupon_id"),
        null_token_to_missing(F.col("discount_raw")).alias("discount_raw"),
        parse_compact(null_token_to_missing(F.col("date_received"))).alias("date_received"),
        parse_compact(null_token_to_missing(F.col("date_paid"))).alias("date_paid"),
        "ingested_at",
    )


def typed_coupon_offers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id", "merchant_id", "coupon_id",
        null_token_to_missing(F.col("discount_raw")).alias("discount_raw"),
        "distance",
        parse_compact(F.col("date_received")).alias("date_received"),
    )


RULES = {
    "coupon_log": (coupon_log_reason, typed_coupon_log),
    "web_actions": (web_actions_reason, typed_web_actions),
    "coupon_offers": (coupon_offers_reason, typed_coupon_offers),
}


def split_valid(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, raw bad rows with a ``reason`` column)."""
    reason, to_typed = RULES[table]
    good = to_typed(raw.where(reason().isNull()))
    bad = raw.withColumn("reason", reason()).where(F.col("reason").isNotNull())
    return good, bad


def clean(raw: DataFrame, table: str) -> DataFrame:
    """Typed good rows only."""
    reason, to_typed = RULES[table]
    return to_typed(raw.where(reason().isNull()))
