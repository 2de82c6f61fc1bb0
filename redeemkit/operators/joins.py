"""Equi-joins on keys that may hold NULL values which should match each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
            nullable: tuple[str, ...] = ("coupon_id",)) -> DataFrame:
    """Join on ``keys``; keys named in ``nullable`` match NULL to NULL.

    Non-nullable keys use a plain ``USING`` join; nullable ones are compared
    with ``<=>``, which Spark still plans as a hash/sort-merge equi-join.
    The result has each key once (the left side's) followed by the other
    columns.  The join strategy (broadcast or sort-merge, skew splitting) is
    left to the optimizer and adaptive execution, which measure the sides at
    run time.
    """
    null_keys = [k for k in keys if k in nullable]
    if not null_keys:
        return left.join(right, keys, how)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
