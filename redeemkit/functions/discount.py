"""Discount texts: ``"x:y"`` saves y when spending at least x, ``"0.9"`` pays 0.9."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number(c: Column) -> Column:
    """The value of digits with an optional fraction; NULL for any other text, also with white space around."""
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def threshold(c: Column) -> Column:
    """Spend threshold x of an ``x:y`` discount, else NULL."""
    parts = F.split(c, ":")
    ok = c.contains(":") & (F.size(parts) == 2)
    return F.when(ok & _number(F.get(parts, 1)).isNotNull(), _number(F.get(parts, 0)))


def saving(c: Column) -> Column:
    """Saving y of an ``x:y`` discount, else NULL."""
    parts = F.split(c, ":")
    ok = c.contains(":") & (F.size(parts) == 2)
    return F.when(ok & _number(F.get(parts, 0)).isNotNull(), _number(F.get(parts, 1)))


def is_threshold(c: Column) -> Column:
    """1 for a parsable ``x:y`` discount, 0 otherwise (also for NULL)."""
    return F.when(threshold(c).isNotNull() & saving(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def price_rate(c: Column) -> Column:
    """Share of the price paid: ``1 - y/x`` for ``x:y`` (NULL when x is 0), else the number."""
    x, y = threshold(c), saving(c)
    return F.when(
        is_threshold(c) == 1, F.lit(1.0) - F.try_divide(y, x)
    ).otherwise(F.when(~c.contains(":"), _number(c)))


def terms(c: Column, prefix: str = "") -> list[Column]:
    """Threshold, saving, rate and flag as four named columns."""
    return [
        threshold(c).alias(f"{prefix}threshold"),
        saving(c).alias(f"{prefix}saving"),
        price_rate(c).alias(f"{prefix}rate"),
        is_threshold(c).alias(f"{prefix}is_threshold"),
    ]
