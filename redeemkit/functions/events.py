"""Row classes of the offline and online logs, and redemption labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Redemption within this many days of receipt counts as a positive.
HORIZON_DAYS = 15


def has_coupon() -> Column:
    return F.col("coupon_id").isNotNull()


def received() -> Column:
    return F.col("date_received").isNotNull()


def paid() -> Column:
    return F.col("date_paid").isNotNull()


def used() -> Column:
    """A coupon that was spent."""
    return has_coupon() & paid()


def unused() -> Column:
    return has_coupon() & ~paid()


def plain() -> Column:
    """A purchase without coupon."""
    return ~has_coupon() & paid()


def redeemed() -> Column:
    """Receipt and purchase both present."""
    return received() & paid()


def gap() -> Column:
    """Days from receipt to purchase, NULL unless both are present."""
    return F.datediff(F.col("date_paid"), F.col("date_received"))


def in_time(horizon: int = HORIZON_DAYS) -> Column:
    """Paid at most ``horizon`` days after receipt; no lower bound."""
    return paid() & (gap() <= F.lit(horizon))


def label_binary(horizon: int = HORIZON_DAYS) -> Column:
    """1 if redeemed in time, else 0."""
    return F.when(in_time(horizon), F.lit(1)).otherwise(F.lit(0))


def label_three_way(horizon: int = HORIZON_DAYS) -> Column:
    """1 in time, -1 redeemed late, 0 never paid."""
    return (F.when(~paid(), F.lit(0))
            .when(gap() <= F.lit(horizon), F.lit(1))
            .otherwise(F.lit(-1)))


def label_with_missing(horizon: int = HORIZON_DAYS) -> Column:
    """-1 without a receipt, otherwise :func:`label_binary`."""
    return F.when(~received(), F.lit(-1)).otherwise(label_binary(horizon))


def count_if(cond: Column) -> Column:
    """Rows matching ``cond``; 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def count_or_null(cond: Column) -> Column:
    """Rows matching ``cond``; NULL when none."""
    return F.sum(F.when(cond, F.lit(1)).cast("long"))


def count_distinct_if(c: Column, cond: Column) -> Column:
    return F.count_distinct(F.when(cond, c))


def cadence(day: Column, cond: Column | None = None, over: Callable[[Column], Column] = lambda total: total) -> Column:
    """Mean days between events: (last - first) / (events - 1), NULL for one event.

    ``over`` may put the aggregates over a window.
    """
    d = day if cond is None else F.when(cond, day)
    return F.try_divide(F.datediff(over(F.max(d)), over(F.min(d))).cast("double"),
                        (over(F.count(d)) - F.lit(1)).cast("double"))
