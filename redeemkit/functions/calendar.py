"""Calendar features of receipt dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day all recipe-B "days_distance" values are measured from.
DEFAULT_ANCHOR = dt.date(2016, 6, 30)


def weekday_from_monday0(d: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(d)


def weekday_from_monday1(d: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(d) + F.lit(1)


def is_weekend(d: Column) -> Column:
    return F.when(d.isNull(), F.lit(None)).otherwise(
        F.when(F.weekday(d) >= 5, F.lit(1)).otherwise(F.lit(0))).cast("int")


def days_from_anchor(d: Column, anchor: dt.date = DEFAULT_ANCHOR) -> Column:
    """Days from ``anchor`` to ``d``; negative before it."""
    return F.datediff(d, F.lit(anchor))


def weekday_one_hot(d: Column, prefix: str = "weekday_") -> list[Column]:
    """Seven 0/1 columns ``weekday_1`` .. ``weekday_7``; all 0 for a missing date."""
    wd = weekday_from_monday1(d)
    return [F.when(wd == i, F.lit(1)).otherwise(F.lit(0)).alias(f"{prefix}{i}") for i in range(1, 8)]
