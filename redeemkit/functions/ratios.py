"""Null-propagating arithmetic: a zero divisor or a missing operand gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def nullif_zero(c: Column) -> Column:
    return F.nullif(c, F.lit(0))
