"""Receipt-sequence features: what happened on earlier and later days.

Everything is computed on the *day grain*: rows are first counted per
(group keys, day), which bounds each window partition by the number of
distinct days of a group (at most the length of the label window) however
many rows a hot customer or coupon has.  The per-day results are then
joined back to the rows.  Same-day rows count as neither earlier nor later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_profile(x: DataFrame, keys: list[str], day: str = "date_received",
                prefix: str = "") -> DataFrame:
    """Per (keys, day): rows that day, rows on earlier / later days, and the
    nearest earlier / later day (NULL if none)."""
    daily = x.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(
        F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy(day)
    w_all = Window.partitionBy(*keys)
    before = F.coalesce(
        F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return daily.select(
        *keys, day,
        F.col("__n").alias(f"{prefix}same_day"),
        before.alias(f"{prefix}before"),
        (F.sum("__n").over(w_all) - before - F.col("__n")).alias(f"{prefix}after"),
        F.lag(day).over(w).alias(f"{prefix}prev_day"),
        F.lead(day).over(w).alias(f"{prefix}next_day"),
        F.count(F.lit(1)).over(w_all).alias(f"{prefix}days"),
    )
