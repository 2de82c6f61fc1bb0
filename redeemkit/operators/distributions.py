"""Compare two distributions from merged value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges per group; the running sum of each range is its own task's work.
RANGES = 64


def largest_gap(counts: DataFrame, group: str, value: str = "value", sides: tuple[str, str] = ("a", "b"),
                ranges: int = RANGES) -> DataFrame:
    """Per ``group``, the means of both sides and the largest distance between their distributions.

    ``counts`` has one row per group and value with the number of rows on
    each side.  The distance is the largest difference, over all values,
    between the shares of rows at or below the value (the Kolmogorov-Smirnov
    statistic).  Running sums are taken inside ranges of values and then
    shifted by the sums of the lower ranges, so no group is ordered by one
    task.  The ranges only balance the work; the result is exact.  A mean
    without rows is NULL, and so is the distance if either side has none.

    Returns ``group``, ``<side>_mean`` for each side and ``gap``.  ``counts`` is read
    twice and should be a stored table.
    """
    probs = [i / ranges for i in range(1, ranges)]
    # One row per group, each with at most ``ranges`` cuts.
    cuts = counts.groupBy(group).agg(F.percentile_approx(value, probs, 1000).alias("__cuts"))
    placed = counts.join(cuts, group).withColumn("__range", F.size(F.filter("__cuts", lambda c: c < F.col(value)))).drop("__cuts")

    sums = placed.groupBy(group, "__range").agg(
        *(F.sum(s).alias(f"__{s}") for s in sides), *(F.sum(F.col(value) * F.col(s)).alias(f"__{s}_weighted") for s in sides))
    lower = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    some = lambda c: F.nullif(F.sum(c).over(whole), F.lit(0))
    bounds = sums.select(
        group, "__range", *(F.coalesce(F.sum(f"__{s}").over(lower), F.lit(0)).alias(f"__{s}_below") for s in sides),
        *(some(f"__{s}").alias(f"__{s}_rows") for s in sides),
        *((F.sum(f"__{s}_weighted").over(whole) / some(f"__{s}")).alias(f"{s}_mean") for s in sides))

    up_to = Window.partitionBy(group, "__range").orderBy(value)
    running = placed.select(group, "__range", *(F.sum(s).over(up_to).alias(f"__{s}_here") for s in sides))
    share = lambda s: (F.col(f"__{s}_below") + F.col(f"__{s}_here")) / F.col(f"__{s}_rows")
    return (running.join(bounds, [group, "__range"]).groupBy(group)
            .agg(*(F.first(f"{s}_mean").alias(f"{s}_mean") for s in sides), F.max(F.abs(share(sides[0]) - share(sides[1]))).alias("gap")))
