"""Exact order statistics of a column without gathering it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Quantiles of a summary and their output names.
SUMMARY_QUANTILES = [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]


def ranked_values(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Non-missing values of ``col`` as doubles with their 0-based rank ``__rank`` in sorted order,
    and a one-row table with their number ``__n``.

    The values are range-partitioned and sorted locally; a tiebreak column
    lets repeats of one value spread over several partitions, so a value
    holding a large share of the rows does not land in one task.  Each
    partition's offset comes from one count per partition.  The ranked
    rows are checkpointed, so the positions stay fixed when a lost task is
    recomputed.
    """
    from redeemkit.sources.storage import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    v = F.col(col).cast("double")
    values = (df.select(v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
              .withColumn("__t", F.monotonically_increasing_id()))
    parts = (values.repartitionByRange("__v", "__t").sortWithinPartitions("__v", "__t")
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__i", F.monotonically_increasing_id())
             .drop("__t").checkpoint(eager=True))
    starts = parts.groupBy("__pid").agg(F.min("__i").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per partition of the sort, so the broadcast side is bounded by the partition count.
    out = parts.join(F.broadcast(starts.select("__pid", "__first", "__offset")), "__pid")
    ranked = out.select("__v", (F.col("__offset") + F.col("__i") - F.col("__first")).alias("__rank"))
    return ranked, starts.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__n"))


def _targets(n: DataFrame, probs: list[float]) -> DataFrame:
    """Per needed rank, the tags ``"<i>lo"`` / ``"<i>hi"`` of the quantiles that read it.

    Quantile ``p`` of ``n`` values sits at position ``p * (n - 1)``, between
    the order statistics at its floor and its ceiling.  ``n`` is the
    one-row count of the values.
    """
    rows = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("__n") - 1)
        rows.append(F.struct(F.floor(pos).alias("__rank"), F.lit(f"{i}lo").alias("tag")))
        rows.append(F.struct(F.ceil(pos).alias("__rank"), F.lit(f"{i}hi").alias("tag")))
    tags = n.where(F.col("__n") > 0).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    return tags.groupBy("__rank").agg(F.collect_set("tag").alias("__tags"))


def summary(df: DataFrame, col: str, quantiles: list[tuple[float, str]] = SUMMARY_QUANTILES) -> DataFrame:
    """One row: count, mean, sample standard deviation, min, the quantiles and max of ``col``.

    Missing values (NULL, NaN) are left out.  Quantiles interpolate linearly
    between neighbouring order statistics; every figure is exact.
    """
    ranked, n = ranked_values(df, col)
    probs = [p for p, _ in quantiles]
    # At most two rows per quantile: a size bound fixed by the caller.
    tagged = ranked.join(F.broadcast(_targets(n, probs)), "__rank", "left")
    v, count = F.col("__v"), F.col("count")

    def at(tag: str):
        return F.max(F.when(F.array_contains(F.col("__tags"), tag), v))

    aggs = [F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]
    for i in range(len(probs)):
        aggs += [at(f"{i}lo").alias(f"__{i}lo"), at(f"{i}hi").alias(f"__{i}hi")]
    out = tagged.agg(*aggs)
    cols = [F.col("count"), F.col("mean"), F.col("std"), F.col("min")]
    for i, (p, name) in enumerate(quantiles):
        pos = F.lit(p) * (count - 1)
        lo, hi = F.col(f"__{i}lo"), F.col(f"__{i}hi")
        cols.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return out.select(*cols, F.col("max"))
