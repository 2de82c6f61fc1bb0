"""Mergeable sketches for approximate distinct counts and quantiles.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
each mapper builds a fixed-size sketch per group, so a hot group costs one
sketch per partition instead of one row per distinct value, and sketches
of different groups or tables can be unioned afterwards.  For small
cardinalities the sketch stores the hashed values themselves and is exact
up to hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: log2 of the number of HLL buckets; relative standard error is about 1.04 / sqrt(2**k).
LG_K_5PCT = 12
LG_K_2PCT = 14


def distinct_sketch(c: Column, lg_k: int = LG_K_5PCT) -> Column:
    return F.hll_sketch_agg(c, lg_k)


def estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def union(a: Column, b: Column) -> Column:
    """Union of two sketches; a NULL side stands for the empty set."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b, True))


def approx_median(c: Column, accuracy: int = 10_000) -> Column:
    """Median with rank error at most n / ``accuracy`` (Greenwald-Khanna summary)."""
    return F.percentile_approx(c, 0.5, accuracy)
