"""Pearson correlation between every pair of per-user history features."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.plans import recipe_c
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long table (feature_a, feature_b, r) over unordered pairs, feature_a < feature_b.

    All pair moments come from one aggregation pass.  A constant column has
    no correlation, so r is NULL there instead of an error.
    """
    pairs = [tuple(sorted(p)) for p in itertools.combinations(cols, 2)]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.when(F.regr_sxx(y, x) * F.regr_syy(y, x) > 0, r).alias("r")))
    one = df.agg(F.array(*aggs).alias("__pairs"))
    return one.select(F.explode("__pairs").alias("p")).select("p.feature_a", "p.feature_b", "p.r")


def user_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of recipe C's ten per-user features over all users."""
    users = recipe_c.user_features_c(spark, data_dir)
    return pairwise_correlation(users, recipe_c.USER_FEATURES)


def _corr_sql() -> str:
    cols = sorted(recipe_c.USER_FEATURES)
    parts = [f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
             f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({b}, {a}) END AS r FROM u"
             for a, b in itertools.combinations(cols, 2)]
    return (CLEAN_VIEWS_SQL + recipe_c._HC + ", u AS (" + recipe_c._USER_C + ")\n"
            + "\nUNION ALL ".join(parts))


USER_FEATURE_CORRELATIONS_SQL = _corr_sql()
