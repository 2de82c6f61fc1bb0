"""Which predictors have shifted between the receipts a model learned from and the offers it scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators.distributions import largest_gap
from redeemkit.plans import recipe_c
from redeemkit.sources.storage import new_run_dir, staged


def value_counts(train: DataFrame, scoring: DataFrame, predictors: list[str]) -> DataFrame:
    """``predictor``, ``value``, and how many rows of each matrix (``train``, ``score``) have that value."""
    def side(df: DataFrame, mine: str) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("value")) for p in predictors))
        return df.select(F.inline(cells), *(F.lit(int(s == mine)).alias(s) for s in ("train", "score")))

    rows = side(train, "train").unionByName(side(scoring, "score"))
    return rows.groupBy("predictor", "value").agg(F.sum("train").alias("train"), F.sum("score").alias("score"))


def drift(train: DataFrame, scoring: DataFrame, predictors: list[str]) -> DataFrame:
    """One row per predictor: both means, and the largest difference between both distributions (0 to 1)."""
    spark = train.sparkSession
    counts = staged(value_counts(train, scoring, predictors), new_run_dir(spark, "drift"), "value_counts")
    gaps = largest_gap(counts, "predictor", sides=("train", "score"))
    names = spark.createDataFrame([(p,) for p in predictors], "predictor string")
    return names.join(gaps, "predictor", "left").select("predictor", "train_mean", "score_mean", F.col("gap").alias("drift"))


def predictor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of recipe C's 40 predictors from the labelled receipts to the July offers.

    A discount without a price rate counts as full price.
    """
    full_price = lambda matrix: matrix.na.fill(1.0, subset=["discount_rate"]).na.fill(0, subset=recipe_c.PREDICTORS)
    return drift(full_price(recipe_c.training_matrix(spark, data_dir)), full_price(recipe_c.scoring_matrix(spark, data_dir)), recipe_c.PREDICTORS)
