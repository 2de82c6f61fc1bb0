"""Which feature recipe predicts best, on the same receipts and with the same model settings."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.functions import events as ev
from redeemkit.ml import models, validation
from redeemkit.ml.presets import RECIPE_C_BOOSTED_2, Boosting
from redeemkit.plans import labels, modeling, recipe_a, recipe_b, recipe_c
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import new_run_dir, staged


def held_out_scores(matrix: DataFrame, predictors: list[str], preset: Boosting, run: str) -> DataFrame:
    """``label`` and ``score`` of each held-out receipt, from a model fitted on the others.

    ``matrix`` has the source columns and the ``predictors``.  Equal rows count
    once; a receipt with several different rows gets their mean score.
    """
    rows = matrix.select(*dict.fromkeys([*SOURCE_COLUMNS, *predictors])).distinct().withColumn("label", ev.label_binary())
    rows = staged(labels.random_split(rows), run, "rows")
    model = models.fit(models.training_frame(rows.where("split = 'train'"), predictors), predictors, models.boosted_trees(preset))
    models.save(model, os.path.join(run, "model"))
    scored = models.score(model, rows.where("split = 'holdout'"), predictors)
    return staged(scored.groupBy(*SOURCE_COLUMNS).agg(F.max("label").alias("label"), F.avg("score").alias("score")), run, "scores")


def recipe_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each recipe on the same held-out fifth of the receipts of 16 May to 15 June.

    A round of boosting is a few short stages with few tasks each, so one fit
    leaves most of a cluster idle.  The recipes are fitted side by side.
    """
    run = new_run_dir(spark, "recipe_comparison_report")
    b = recipe_b.matrices(spark, data_dir, keep=("merchant_id", "discount_raw")).na.fill(recipe_a.UNKNOWN_DISTANCE, subset=modeling.B_DISTANCES)
    matrices = {
        "A": (recipe_a.matrices(spark, data_dir).where("fold = 2"), recipe_a.PREDICTORS),
        "B": (b.where("fold = 2"), recipe_b.PREDICTORS),
        "C": (recipe_c.training_matrix(spark, data_dir), recipe_c.PREDICTORS),
    }

    def measured(recipe: str) -> tuple:
        matrix, predictors = matrices[recipe]
        # Recipe B's month begins a day earlier.
        month = matrix.where(F.col("date_received").between(*map(F.lit, labels.VALIDATION)))
        scores = held_out_scores(month, predictors, RECIPE_C_BOOSTED_2, os.path.join(run, recipe))
        mean_auc, coupons = validation.mean_coupon_auc(scores)
        return recipe, scores.count(), coupons, validation.auc_of(scores), mean_auc

    with ThreadPoolExecutor(len(matrices)) as pool:
        report = [done.result() for done in [pool.submit(inheritable_thread_target(measured), recipe) for recipe in matrices]]
    return spark.createDataFrame(report, "recipe string, holdout_receipts bigint, coupons bigint, auc double, mean_coupon_auc double")
