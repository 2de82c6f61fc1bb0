"""How much a fitted model relies on each of its predictors.

The values of one predictor are exchanged among held-out rows.  What the
ranking loses is what the model had from that predictor.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.ml import models
from redeemkit.ml.presets import RECIPE_C_BOOSTED_2
from redeemkit.operators.auc import grouped_auc
from redeemkit.operators.indexing import ranked
from redeemkit.plans import labels, recipe_c
from redeemkit.sources.storage import new_run_dir, staged

#: Marks the scores of the rows as they are.
UNCHANGED = -1


def with_partner(rows: DataFrame, column: str, seed: int) -> DataFrame:
    """``rows`` with ``partner``, the ``column`` of another row; each row's value is given away exactly once.

    The rows are put in two random orders, and each takes the value of the
    row at its place in the other order.
    """
    content = [F.col(c) for c in rows.columns]
    all_rows = rows.withColumn("_all", F.lit(0))
    mine, theirs = (ranked(all_rows, "_all", [F.xxhash64(F.lit(s), *content)], "_place") for s in (seed, seed + 1))
    return mine.join(theirs.select("_place", F.col(column).alias("partner")), "_place").drop("_place", "_all")


def importance(model: PipelineModel, held: DataFrame, predictors: list[str], run: str, seed: int = 100) -> DataFrame:
    """Per predictor, how far the AUC over all rows, and the mean AUC within coupons, drop without it.

    ``held`` has ``coupon_id``, ``label`` and the ``predictors``; a missing
    predictor is 0.  Rows without a coupon count in the first figure only.  A
    drop is null where its AUC is undefined, and 0 for a predictor that no
    tree uses.
    """
    trees = model.stages[-1]
    used = [i for i, weight in enumerate(trees.featureImportances.toArray()) if weight > 0]
    values = F.array(*(F.col(p).cast("double") for p in predictors)).alias("values")
    rows = with_partner(models.impute_zero(held, predictors).select("coupon_id", "label", values), "values", seed)
    rows = rows.withColumn("changed", F.explode(F.array(*map(F.lit, [UNCHANGED, *used]))))
    mixed = F.transform("values", lambda value, i: F.when(i == F.col("changed"), F.get("partner", i)).otherwise(value))
    scored = trees.transform(rows.select("coupon_id", "label", "changed", array_to_vector(mixed).alias("features")))
    scores = staged(scored.select("coupon_id", "label", "changed", F.get(vector_to_array("probability"), 1).alias("score")), run, "scores")

    overall = grouped_auc(scores, ["changed"]).withColumn("coupon_id", F.lit(0))
    coupons = grouped_auc(scores.where(F.col("coupon_id").isNotNull()), ["changed", "coupon_id"])

    def drops(aucs: DataFrame) -> dict[int, float]:
        aucs = staged(aucs.select("changed", "coupon_id", "auc"), run, "overall" if aucs is overall else "coupons")
        before = aucs.where(F.col("changed") == UNCHANGED).select("coupon_id", F.col("auc").alias("before"))
        return {r[0]: r[1] for r in aucs.join(before, "coupon_id").groupBy("changed").agg(F.avg(F.col("before") - F.col("auc"))).collect()}

    found = [drops(overall), drops(coupons)]
    # The unchanged rows stand for predictors that the model leaves out.
    report = [(p, *(d.get(i if i in used else UNCHANGED) for d in found)) for i, p in enumerate(predictors)]
    return held.sparkSession.createDataFrame(report, "predictor string, auc_drop double, coupon_auc_drop double")


def predictor_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of recipe C's 40 predictors adds to the ranking of a held-out fifth of the receipts."""
    run, p = new_run_dir(spark, "predictor_importance_report"), recipe_c.PREDICTORS
    matrix = labels.random_split(recipe_c.training_matrix(spark, data_dir)).select("coupon_id", "label", "split", *p)
    rows = staged(matrix, run, "rows")
    # Trees sample rows by their place, so equal input has to be laid out equally.
    train = models.training_frame(rows.where("split = 'train'").drop("split"), p)
    train = train.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *train.columns).sortWithinPartitions(*train.columns)
    model = models.fit(train, p, models.boosted_trees(RECIPE_C_BOOSTED_2))
    return importance(model, rows.where("split = 'holdout'"), p, run)
