"""The fold-tagged recipe A matrix agrees with the single-fold feature jobs.

The matrix builds all folds in shared aggregations and joins each key's
statistics once; the single-fold jobs build the same statistics for fold 2
on their own.  Fold 2's rows of the matrix must carry the same values.
"""

import pytest
from pyspark.sql import functions as F

from redeemkit.plans import folds, recipe_a
from redeemkit.sources import inputs
from redeemkit.sources.schemas import SOURCE_COLUMNS

ROW_KEYS = ["user_id", "merchant_id", "coupon_id", "discount_raw", "distance", "date_received",
            "date_paid"]


def _as_double(df, cols):
    return df.select(*ROW_KEYS, *[F.col(c).cast("double").alias(c) for c in cols])


@pytest.fixture(scope="module")
def fold2(spark, odd):
    m = recipe_a.recipe_a_feature_matrices(spark, odd)
    return m.where(F.col("fold") == 2).cache()


@pytest.mark.parametrize("job,cols", [
    (recipe_a.window_features_a, recipe_a.WINDOW),
    (recipe_a.receipt_sequence_features, recipe_a.SEQUENCE),
    (recipe_a.user_merchant_features_a, recipe_a.PAIR),
], ids=["window", "sequence", "user_merchant"])
def test_fold2_rows_match_single_fold_job(spark, odd, fold2, job, cols):
    got = _as_double(fold2, cols)
    want = _as_double(job(spark, odd).na.fill(recipe_a.UNKNOWN_DISTANCE, subset=["distance"]), cols)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_fold2_online_columns_match_online_job(spark, odd, fold2):
    online = recipe_a.online_features_a(spark, odd)
    got = fold2.select("user_id", *recipe_a.ONLINE).distinct()
    want = (fold2.select("user_id").distinct()
            .join(online, "user_id", "left").select("user_id", *recipe_a.ONLINE))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


@pytest.mark.parametrize("job,keys,cols,zero", [
    (recipe_a.user_features_a, ["user_id"], recipe_a.USER, ["u1"]),
    (recipe_a.merchant_features_a, ["merchant_id"], recipe_a.MERCHANT, ["m2"]),
    (recipe_a.coupon_features_a, ["coupon_id"], recipe_a.COUPON, []),
    (recipe_a.discount_usage_features_a, ["discount_raw"], recipe_a.DISCOUNT, []),
], ids=["user", "merchant", "coupon", "discount"])
def test_fold2_entity_columns_match_entity_job(spark, odd, fold2, job, keys, cols, zero):
    table = job(spark, odd)
    got = fold2.select(*keys, *cols).distinct()
    want = (fold2.select(*keys).distinct().join(table, keys, "left")
            .select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero else F.col(c)
                             for c in cols]))
    assert got.count() == want.count() > 0
    assert _as_double_keys(got, keys, cols).exceptAll(_as_double_keys(want, keys, cols)).count() == 0


def test_fold2_offer_columns_match_user_offer_job(spark, odd, fold2):
    keys = ["user_id", "coupon_id", "discount_raw"]
    cols = recipe_a.USER_COUPON + recipe_a.USER_DISCOUNT
    offers = fold2.where(F.col("coupon_id").isNotNull() & F.col("discount_raw").isNotNull())
    got = offers.select(*keys, *cols).distinct()
    want = offers.select(*keys).distinct().join(recipe_a.user_offer_features_a(spark, odd), keys, "left")
    assert got.count() == want.count() > 0
    assert _as_double_keys(got, keys, cols).exceptAll(_as_double_keys(want, keys, cols)).count() == 0


def _as_double_keys(df, keys, cols):
    # means of doubles may differ in the last bits with the order of summation
    return df.select(*keys, *[F.round(F.col(c).cast("double"), 9).alias(c) for c in cols])


@pytest.mark.parametrize("number", [1, 2, 3])
def test_each_fold_equals_its_own_matrix(spark, odd, number):
    f = folds.fold("A", number)
    log, web = inputs.coupon_log(spark, odd), inputs.web_actions(spark, odd)
    h = folds.history(log, f).select(*SOURCE_COLUMNS)
    h_on = folds.history(web, f).drop("ingested_at")
    if f.label is not None:
        x = folds.label_window(log, f).select(*SOURCE_COLUMNS)
    else:
        x = inputs.coupon_offers(spark, odd).select(
            *[F.lit(None).cast("date").alias(c) if c == "date_paid" else F.col(c) for c in SOURCE_COLUMNS])
    alone = recipe_a.fold_matrix(x, h, h_on, inputs.discount_codes(spark, odd), F.lit(f.label is not None))
    tagged = recipe_a.recipe_a_feature_matrices(spark, odd).where(F.col("fold") == number).drop("fold")
    assert tagged.columns == alone.columns
    keys = [c for c, t in alone.dtypes if t not in ("double", "float")]
    cols = [c for c in alone.columns if c not in keys]
    a, b = _as_double_keys(alone, keys, cols), _as_double_keys(tagged, keys, cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
