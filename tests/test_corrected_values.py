"""Expected values written by hand for rows whose treatment is easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from redeemkit.functions import discount
from redeemkit.plans import folds


@pytest.mark.parametrize("text, rate", [("0.9", 0.9), ("20:5", 0.75), (" 0.9", None), ("0.9d", None), ("NaN", None),
                                        (" 20:5", None), ("1e1", None), ("", None)])
def test_only_plain_numbers_are_discounts(spark, text, rate):
    row = spark.createDataFrame([(text,)], "t string").select(discount.price_rate(F.col("t")).alias("r")).first()
    assert row["r"] == (None if rate is None else pytest.approx(rate))


def test_history_hint_keeps_rows_whose_coupon_is_missing_as_text(spark):
    row = spark.createDataFrame([("null", "20160301", None)], "coupon_id string, date_received string, date_paid string")
    assert row.where(folds.history_hint(folds.fold("A", 2))).count() == 1
