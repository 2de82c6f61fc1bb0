"""Features without look-ahead: equal to a count over all earlier rows, and blind to later ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from redeemkit.plans import point_in_time
from redeemkit.sources import inputs
from redeemkit.sources.schemas import SOURCE_COLUMNS
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_counts_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(point_in_time.point_in_time_receipt_features(spark, folder), folder, point_in_time.POINT_IN_TIME_RECEIPT_FEATURES_SQL)


def test_later_rows_change_nothing(spark, sf0001):
    log = inputs.coupon_log(spark, sf0001).select(*SOURCE_COLUMNS).distinct()
    day = dt.date(2016, 4, 1)
    later = lambda c: F.coalesce(F.col(c) >= F.lit(day), F.lit(True))
    of_day = lambda rows: point_in_time.receipt_features(rows).where(F.col("date_received") == F.lit(day))
    known = log.where(~(later("date_received") & later("date_paid")) | (F.col("date_received") == F.lit(day)))
    assert known.count() < log.count()
    whole, early = of_day(log), of_day(known)
    assert whole.count() == early.count() > 0 and whole.exceptAll(early).count() == 0


def test_a_shop_in_most_rows_is_dealt_by_day(spark):
    """Running sums see one row a day, and the receipts join on the day as well."""
    rows = [(u, 1, 5, "20:5", 2, dt.date(2016, 3, 1 + u % 20), dt.date(2016, 3, 2 + u % 20)) for u in range(2000)]
    log = spark.createDataFrame(rows, "user_id long, merchant_id long, coupon_id long, discount_raw string, distance int, date_received date, date_paid date")
    assert point_in_time.before_each_day(point_in_time.daily_counts(log), "merchant").count() == 20
    got = {r["date_received"].day: r for r in point_in_time.receipt_features(log).collect()}
    assert [got[d]["merchant_receipts"] for d in (1, 2, 20)] == [0, 100, 1900]
    assert [got[d]["merchant_redemptions"] for d in (1, 2, 3, 20)] == [0, 0, 100, 1800]
