"""Delay curves equal the definition, receipt by receipt."""

import datetime as dt

import pytest

from redeemkit.plans import delays
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(delays.redemption_delay_curve(spark, folder), folder, delays.REDEMPTION_DELAY_CURVE_SQL)


def test_recent_coupons_count_while_they_are_watched(spark):
    day = lambda n: dt.date(2016, 6, n)
    rows = [(1, day(1), day(1)), (1, day(1), day(6)), (1, day(1), None), (1, day(28), None), (1, day(20), dt.date(2016, 7, 3)), (1, day(9), day(8)),
            (2, day(1), day(3)), (2, day(1), day(3)), (3, day(1), None)]
    receipts = spark.createDataFrame(rows, "shop int, date_received date, date_paid date")
    got = [tuple(r) for r in delays.redeemed_shares(receipts, ["shop"]).orderBy("shop", "delay_days").collect()]
    assert [r[:4] for r in got] == [(1, 0, 1, 5), (1, 5, 1, 3), (2, 2, 2, 2)]
    assert [r[4] for r in got] == pytest.approx([0.2, 1 - 0.8 * 2 / 3, 1.0])
