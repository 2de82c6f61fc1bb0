"""Customer totals on each receipt, from one shuffle of the customer's rows."""

import datetime as dt

from redeemkit.plans import recipe_a

ROWS = "user_id long, merchant_id long, coupon_id long, discount_raw string, distance int, date_received date, date_paid date"


def may(day):
    return dt.date(2016, 5, day)


def test_totals_of_a_customers_rows(spark):
    history = spark.createDataFrame([
        (1, 10, 7, "30:5", 2, may(1), may(3)),
        (1, 10, 7, "30:5", 2, may(1), may(3)),
        (1, 11, None, None, None, None, may(2)),
        (2, 10, 7, "30:5", 2, may(1), may(3))], ROWS)
    receipts = spark.createDataFrame([
        (1, 10, 7, "30:5", 2, may(20), None),
        (1, 10, 7, "30:5", 2, may(20), None),
        (1, 12, 8, "0.9", 2, may(25), None),
        (3, 10, None, None, 2, may(20), None)], ROWS)
    columns = ["user_id", "coupon_id", "o1", "o2", "o3", "o4", "o5", "o6", "o9", "o12", "o17", "o18",
               "u2", "u32", "u41", "u47", "um1", "um9", "um10"]
    got = sorted(map(tuple, recipe_a.with_customer_stats(receipts, history).select(*columns).collect()), key=str)
    first = (1, 7, 3, 2, 0, 1, 0, 0, 2, 2, -1, 5, 2, 1, 2, 2, 2, 2, 1)
    assert got == [first, first,
                   (1, 8, 3, 1, 2, 0, 0, 0, 2, 2, 5, -1, 2, 1, None, None, None, 2, 1),
                   (3, None, 1, 1, 0, 0, 0, 0, 1, 0, -1, -1, None, None, None, None, None, None, None)]


def test_equal_receipts_are_numbered(spark):
    rows = spark.createDataFrame([(1, 10, 7, None, None, may(20), None)] * 3 + [(1, 10, 7, None, 2, may(20), None)], ROWS)
    got = recipe_a.with_customer_stats(rows, rows).select("distance", "copy").collect()
    assert sorted(map(tuple, got), key=str) == [(2, 1), (None, 1), (None, 2), (None, 3)]


def test_receipts_are_shuffled_few_times(spark):
    rows = spark.createDataFrame([(1, 10, 7, "30:5", 2, may(20), None)], ROWS)
    plan = recipe_a.with_customer_stats(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_partitions_grow_in_number_not_in_size(spark):
    rows = 1000 * recipe_a.CUSTOMER_ROWS
    assert recipe_a.customer_partitions(spark, rows) == 1000 and recipe_a.customer_partitions(spark, rows + 1) == 1001
    receipts = spark.createDataFrame([(i, 10, 7, "30:5", 2, may(20), None) for i in range(50)], ROWS)
    assert recipe_a.with_customer_stats(receipts, receipts, parts=23).rdd.getNumPartitions() == 23


def test_known_totals_reach_receipts_and_count_nowhere(spark):
    receipts = spark.createDataFrame([(1, 10, 7, "30:5", 2, may(20), None), (2, 10, 7, "30:5", 2, may(20), None)], ROWS)
    known = spark.createDataFrame([(1, 5), (3, 6)], "user_id long, clicks long")
    with_known = recipe_a.with_customer_stats(receipts, receipts, known=known)
    assert sorted(map(tuple, with_known.select("user_id", "clicks").collect())) == [(1, 5), (2, None)]
    assert sorted(map(tuple, with_known.drop("clicks").collect())) == sorted(map(tuple, recipe_a.with_customer_stats(receipts, receipts).collect()))
