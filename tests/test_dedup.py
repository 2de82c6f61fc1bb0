"""Repeated rows of a log are collapsed in tasks of bounded size."""

from redeemkit.operators import dedup


def test_tasks_grow_in_number_not_in_size(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 3), (2, "x", 4)], "k long, text string, ingested_at long")
    found = dedup.collapse_copies(rows, ["k", "text"], rows=20 * dedup.TASK_ROWS)
    assert sorted(map(tuple, found.collect())) == [(1, None, 2, 3), (2, "x", 1, 4)]
    assert found.rdd.getNumPartitions() == 20
