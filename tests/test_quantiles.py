"""Exact score summaries against pandas' ``describe`` on rows built here."""

import math
import random

import pandas as pd
import pytest

from redeemkit.operators.quantiles import summary


def _expected(values):
    s = pd.Series([v for v in values if v is not None and not math.isnan(v)], dtype="float64")
    d = s.describe()
    return {"count": int(d["count"]), "mean": d["mean"], "std": d["std"], "min": d["min"],
            "q25": d["25%"], "median": d["50%"], "q75": d["75%"], "max": d["max"]}


def _check(spark, values, partitions=7):
    df = spark.createDataFrame([(v,) for v in values], "score double").repartition(partitions)
    got = summary(df, "score").collect()
    assert len(got) == 1
    row = got[0].asDict()
    want = _expected(values)
    assert row["count"] == want["count"]
    for k in ("mean", "std", "min", "q25", "median", "q75", "max"):
        if want[k] is None or (isinstance(want[k], float) and math.isnan(want[k])):
            assert row[k] is None, k
        else:
            assert row[k] == pytest.approx(want[k], rel=1e-12, abs=1e-12), k


def test_summary_matches_pandas(spark):
    rng = random.Random(7)
    values = [rng.random() for _ in range(997)] + [None, float("nan"), None]
    _check(spark, values)


def test_summary_with_one_hot_value(spark):
    # a third of the rows share one score, the rest are spread out
    rng = random.Random(3)
    values = [0.5] * 400 + [rng.uniform(-1, 2) for _ in range(800)]
    rng.shuffle(values)
    _check(spark, values, partitions=5)


def test_summary_of_one_and_of_no_values(spark):
    _check(spark, [0.25, None])
    df = spark.createDataFrame([(None,)], "score double")
    row = summary(df, "score").collect()[0]
    assert row["count"] == 0 and row["median"] is None and row["mean"] is None


def test_summary_of_integer_column_with_repeats(spark):
    values = [float(v) for v in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9]]
    _check(spark, values, partitions=3)
