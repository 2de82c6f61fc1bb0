"""Reports on predictors and recipes judge held-out receipts fairly."""

import random
import threading

import pytest
from redeemkit.plans import comparison, importance


@pytest.fixture(scope="module")
def rows(spark):
    """The label follows ``told`` nearly always, and nothing else; ``same`` has one value."""
    draw = random.Random(3)
    made = [(i % 5 or None, draw.random(), draw.random(), 1.0) for i in range(600)]
    made = [(coupon, int((told > 0.5) != (draw.random() < 0.05)), told, noise, same) for coupon, told, noise, same in made]
    return spark.createDataFrame(made, "coupon_id long, label int, told double, noise double, same double")


def test_each_value_is_given_away_once(rows):
    paired = importance.with_partner(rows, "told", 1).select("told", "partner").toPandas()
    assert sorted(paired["told"]) == sorted(paired["partner"]) and len(paired) == 600
    assert abs(paired["told"].corr(paired["partner"])) < 0.2


def test_the_recipes_are_fitted_side_by_side(spark, sf0001, monkeypatch):
    all_begun = threading.Barrier(3)

    def scores(*_):
        all_begun.wait(120)
        return spark.createDataFrame([(7, 1, 0.9), (7, 0, 0.1)], "coupon_id long, label int, score double")

    monkeypatch.setattr(comparison, "held_out_scores", scores)
    assert [tuple(r) for r in comparison.recipe_comparison_report(spark, sf0001).collect()] == [(r, 2, 1, 1.0, 1.0) for r in "ABC"]
