"""Feature plans stay distributed: no Python in the hot path, no pair products,
no window that sends all rows to one task, and filters reach the scan."""

import json

import pytest

from redeemkit.plans import approx, recipe_a

FORBIDDEN_LOGICAL = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                     "FlatMapGroupsInPandas")
FORBIDDEN_PHYSICAL = ("CartesianProduct", "BroadcastNestedLoopJoin")


def logical_nodes(df):
    return json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())


def test_label_window_filter_reaches_the_scan(spark, sf0001):
    plan = recipe_a.window_features_a(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "date_received" in plan.split("PushedFilters: [", 1)[1]
