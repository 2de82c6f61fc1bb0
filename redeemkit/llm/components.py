"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.sources import storage


def components(links: DataFrame, run: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round, a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shrink fast.  Labels are stored
    every round, which also cuts the lineage.
    """
    both = storage.staged(links.select("a", "b").union(links.select("b", "a")).distinct(), run, "edges")
    labels = storage.staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), run, "labels-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        own = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("new"))
        jump = own.select(F.col("node").alias("new"), F.col("new").alias("next"))
        labels = storage.staged(own.join(jump, "new").select("node", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved")),
                                run, f"labels-{turn}")
        if not labels.where("moved").limit(1).count():
            return labels.select("node", F.col("label").alias("component"))
