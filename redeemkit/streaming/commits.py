"""Exactly-once output of ``foreachBatch`` micro-batches.

A micro-batch may run again after a stop: Spark replays every batch whose
completion it had not yet recorded in the query's checkpoint.  Each batch
therefore writes its tables to a fresh attempt folder,

    <out>/<table>/batch_id=<id>/attempt=<uuid>/

and only then a commit marker ``<out>/_commits/batch_id=<id>/attempt=<uuid>``.
A replayed batch whose marker exists is skipped; a replay of a batch that
died half-way writes a new attempt.  Readers join each table with the
markers, so rows of uncommitted attempts are never read and no batch is
counted twice.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.sources.storage import glob_paths

COMMITS = "_commits"


def is_batch_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    return bool(glob_paths(spark, os.path.join(out_dir, COMMITS, f"batch_id={batch_id}", "*", "_SUCCESS")))


def batch_writer(out_dir: str, tables: Callable[[DataFrame], dict[str, DataFrame]]):
    """``foreachBatch`` function writing ``tables(batch)`` once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_batch_committed(spark, out_dir, batch_id):
            return
        attempt = uuid.uuid4().hex
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, df in tables(batch).items():
                df.write.mode("errorifexists").parquet(
                    os.path.join(out_dir, name, f"batch_id={batch_id}", f"attempt={attempt}"))
        finally:
            batch.unpersist()
        marker = spark.range(1).select(F.lit(batch_id).alias("marker_batch"))
        marker.write.mode("errorifexists").parquet(
            os.path.join(out_dir, COMMITS, f"batch_id={batch_id}", f"attempt={attempt}"))

    return write


def committed(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    """Rows of table ``name`` from committed attempts, with their ``batch_id``.

    ``schema`` is the table's schema without the two folder columns.
    """
    marks = os.path.join(out_dir, COMMITS)
    table = os.path.join(out_dir, name)
    full = schema.add("batch_id", "long").add("attempt", "string")
    if not glob_paths(spark, os.path.join(marks, "*", "*", "_SUCCESS")):
        return spark.createDataFrame([], full).drop("attempt")
    commits = spark.read.parquet(marks).select("batch_id", "attempt").distinct()
    rows = spark.read.schema(full).parquet(table) if glob_paths(spark, table) else spark.createDataFrame([], full)
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For an update-mode changelog, each key's row from its last batch."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])
