"""Streaming jobs: final results, restarts with later arrivals, replayed batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from redeemkit.sources.raw import read_raw
from redeemkit.streaming.commits import batch_writer, committed


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="redeemkit-stream-")


def split_arrivals(spark, data_dir: str, first_half: bool):
    """Source folder holding one part of the log, and the part that arrives later."""
    raw = read_raw(spark, data_dir, "coupon_log").withColumn(
        "__part", (F.abs(F.xxhash64("user_id", "merchant_id", "ingested_at")) % 2).cast("int"))
    src = fresh_dir()
    early, late = (0, 1) if first_half else (1, 0)
    raw.where(F.col("__part") == early).drop("__part").write.parquet(os.path.join(src, "coupon_log.parquet"))
    return src, raw.where(F.col("__part") == late).drop("__part")


def test_replayed_batch_is_written_once(spark):
    out = fresh_dir()
    write = batch_writer(out, lambda b: {"rows": b})
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("k = 2"), 1)
    got = committed(spark, out, "rows", batch.schema).orderBy("batch_id", "k").collect()
    assert [(r["k"], r["batch_id"]) for r in got] == [(1, 0), (2, 0), (2, 1)]
