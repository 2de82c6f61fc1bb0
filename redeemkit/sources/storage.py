"""Where jobs write their tables, and how.

Jobs never overwrite or delete: every run writes below a fresh run folder
inside the job's area of the shared work folder (the session's
``spark.checkpoint.dir``), and a table is complete once Spark's commit has
written its ``_SUCCESS`` marker.  A rerun after a stop therefore starts a
new folder, and a job reads only what its own run has completed.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/DataFrame ``checkpoint()`` use the shared work folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    return os.path.join(shared_dir(spark), "redeemkit", job)


def new_run_dir(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(job_dir(spark, job), f"run-{stamp}-{uuid.uuid4().hex[:8]}")


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
#: Running writes and the option's earlier value, for each session that has any.
_writing: dict[int, tuple[int, str]] = {}


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Let Spark delete each query's shuffle files once its result is stored.

    Otherwise they stay until the driver collects garbage, which may be never
    in a job of many steps.  Threads may share a session; its option is put
    back when the last of them has left.
    """
    key = id(spark)
    with _lock:
        running, before = _writing.get(key) or (0, spark.conf.get(_CLEANUP))
        _writing[key] = running + 1, before
        spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            running, before = _writing.pop(key)
            if running > 1:
                _writing[key] = running - 1, before
            else:
                spark.conf.set(_CLEANUP, before)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet; no shuffle files of it are left."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path, compression="zstd")
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def staged(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write ``df`` to ``run/name`` and read it back.

    Used for an input that many aggregations of one job read: they then
    scan the stored, column-pruned table instead of each re-reading and
    re-validating the raw log, and a lost executor recomputes from it.
    """
    return read_table(df.sparkSession, write_table(df, os.path.join(run, name)))


def write_prediction_file(df: DataFrame, path: str, date_col: str = "date_received") -> str:
    """Headerless CSV of user, coupon, ``yyyyMMdd`` date and score."""
    from pyspark.sql import functions as F
    out = df.select("user_id", "coupon_id",
                    F.date_format(date_col, "yyyyMMdd").alias(date_col), "score")
    out.write.mode("errorifexists").option("header", "false").csv(path)
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from whatever folder a job is started."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop-compatible file system, sorted."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in (found or []))
