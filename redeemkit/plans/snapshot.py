"""The offline log as it stood at a load time, maintained by batch upserts.

Rows arrive in batches by ingestion period.  Each batch is merged into a
stored table keyed on the source row (the seven source columns, NULLs
equal): copies inside the batch collapse to their earliest arrival, and
source rows the store already holds are skipped, so the store keeps each
source row once with its first arrival.  Batches are merged in arrival
order; a batch is committed when its folder carries Spark's ``_SUCCESS``
marker, and a restarted run skips committed batches, so it resumes after
the last merged batch and re-merging a batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators.joins import join_on
from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL, SOURCE_COLS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import glob_paths, job_dir, qualified, write_table

#: Load time of the default snapshot.
DEFAULT_CUTOFF = dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)

NULLABLE = tuple(c for c in SOURCE_COLUMNS if c not in ("user_id", "merchant_id"))


def _utc_ts(t: dt.datetime):
    return F.timestamp_seconds(F.lit(int(t.timestamp())))


def month_batches(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar-month arrival batches covering [start, end]."""
    out = []
    lo = start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while lo <= end:
        hi = (lo.replace(year=lo.year + 1, month=1) if lo.month == 12
              else lo.replace(month=lo.month + 1))
        out.append((lo, hi))
        lo = hi
    return out


def committed_batches(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """batch name -> its committed attempt folders (more than one only after concurrent runs)."""
    done: dict[str, list[str]] = {}
    for marker in glob_paths(spark, os.path.join(store, "batch=*", "attempt-*", "_SUCCESS")):
        attempt = marker.rsplit("/", 1)[0]
        done.setdefault(attempt.rsplit("/", 2)[1], []).append(attempt)
    return done


def read_store(spark: SparkSession, store: str, schema) -> DataFrame:
    """Every source row of the committed batches once, with its earliest arrival.

    With one writer each batch has one committed attempt and the attempts
    hold disjoint source rows, so they are read as they are.  Two runs
    merging the same batch at once may both commit; their attempts then
    overlap, and the union is collapsed to one row per source row.
    """
    batches = committed_batches(spark, store)
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[p for attempts in batches.values() for p in attempts])
    if all(len(a) == 1 for a in batches.values()):
        return rows
    return rows.groupBy(*SOURCE_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def merge_batch(spark: SparkSession, store: str, batch_name: str, rows: DataFrame) -> bool:
    """Upsert one arrival batch; returns False when it was already merged."""
    if batch_name in committed_batches(spark, store):
        return False
    first = rows.groupBy(*SOURCE_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    known = read_store(spark, store, first.schema).select(*SOURCE_COLUMNS)
    fresh = join_on(first, known, SOURCE_COLUMNS, "left_anti", nullable=NULLABLE)
    write_table(fresh, os.path.join(store, f"batch={batch_name}", f"attempt-{uuid.uuid4().hex}"))
    return True


def snapshot_as_of(spark: SparkSession, log: DataFrame, store: str,
                   cutoff: dt.datetime = DEFAULT_CUTOFF,
                   start: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Merge every arrival batch up to ``cutoff`` into ``store`` and return the snapshot.

    Rows arriving before ``start`` belong to the first batch.
    """
    for lo, hi in month_batches(start, cutoff):
        upper = min(hi, cutoff)
        cond = F.col("ingested_at") <= _utc_ts(upper)
        if lo != start.replace(day=1, hour=0, minute=0, second=0, microsecond=0):
            cond = cond & (F.col("ingested_at") > _utc_ts(lo))
        name = f"{lo:%Y%m%d}-{upper:%Y%m%dT%H%M%S}"
        merge_batch(spark, store, name, log.where(cond))
    stored = read_store(spark, store, log.select(*SOURCE_COLUMNS, "ingested_at").schema)
    return stored.where(F.col("ingested_at") <= _utc_ts(cutoff))


def log_snapshot_as_of(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Cleaned offline log at ``cutoff``: one row per source row, earliest arrival kept."""
    log = inputs.coupon_log(spark, data_dir)
    key = hashlib.sha1(f"{qualified(spark, data_dir)}|{cutoff.isoformat()}".encode()).hexdigest()[:12]
    store = os.path.join(job_dir(spark, "log_snapshot"), f"store-{key}")
    return snapshot_as_of(spark, log, store, cutoff)


LOG_SNAPSHOT_AS_OF_SQL = CLEAN_VIEWS_SQL + f"""
SELECT {SOURCE_COLS_SQL}, min(ingested_at) AS ingested_at
FROM clean_log WHERE ingested_at <= TIMESTAMPTZ '2016-06-01 00:00:00+00'
GROUP BY ALL"""
