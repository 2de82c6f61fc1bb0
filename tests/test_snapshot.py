"""Snapshot store: resumes, repeated merges and overlapping commits change nothing."""

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from redeemkit.plans import snapshot
from redeemkit.sources import inputs
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import write_table
from tests.compare import normalised

CUT = dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)


def expected(log, cutoff):
    kept = log.where(F.col("ingested_at") <= F.lit(cutoff))
    return normalised(kept.groupBy(*SOURCE_COLUMNS).agg(F.min("ingested_at").alias("ingested_at")).collect())


def test_snapshot_resumes_and_ignores_repeats(spark, odd):
    log = inputs.coupon_log(spark, odd)
    store = tempfile.mkdtemp(prefix="redeemkit-store-")
    first = normalised(snapshot.snapshot_as_of(spark, log, store, CUT).collect())
    assert first == expected(log, CUT)
    # a second run finds every batch committed and returns the same rows
    assert normalised(snapshot.snapshot_as_of(spark, log, store, CUT).collect()) == first
    # a later cutoff keeps every earlier source row with the same arrival
    later = snapshot.snapshot_as_of(spark, log, store, LATER)
    assert normalised(later.collect()) == expected(log, LATER)
    assert set(first) <= set(normalised(later.collect()))


def test_overlapping_commits_of_one_batch(spark, odd):
    log = inputs.coupon_log(spark, odd)
    store = tempfile.mkdtemp(prefix="redeemkit-store-")
    snapshot.snapshot_as_of(spark, log, store, CUT)
    # a second writer committed the same first batch again, in full
    name = sorted(snapshot.committed_batches(spark, store))[0]
    again = log.where(F.col("ingested_at") <= F.lit(CUT)).groupBy(*SOURCE_COLUMNS).agg(
        F.min("ingested_at").alias("ingested_at"))
    write_table(again, os.path.join(store, name, f"attempt-{uuid.uuid4().hex}"))
    got = normalised(snapshot.snapshot_as_of(spark, log, store, CUT).collect())
    assert got == expected(log, CUT)
