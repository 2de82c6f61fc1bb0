"""Collapse repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows whose distinct values one task holds in memory at a time.
TASK_ROWS = 1_000_000


def collapse_copies(df: DataFrame, keys: list[str], time_col: str = "ingested_at",
                    copies: str = "copies", first: str = "first_ingested_at", rows: int | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULLs equal), its copy count and first arrival.

    Nearly all rows of a log are distinct, so a task that combines copies
    holds about all the rows it reads.  With ``rows``, the approximate number
    of rows of ``df``, they are dealt out by ``keys`` first, to so many tasks
    that each holds few of them however long the log is.
    """
    if rows is not None:
        df = df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies), F.min(time_col).alias(first))
