"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """About ``max_rows`` rows of ``df``, all of them where it has no more.

    Rows are picked by a hash of ``key``, so a rerun picks the same ones.
    """
    total = df.count()
    if total <= max_rows:
        return df
    share = int(_SCALE * max_rows / total)
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SCALE)) < share)
