"""Read the raw tables with their declared schemas (types are never inferred).

A table is ``<name>.parquet`` or, where that is missing, ``<name>.csv``: the
export as delivered, one file or a folder of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from redeemkit.sources import exports
from redeemkit.sources.schemas import RAW_SCHEMAS
from redeemkit.sources.storage import glob_paths


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def export_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.csv")


def is_export(spark: SparkSession, data_dir: str, name: str) -> bool:
    """True where ``name`` is delivered as CSV only."""
    return bool(glob_paths(spark, export_path(data_dir, name))) and not glob_paths(spark, table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as delivered, read with its declared schema.

    Rows of a CSV export that do not have the table's form are left out; the
    load jobs store them with the reason.
    """
    if is_export(spark, data_dir, name):
        return exports.well_formed(exports.delivered_rows(spark, export_path(data_dir, name), name), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
