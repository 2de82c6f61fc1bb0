"""Hand recipe A's matrices to trainers outside the cluster, as CSV files that are proven whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.plans import recipe_a
from redeemkit.sources import exports
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import new_run_dir, staged

#: Name of each exported matrix and the fold that it holds.
MATRICES = {"train_1": 1, "train_2": 2, "score": 3}


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Number of rows, and the sum of their hashes; equal for tables with equal rows in any order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and return what the files hold.

    Raises an error if any row read back differs from the one written.  ``df``
    is read twice and should be a stored table.
    """
    back = exports.read_csv(df.sparkSession, exports.write_csv(df, path), df.schema)
    if fingerprint(back) != fingerprint(df):
        raise ValueError(f"rows in {path} differ from those written")
    return back


def recipe_a_matrix_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both training matrices and the scoring matrix as CSV, and return the receipts that the files hold.

    The files are ``train_1.csv``, ``train_2.csv`` and ``score.csv`` in the
    job's run folder, each with all of a matrix's columns.
    """
    run = new_run_dir(spark, "recipe_a_matrix_csv_export")
    stored = staged(recipe_a.matrices(spark, data_dir), run, "matrices")
    parts = []
    for name, fold in MATRICES.items():
        held = export(stored.where(F.col("fold") == fold).drop("fold"), os.path.join(run, f"{name}.csv"))
        parts.append(held.select(F.lit(name).alias("matrix"), *SOURCE_COLUMNS, "label"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_RECEIPT = "user_id, merchant_id, coupon_id, discount_raw, coalesce(distance, 11) AS distance, date_received"
RECIPE_A_MATRIX_CSV_EXPORT_SQL = CLEAN_VIEWS_SQL + f"""
SELECT CASE WHEN date_received < DATE '2016-05-16' THEN 'train_1' ELSE 'train_2' END AS matrix, {_RECEIPT}, date_paid,
       CASE WHEN date_paid - date_received <= 15 THEN 1 ELSE 0 END AS label
FROM clean_log WHERE date_received BETWEEN DATE '2016-04-16' AND DATE '2016-06-15'
UNION ALL SELECT 'score', {_RECEIPT}, NULL, NULL FROM clean_offers"""
