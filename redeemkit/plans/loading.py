"""Load jobs: declared schema in, typed table and quarantine table out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators.dedup import collapse_copies
from redeemkit.sources import exports, inputs
from redeemkit.sources.raw import export_path, is_export, read_raw
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL, SOURCE_COLS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import new_run_dir, read_table, staged, write_table
from redeemkit.sources.validate import split_valid

#: Columns of all three exports together, with their types after loading.
EXPORT_COLUMNS = {"source": "string", "user_id": "bigint", "merchant_id": "bigint", "action": "int", "coupon_id": "string",
                  "discount_raw": "string", "distance": "int", "date_received": "date", "date_paid": "date"}


def load_table(spark: SparkSession, data_dir: str, table: str,
               out_dir: str | None = None) -> DataFrame:
    """Validate ``table``, write the typed rows and the quarantined rows.

    The typed table goes to ``<out_dir>/typed`` and the rejected raw rows,
    each with its reason, to ``<out_dir>/quarantine``.  Where the table is a
    CSV export, rows without the table's form go to ``<out_dir>/malformed``,
    as text.  ``out_dir`` defaults to a fresh run folder, so a rerun after a
    stop never appends to a half-written table.  Returns the typed table as
    written.
    """
    out_dir = out_dir or new_run_dir(spark, f"load_{table}")
    if is_export(spark, data_dir, table):
        # Stored first: the files are read by few tasks, and the rest by many.
        rows = staged(exports.delivered_rows(spark, export_path(data_dir, table), table), out_dir, "delivered")
        write_table(rows.where(F.col(exports.MALFORMED).isNotNull()), os.path.join(out_dir, "malformed"))
        raw = exports.well_formed(rows, table)
    else:
        raw = read_raw(spark, data_dir, table)
    good, bad = split_valid(raw, table)
    write_table(bad, os.path.join(out_dir, "quarantine"))
    typed_path = write_table(good, os.path.join(out_dir, "typed"))
    return read_table(spark, typed_path)


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports of both logs and the offers, and show them as one table.

    ``data_dir`` holds ``coupon_log.csv``, ``web_actions.csv`` and
    ``coupon_offers.csv``, each a file or a folder of files.  Every table is
    validated, quarantined and stored as its own load job does.  The result
    has a row for each stored row, with the table's name as ``source``;
    columns that a table lacks are missing.
    """
    parts = []
    for table in ("coupon_log", "web_actions", "coupon_offers"):
        typed = load_table(spark, data_dir, table)
        parts.append(typed.select(*[
            F.lit(table).alias("source") if name == "source"
            else F.col(name).cast(kind).alias(name) if name in typed.columns else F.lit(None).cast(kind).alias(name)
            for name, kind in EXPORT_COLUMNS.items()]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_coupon_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offline log: the text ``null`` as missing, dates as DATE, bad rows quarantined."""
    return load_table(spark, data_dir, "coupon_log")


def load_web_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed online log; actions other than 0, 1 and 2 are quarantined."""
    return load_table(spark, data_dir, "web_actions")


def load_coupon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offers to score."""
    return load_table(spark, data_dir, "coupon_offers")


def dedup_coupon_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct source row of the cleaned log, its copies and first arrival."""
    log = inputs.coupon_log(spark, data_dir)
    return collapse_copies(log, SOURCE_COLUMNS, rows=read_raw(spark, data_dir, "coupon_log").count())


def coupon_receipt_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline rows whose coupon, receipt, discount and purchase fields contradict.

    One output row per (row, reason): a coupon without receipt date, a
    receipt date without coupon, a coupon without discount, or a purchase
    dated before its receipt.
    """
    log = inputs.coupon_log(spark, data_dir)
    c, r, d, p = (F.col(n) for n in ("coupon_id", "date_received", "discount_raw", "date_paid"))
    reasons = F.array(
        F.when(c.isNotNull() & r.isNull(), F.lit("coupon_without_receipt")),
        F.when(c.isNull() & r.isNotNull(), F.lit("receipt_without_coupon")),
        F.when(c.isNotNull() & d.isNull(), F.lit("coupon_without_discount")),
        F.when(r.isNotNull() & p.isNotNull() & (p < r), F.lit("paid_before_receipt")),
    )
    return log.select("*", F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))


LOAD_COUPON_LOG_SQL = CLEAN_VIEWS_SQL + "SELECT * FROM clean_log"
LOAD_WEB_ACTIONS_SQL = CLEAN_VIEWS_SQL + "SELECT * FROM clean_web"
LOAD_COUPON_OFFERS_SQL = CLEAN_VIEWS_SQL + "SELECT * FROM clean_offers"
LOAD_CSV_EXPORTS_SQL = CLEAN_VIEWS_SQL + """
SELECT 'coupon_log' AS source, user_id, merchant_id, CAST(NULL AS INTEGER) AS action, CAST(coupon_id AS VARCHAR) AS coupon_id,
       discount_raw, distance, date_received, date_paid FROM clean_log
UNION ALL SELECT 'web_actions', user_id, merchant_id, action, coupon_id, discount_raw, NULL, date_received, date_paid FROM clean_web
UNION ALL SELECT 'coupon_offers', user_id, merchant_id, NULL, CAST(coupon_id AS VARCHAR), discount_raw, distance, date_received, NULL
FROM clean_offers"""
DEDUP_COUPON_LOG_SQL = CLEAN_VIEWS_SQL + f"""
SELECT {SOURCE_COLS_SQL}, count(*) AS copies, min(ingested_at) AS first_ingested_at
FROM clean_log GROUP BY ALL"""
COUPON_RECEIPT_MISMATCH_SQL = CLEAN_VIEWS_SQL + """
SELECT *, 'coupon_without_receipt' AS reason FROM clean_log WHERE coupon_id IS NOT NULL AND date_received IS NULL
UNION ALL SELECT *, 'receipt_without_coupon' FROM clean_log WHERE coupon_id IS NULL AND date_received IS NOT NULL
UNION ALL SELECT *, 'coupon_without_discount' FROM clean_log WHERE coupon_id IS NOT NULL AND discount_raw IS NULL
UNION ALL SELECT *, 'paid_before_receipt' FROM clean_log WHERE date_paid < date_received"""
