"""Raw CSV exports, date pruning of the scans, histories with unused coupons, and written files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from redeemkit.plans import folds, loading, matrix_export, recipe_a
from redeemkit.sources import exports, inputs, storage
from redeemkit.sources.raw import read_raw
from redeemkit.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same


#: Texts that a careless CSV reader changes, loses or takes for another row.
ODD_TEXTS = ["", " ", "a,b", 'say "x"', '"', '""', "back\\slash", "\\", "a\\", "two\nlines", "cr\rx", "crlf\r\nx", "\n", " lead", "trail ", "\t",
             "\u00e9\u6f22\U0001f600", "#c", "NaN", "\ufeff", "\x00", "\x85", "\\N"]


def as_export(table_df, path, files=1):
    """Write a table as it is delivered: the text null for every missing value, no arrival time."""
    shown = table_df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(f"Column {c}") for c in table_df.columns if c != "ingested_at"])
    return exports.write_csv(shown.repartition(files), str(path))


@pytest.mark.parametrize("files", [1, 5])
def test_csv_exports_load_like_their_tables(spark, odd, tmp_path, files):
    texts = spark.createDataFrame([(i, 2, 3, t, 4, "20160301", None, None) for i, t in enumerate(ODD_TEXTS)], RAW_SCHEMAS["coupon_log"])
    for table in ("coupon_log", "web_actions", "coupon_offers"):
        raw = read_raw(spark, odd, table)
        as_export(raw.unionByName(texts) if table == "coupon_log" else raw, tmp_path / f"{table}.csv", files)
    got = loading.load_csv_exports(spark, str(tmp_path))
    assert {r["discount_raw"] for r in got.where("source = 'coupon_log' and merchant_id = 2").collect()} == set(ODD_TEXTS)
    assert_same(got.where("merchant_id != 2 or source != 'coupon_log'"), odd, loading.LOAD_CSV_EXPORTS_SQL)
    one = inputs.coupon_log(spark, str(tmp_path)).drop("ingested_at")
    assert one.exceptAll(inputs.coupon_log(spark, odd).drop("ingested_at")).count() == len(ODD_TEXTS)


def test_malformed_export_rows_are_set_aside_one_by_one(spark, tmp_path):
    """The broken rows are made up for this test."""
    rows = ["7,8,null,null,null,null,20160301", '7,8,9,"a\r\nb",3,20160302,null', "7,8,9,20:5,x,20160302,null", "7,8,9,20:5", "7,8,9,,1,20160302,null",
            "7,8,9,20:5,1,20160302,null,more", "7.5,8,9,20:5,1,20160302,null", "7,8,9,20:5,1,20160231,null", "99999999999999999999,8,9,20:5,1,20160302,null", ""]
    (tmp_path / "coupon_log.csv").write_bytes("\r\n".join(["User,Shop,Coupon,Discount,Distance,Received,Paid", *rows]).encode())
    out = str(tmp_path / "out")
    got = [tuple(r) for r in loading.load_table(spark, str(tmp_path), "coupon_log", out).collect()]
    assert len(got) == 3 and set(got) == {
        (7, 8, 9, "", 1, dt.date(2016, 3, 2), None, None), (7, 8, None, None, None, None, dt.date(2016, 3, 1), None),
        (7, 8, 9, "a\r\nb", 3, dt.date(2016, 3, 2), None, None)}
    malformed = sorted(r["malformed"] for r in spark.read.parquet(f"{out}/malformed").collect())
    assert malformed == ["bad_distance", "bad_user_id", "bad_user_id", "wrong_number_of_fields", "wrong_number_of_fields"]
    assert [r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_date_received"]


def test_written_csv_reads_back_equal(spark, tmp_path):
    rows = [(t, 0.1 * i, None if i % 3 else i, dt.date(2016, 1, 1)) for i, t in enumerate([*ODD_TEXTS, None, "null"])]
    table = spark.createDataFrame(rows, "name string, share double, n int, day date").repartition(3)
    back = exports.read_csv(spark, exports.write_csv(table, str(tmp_path / "table")), table.schema)
    assert back.schema == table.schema and back.count() == len(rows) and back.exceptAll(table).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_exported_matrices_hold_every_receipt(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(matrix_export.recipe_a_matrix_csv_export(spark, folder), folder, matrix_export.RECIPE_A_MATRIX_CSV_EXPORT_SQL)


def test_fingerprints_tell_an_empty_text_from_a_missing_one(spark):
    prints = {matrix_export.fingerprint(spark.createDataFrame(rows, "a string, b int"))
              for rows in ([("", 1)], [(None, 1)], [("", 1), ("", 1)], [("", None)])}
    assert len(prints) == 4


def test_hint_of_several_folds_keeps_all_their_rows(spark, odd):
    for fs in (folds.RECIPE_A, folds.RECIPE_B):
        whole, hinted = inputs.coupon_log(spark, odd), inputs.coupon_log(spark, odd, folds.any_hint(fs))
        for role in ("history", "label"):
            assert folds.tagged(whole, fs, role).count() == folds.tagged(hinted, fs, role).count() > 0


def test_history_with_unredeemed_coupons_counts_them(spark):
    day = dt.date(2016, 3, 1)
    rows = [(1, 5, 9, "20:5", 2, day, None), (1, 5, 9, "20:5", 2, day, dt.date(2016, 3, 4)), (1, 5, None, None, 2, None, day)]
    log = spark.createDataFrame(rows, "user_id long, merchant_id long, coupon_id long, discount_raw string, distance int, "
                                      "date_received date, date_paid date")
    f = folds.fold("A", 2)
    plain = recipe_a.user_stats(folds.history(log, f)).first()
    full = recipe_a.user_stats(folds.history(log, folds.with_unredeemed([f])[0])).first()
    # used, unused, their sum, and the used share
    assert [plain[c] for c in ("u2", "u3", "u1", "u4")] == [1, None, 1, 1.0]
    assert [full[c] for c in ("u2", "u3", "u1", "u4", "u19")] == [1, 1, 2, 0.5, 1.0]
    shop = recipe_a.merchant_stats(folds.history(log, folds.with_unredeemed([f])[0])).first()
    assert [shop[c] for c in ("m0", "m1", "m3", "m4", "m7")] == [2, 1, 2, 0.5, 1]


def test_matrix_with_unredeemed_coupons_has_the_same_receipts(spark, sf0001):
    plain, full = recipe_a.recipe_a_feature_matrices(spark, sf0001), recipe_a.recipe_a_feature_matrices_with_unredeemed(spark, sf0001)
    assert full.columns == plain.columns and full.count() == plain.count()
    assert plain.where("m7 is not null").count() == 0 < full.where("m7 is not null").count()


def test_exported_and_stored_tables_are_compressed(spark, tmp_path):
    table = spark.range(1000)
    exports.write_csv(table, str(tmp_path / "export"))
    storage.write_table(table, str(tmp_path / "stored"))
    assert list((tmp_path / "export").glob("part-*.csv.gz")) and not list((tmp_path / "export").glob("part-*.csv"))
    assert list((tmp_path / "stored").glob("part-*.zstd.parquet"))
