"""Each stage of the corpus pipeline, on made-up documents; the credentials in them are made up too."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from redeemkit.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _turn string, _secrets string"


def prose(letters, n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "a", "b") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    return [(i, prose("abcdefg" if i % 2 else "mnopqrs", 60, i), "aa" if i % 2 else "bb") for i in range(120)]


def test_documents_without_letters_go(spark, rows):
    kept = corpus_pipeline.known_language(spark, documents(spark, rows + [(900, None, "aa"), (901, "12 !", "aa")]), "")
    assert {r["doc_id"] for r in kept.collect()} >= set(range(110)) - {900, 901} and kept.where("doc_id >= 900").count() == 0


def test_a_corpus_without_languages_stays(spark, rows):
    docs = documents(spark, [(i, t, None) for i, t, _ in rows])
    assert corpus_pipeline.known_language(spark, docs, "").count() == len(rows)


def test_one_document_of_each_group_stays(spark, rows):
    docs = documents(spark, rows[:5] + [(200, rows[2][1], "bb"), (1, "another text", "aa"), (None, "x", "aa"), (None, "x", "aa")])
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in got.collect()) == [(False, i) for i in range(5)] + [(True, 0)] * 2
    assert got.where("doc_id = 1").first()["text"] == min("another text", rows[1][1]) and got.columns == docs.columns


def test_benchmark_passages_and_secrets(spark, rows, tmp_path):
    item = prose("xyz", 12, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, f"before {item} after", "aa"), (2, 'password: "hunter22" end', "aa")])
    clean = corpus_pipeline.without_secrets(spark, corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)), "")
    assert [(r["doc_id"], r["text"], r["n_chars"], r["_secrets"]) for r in clean.collect()] == [(2, '[secret]" end', 13, "b")]


def test_all_stages_run_in_order(spark, rows, tmp_path):
    """Every id of the documents that stay is packed once."""
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, rows + [(300, rows[3][1], "aa")]).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    left = {r["doc_id"] for r in got.select("doc_id").distinct().collect()}
    assert 7 not in left and 300 not in left and len(left) >= 115
    assert got.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > packing.CAPACITY).count() == 0
    per_doc = got.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"))
    assert per_doc.count() == len(left) and per_doc.where("n != doc_tokens").count() == 0
