"""Turn raw documents into packed training sequences.

Each stage takes the documents that its predecessor kept.  The stages are
language identification, near-duplicate removal, benchmark decontamination,
secret redaction and packing.  All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.llm import decontamination, language_id, near_duplicates, packing, secrets
from redeemkit.llm.naming import free_names
from redeemkit.llm.tokens import tokenizer_json
from redeemkit.sources import storage


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty; all of them where none has a language to learn from."""
    model = language_id.learn(docs)
    if model is None:
        return docs
    found = language_id.identify(docs, model)
    return found.where("lang_accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of rows that share an id, the one whose text sorts first is kept; rows
    without an id all stay.
    """
    copies = near_duplicates.groups(docs).where(F.col("doc_id") != F.col("group_id")).select("doc_id").distinct()
    (turn,) = free_names(docs, "_turn")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text")))
    return (docs.join(copies, "doc_id", "left_anti").withColumn(turn, first)
            .where((F.col(turn) == 1) | F.col("doc_id").isNull()).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.contamination(docs, benchmark).where(F.size("hit_words") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece of the documents, and where it stands in the training sequences."""
    return packing.packed(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next begins."""
    folder = storage.new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.staged(stage(spark, docs, data_dir), folder, name)
    return docs
