"""Store a corpus as compressed token ids and read it back.

The files are Parquet tables with one row per group of whole documents, in
ascending order of ``doc_id``: ``shard`` and ``part`` (its place), the
``doc_ids`` and their ``lengths`` in ids, and ``blocks``, the range-coded
ids.  Any row can be decoded alone, and damage shows in its checksums.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.llm import range_coder
from redeemkit.llm import text as tx
from redeemkit.llm.tokens import shared_encoder, tokenizer_json
from redeemkit.sources import storage

END_ID = 0
GROUP_IDS = 6_000_000


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, group_ids: int = GROUP_IDS) -> str:
    """Encode ``docs`` (``doc_id``, ``text``) into token files at ``path``, which must not exist yet.

    ``tokenizer`` is a tokenizer's JSON definition.  Each document ends with
    ``end_id``; a null or empty text has only that.  A row holds about
    ``group_ids`` ids, more only if one document does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    key = pa.int64() if dict(docs.dtypes)["doc_id"] == "bigint" else None

    def code(batches):
        encoder, shard = shared_encoder(shared.value), TaskContext.get().partitionId()
        names, texts, size, part = [], [], 0, 0

        def group():
            ids = np.frombuffer(b"".join(texts), np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([part], pa.int32()), pa.array([names], pa.list_(key) if key else None),
                 pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())), pa.array([range_coder.encode(ids)], pa.binary())],
                ["shard", "part", "doc_ids", "lengths", "blocks"])

        for batch in tx.slices(batches, "text"):
            names += batch.column("doc_id").to_pylist()
            texts += [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            size += sum(map(len, texts[len(names) - batch.num_rows:])) // 4
            if size >= group_ids:
                yield group()
                names, texts, size, part = [], [], 0, part + 1
        if names:
            yield group()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, part int, doc_ids array<{kind}>, lengths array<long>, blocks binary"
    return storage.write_table(ordered.mapInArrow(code, schema), path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), and ``ids`` (little-endian, 32 bits) of every document."""
    stored = spark.read.parquet(path)
    sizes = stored.select("shard", "part", F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x).alias("size"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = sizes.select("shard", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("inside"))
    # One number per shard reaches the driver.
    total, shards = 0, []
    for row in sizes.groupBy("shard").agg(F.sum("size").alias("size")).orderBy("shard").collect():
        shards.append((row["shard"], total))
        total += row["size"]
    first = spark.createDataFrame(shards, "shard int, first long")
    placed = stored.join(inside, ["shard", "part"]).join(F.broadcast(first), "shard").select(
        "doc_ids", "lengths", "blocks", (F.col("first") + F.col("inside")).alias("start"))

    def split(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                names, lengths, blocks, start = (batch.column(c)[i] for c in range(4))
                ids = range_coder.decode(blocks.as_py()).astype("<u4").tobytes()
                ends = np.cumsum(np.array(lengths.as_py(), np.int64))
                starts = ends - np.array(lengths.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(starts + start.as_py()), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(split, f"doc_id {kind}, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document as token ids, read the files back and sum up each document's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = write(docs, f"{storage.new_run_dir(spark, 'token_files')}/tokens", tokenizer_json("byte_bpe_50k.json"))
    return read(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                    F.crc32("ids").alias("ids_crc32"))
