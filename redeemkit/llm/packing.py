"""Pack tokenised documents into fixed-length training sequences.

Packing is a cutting-stock problem: sequences are the stock and document
lengths the orders.  A linear program over a histogram of lengths picks
patterns (how many pieces of each length class share a sequence); a knapsack
dynamic program prices new patterns until none improves it.  Only the
histogram reaches the driver.  The rounded patterns are then dealt to the
documents of each class by rank, as a distributed join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.llm import text as tx
from redeemkit.llm.tokens import shared_encoder, tokenizer_json
from redeemkit.sources import storage

CAPACITY = 4096
CLASSES = 128
END_ID = 2


def pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Tokenised documents, cut every ``capacity`` ids.

    ``tokenizer`` is a tokenizer's JSON definition.  Returns ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and the ``ids``, little-endian
    unsigned 32-bit numbers.  A null or empty text is one piece that holds
    only ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    kinds = {"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}

    def cut(batches):
        encoder = shared_encoder(shared.value)
        for part in tx.slices(batches, "text", tx.SMALL_SLICE_BYTES):
            rows, which = [], []
            for i, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    which.append(i)
                    rows.append((at // 4, len(piece) // 4, len(ids) // 4, piece))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(which)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds.values()))],
                ["doc_id", *kinds])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits a sequence; class ``i`` takes ``i + 1`` units."""
    n = len(prices)
    value, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        worth = value[room - 1::-1][:room] + prices[:room]
        last[room] = int(np.argmax(worth))
        value[room] = worth[last[room]]
    pattern, room = np.zeros(n, int), n
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    pattern[prices <= 0] = 0  # room that nothing of value fills stays empty
    return float(value[n]), pattern


def solve(demand: np.ndarray, gap: float = 0.002) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, covering ``demand`` pieces per class.

    Class ``i`` has pieces of up to ``i + 1`` of ``len(demand)`` units.  The
    revised simplex method starts from one pattern per class and lets
    ``_best_pattern`` propose columns until the program needs at most a share
    of ``gap`` more sequences than its bound.  The solution is rounded down, and
    the few pieces that remain are filled first-fit by decreasing size.
    """
    n = len(demand)
    wanted = demand > 0
    # A slight, uneven surplus keeps the simplex method from standing still on ties.
    need = demand + wanted * np.linspace(1e-3, 2e-3, n)
    basis = np.diag([n // (i + 1) for i in range(n)]).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(np.where(wanted, np.maximum(prices, 0), 0))
        if value <= 1 + gap:
            break
        used = np.maximum(inverse @ need, 0)
        direction = inverse @ pattern
        rows = np.flatnonzero(direction > 1e-9)
        leaving = rows[np.argmin(used[rows] / direction[rows])]
        basis[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    used = np.maximum(inverse @ need, 0)
    plan, left = [], demand.astype(int).copy()
    for pattern, times in sorted(zip(basis.T.astype(int), used), key=lambda x: -x[1]):
        whole = int(times + 1e-6)
        hit = pattern > 0
        if hit.any():
            whole = min(whole, int((left[hit] // pattern[hit]).min()))
        if whole:
            plan.append((pattern, whole))
            left = left - whole * pattern
    while left.any():
        pattern, room = np.zeros(n, int), n
        for i in range(n - 1, -1, -1):
            take = min(left[i] - pattern[i], room // (i + 1))
            if take > 0:
                pattern[i] += take
                room -= take * (i + 1)
        times = max(int((left[pattern > 0] // pattern[pattern > 0]).min()), 1)
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


def pack(cut: DataFrame, capacity: int = CAPACITY, classes: int = CLASSES) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: where each piece stands.

    ``cut`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``) per
    piece.  Pieces of a sequence follow each other without gaps.  Pieces are
    ranked within their class in blocks by a hash of the document, so a
    length that most documents share is ranked by many tasks.  ``cut`` is
    read several times and should be a stored table.
    """
    spark = cut.sparkSession
    blocks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    unit = -(-capacity // classes)
    classed = (cut.withColumn("_class", F.ceil(F.col("length") / unit).cast("int") - 1)
               .withColumn("_block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)).cast("int")))
    counts = classed.groupBy("_class", "_block").count().toPandas().sort_values(["_class", "_block"])
    demand = np.bincount(counts["_class"], counts["count"], -(-capacity // unit)).astype(int)
    if not demand.any():
        return cut.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    counts["_before"] = counts.groupby("_class")["count"].cumsum() - counts["count"]
    deals, base, dealt = [], 0, np.zeros(len(demand), int)
    for pattern, times in solve(demand):
        for i in np.flatnonzero(pattern):
            deals.append((int(i), int(dealt[i]), int(dealt[i] + pattern[i] * times), int(pattern[i]), base))
            dealt[i] += pattern[i] * times
        base += times
    deal = spark.createDataFrame(deals, "_class int, _from long, _to long, _each int, _base long")
    before = spark.createDataFrame(counts[["_class", "_block", "_before"]].astype(int), "_class int, _block int, _before long")
    in_block = Window.partitionBy("_class", "_block").orderBy("doc_id", "start")
    ranked = (classed.withColumn("_rank", F.row_number().over(in_block) - 1)
              .join(F.broadcast(before), ["_class", "_block"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = (ranked.join(F.broadcast(deal), ["_class"]).where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
              .withColumn("sequence_id", F.col("_base") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .select(*cut.columns, "sequence_id", "offset"))


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack the pieces, each with its ``ids`` and their ``ids_crc32``."""
    run = storage.new_run_dir(docs.sparkSession, "packing")
    cut = storage.staged(pieces(docs, tokenizer, capacity=capacity).withColumn("piece", F.monotonically_increasing_id()), run, "pieces")
    # Pieces are ranked and placed without their ids, which then meet their places once.
    placed = storage.staged(pack(cut.select("piece", "doc_id", "start", "length"), capacity).select("piece", "sequence_id", "offset"), run, "places")
    return cut.join(placed.hint("shuffle_hash"), "piece").drop("piece").withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 4096 tokens."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json("word_bpe_49k.json"))
