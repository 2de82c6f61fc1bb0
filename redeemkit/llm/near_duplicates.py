"""Group near-duplicate documents with order MinHash.

A document's k-mers are its runs of five words, each labelled with how often
it occurred before.  Every sketch entry takes the two k-mers with the
smallest hashes and keeps them in text order, so documents that share an
entry tend to be similar in edit distance, not only in vocabulary.  Such
documents are aligned within a band before they count as linked.

Documents that share an entry form a bucket.  First each meets two members
of its buckets, which joins most families of copies.  Where a bucket still
falls apart, its members are compared by their rarest k-mers: two similar
documents must share one of them, while pages that have only a template in
common do not.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import text as tx
from redeemkit.llm.components import components
from redeemkit.sources import storage

K = 5
ENTRIES = 12
SIMILARITY = 0.8
#: A k-mer that more texts hold is ranked by how many do; the most common ones are known to all tasks.
COMMON_FROM = 16
COMMON_KMERS = 1_000_000
_ROUNDING = 1e-6
_WORD = tx.byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_SALTS = tx.mix(np.arange(1, 129, dtype=np.uint64)) | np.uint64(1)


def _kmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrence-labelled k-mers in text order, the row of each, and two words of each row's fingerprint."""
    n = len(offsets) - 1
    folded = _FOLD[data]
    words = tx.runs(_WORD[data], offsets)
    hashes = tx.span_hashes(folded, words.start, words.end)
    counts = np.bincount(words.row, minlength=n)
    first = np.cumsum(counts) - counts
    place = np.arange(len(hashes)) - first[words.row]
    prints = np.zeros((n, 2), np.uint64)
    for i in range(2):
        np.add.at(prints[:, i], words.row, tx.mix(hashes ^ tx.mix(place.astype(np.uint64) + _SALTS[i])))
    wordless = np.flatnonzero(counts == 0)
    whole = tx.span_hashes(data, offsets[wordless], offsets[wordless + 1])
    prints[wordless] = np.stack([tx.mix(whole ^ _SALTS[i]) for i in (2, 3)], axis=1)
    kmers, at = tx.window_hashes(hashes, words.row, K)
    row = words.row[at]
    keyed = tx.mix(kmers + row.astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    ordered = keyed[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    earlier = np.empty(len(order), np.uint64)
    earlier[order] = np.arange(len(order)) - start
    return tx.mix(kmers + earlier * _SALTS[4]), row, prints


def sketch(kmers: np.ndarray, row: np.ndarray, n: int, entries: int = ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """Rows with two k-mers or more, and their ``entries`` order-MinHash values."""
    counts = np.bincount(row, minlength=n)
    rows = np.flatnonzero(counts > 1)
    inside = counts[row] > 1
    kmers, size = kmers[inside], counts[rows]
    start = np.cumsum(size) - size
    out = np.zeros((len(rows), entries), np.uint64)
    if not len(rows):
        return rows, out
    for i in range(entries):
        value = (kmers ^ _SALTS[8 + i]) * _SALTS[40 + i]
        value ^= value >> np.uint64(32)
        value *= _SALTS[72 + i]
        pair = []
        for _ in range(2):
            least = np.minimum.reduceat(value, start)
            at = np.flatnonzero(value == np.repeat(least, size))
            at = at[np.unique(np.searchsorted(start, at, side="right"), return_index=True)[1]]
            value[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
            pair.append(at)
        early, late = np.minimum(*pair), np.maximum(*pair)
        out[:, i] = tx.mix(kmers[early] * _SALTS[5] + tx.mix(kmers[late] + _SALTS[8 + i]))
    return rows, out


def _prints(prints: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes() for p in prints], pa.binary())


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (of the word sequence) and ``keys``; a null text has neither."""
    def run(batches):
        for part in tx.slices(batches, "text", tx.SMALL_SLICE_BYTES):
            data, offsets = tx.utf8(part.column("text"))
            kmers, row, prints = _kmers(data, offsets)
            rows, found = sketch(kmers, row, len(offsets) - 1)
            keys: list = [None] * part.num_rows
            for i, key in zip(rows, found.view(np.int64)):
                keys[i] = key
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _prints(prints), pa.array(keys, pa.list_(pa.int64()))],
                                             ["doc_id", "print", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, print binary, keys array<long>")


def _with_kmers(docs: DataFrame) -> DataFrame:
    """``print`` and ``kmers`` (32 bits each, in text order) of each text."""
    def run(batches):
        for part in tx.slices(batches, "text", tx.SMALL_SLICE_BYTES):
            kmers, row, prints = _kmers(*tx.utf8(part.column("text")))
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            short = (kmers >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [_prints(prints), pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["print", "kmers"])

    return docs.select("text").mapInArrow(run, "print binary, kmers binary")


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of two texts' k-mers that can be aligned in order, or 0 where it must be under ``least``.

    For a share of ``least``, only so many k-mers may stay unaligned; that
    number also bounds how far aligned positions can drift apart, which
    gives the band.
    """
    total = len(a) + len(b)
    band = int(total * (1 - least) / (1 + least) + _ROUNDING)
    if not total or abs(len(a) - len(b)) > band:
        return 0.0
    _, at, to = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at - to) <= band
    at, to = at[near], to[near]
    if len(at) + _ROUNDING < least * (total - len(at)):
        return 0.0
    to = to[np.argsort(at)]
    shared = len(to)
    if (np.diff(to) < 0).any():
        ends: list[int] = []
        for place in to.tolist():
            i = bisect_left(ends, place)
            ends[i:i + 1] = [place]
        shared = len(ends)
    return shared / (total - shared)


def _linked(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose ``a_kmers`` and ``b_kmers`` are similar enough."""
    def run(batches):
        for batch in batches:
            left, right = batch.column("a_kmers").to_pylist(), batch.column("b_kmers").to_pylist()
            keep = [aligned_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least) >= least
                    for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "a_kmers", "b_kmers").mapInArrow(run, "a binary, b binary")


def _members(texts: DataFrame) -> DataFrame:
    """``key``, ``print``, ``size`` and ``drawn`` (any one member) for each text in a bucket of two or more."""
    entries = texts.where(F.col("keys").isNotNull()).select("print", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("key", "print"), "print"))["print"].alias("drawn"))
    return entries.join(shared.where("size > 1"), "key")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Pairs of fingerprints to align first: each text with two members of every bucket it is in.

    One member is the text that shares most buckets with others, usually the
    original of a family of copies; the other is drawn anew in each bucket,
    so that texts far from the original still meet several of their kind.
    The number of pairs grows with the texts, not with the square of a bucket.
    """
    weight = members.groupBy("print").agg(F.sum("size").alias("weight"))
    central = (members.select("print", "key").join(weight, "print").groupBy("key")
               .agg(F.max(F.struct("weight", "print"))["print"].alias("central")))
    with_drawn = members.select("print", F.col("drawn").alias("other"))
    with_central = members.select("print", "key").join(central, "key").select("print", F.col("central").alias("other"))
    return (with_drawn.union(with_central).where(F.col("print") != F.col("other"))
            .select(F.least("print", "other").alias("a"), F.greatest("print", "other").alias("b")).distinct())


def _unsettled(members: DataFrame, joined: DataFrame) -> DataFrame:
    """``print`` and ``component`` of the texts in buckets whose members are not all joined and have not all met."""
    placed = (members.where("size > 2").select("key", "print").join(joined, "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(apart, "key", "left_semi").select("print", "component").distinct()


def _common_kmers(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The k-mers that most of ``texts`` hold, in ascending order, and in how many texts each stands."""
    def count(batches):
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("kmers").to_pylist()), np.uint32)
            values, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int32)), pa.array(counts)], ["kmer", "n"])

    found = (texts.select("kmers").mapInArrow(count, "kmer int, n long").groupBy("kmer").agg(F.sum("n").alias("n"))
             .where(F.col("n") > COMMON_FROM).orderBy(F.desc("n")).limit(COMMON_KMERS).toPandas())
    values = found["kmer"].to_numpy(np.int32).view(np.uint32)
    order = np.argsort(values)
    return values[order], found["n"].to_numpy(np.int64)[order]


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """The rarest k-mers of each text: so many that a similar text must hold one of them.

    ``place`` counts the rarer k-mers of the text and ``length`` all of them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_common_kmers(texts))

    def run(batches):
        common, counts = shared.value
        for batch in batches:
            which, places, lengths, chosen = [], [], [], []
            for i, raw in enumerate(batch.column("kmers").to_pylist()):
                kmers = np.frombuffer(raw, np.uint32)
                held = np.zeros(len(kmers), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, kmers), len(common) - 1)
                    held = np.where(common[at] == kmers, counts[at], 0)
                first = kmers[np.lexsort((kmers, held))][:int(len(kmers) * (1 - least) + _ROUNDING) + 1]
                which.append(np.full(len(first), i))
                places.append(np.arange(len(first)))
                lengths.append(np.full(len(first), len(kmers)))
                chosen.append(first)
            if which:
                rows = pa.array(np.concatenate(which))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("print").take(rows), batch.column("component").take(rows), pa.array(np.concatenate(chosen).view(np.int32)),
                     pa.array(np.concatenate(places)), pa.array(np.concatenate(lengths))], ["print", "component", "kmer", "place", "length"])

    return texts.select("print", "component", "kmers").mapInArrow(run, "print binary, component binary, kmer int, place long, length long")


def _remaining_pairs(rarest: DataFrame, least: float) -> DataFrame:
    """Every pair from different components that can be similar.

    Texts of ``m`` and ``n`` k-mers need ``least / (1 + least) * (m + n)`` in
    common.  So before the first shared one, in order of rarity, each has at
    most as many k-mers as it can spare.
    """
    side = lambda name: rarest.select("kmer", *(F.col(c).alias(f"{name}_{c}") for c in ("print", "component", "place", "length")))
    spare = lambda x, y: (F.col(f"{x}_length") - least * F.col(f"{y}_length")) / (1 + least) + _ROUNDING
    shorter = side("a").where(F.col("a_place") <= F.col("a_length") * (1 - least) / (1 + least) + _ROUNDING)
    ordered = F.struct("a_length", "a_print") < F.struct("b_length", "b_print")
    pairs = shorter.join(side("b").withColumnRenamed("kmer", "b_kmer"),
                         (F.col("kmer") == F.col("b_kmer")) & ordered & (F.col("a_component") != F.col("b_component"))
                         & (F.col("a_place") <= spare("a", "b")) & (F.col("b_place") <= spare("b", "a")))
    return pairs.select(F.col("a_print").alias("a"), F.col("b_print").alias("b")).distinct()


def groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest ``doc_id`` of its group) for each row of ``docs``.

    Texts with the same words in the same order, ignoring case and
    punctuation, are copies.  Different texts are linked if at least
    ``similarity`` of their runs of five words align in order; groups are the
    connected components.  Texts of fewer than six words only match copies,
    wordless ones only identical texts.  A null text is alone in its group.
    """
    run = storage.new_run_dir(docs.sparkSession, "near_duplicates")
    known = docs.where(F.col("text").isNotNull())
    seen = storage.staged(_sketched(known), run, "sketches")
    texts = storage.staged(seen.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), run, "texts")
    members = storage.staged(_members(texts), run, "members")
    pairs = storage.staged(_first_pairs(members), run, "pairs")
    wanted = texts.join(members.select("print").distinct(), "print", "left_semi").select("doc_id")
    kmers = storage.staged(_with_kmers(known.select("doc_id", "text").join(wanted, "doc_id", "left_semi")).dropDuplicates(["print"]), run, "kmers")
    side = lambda name: kmers.select(F.col("print").alias(name), F.col("kmers").alias(f"{name}_kmers"))
    aligned = lambda pairs: _linked(pairs.join(side("a"), "a").join(side("b"), "b"), similarity)
    joined = components(storage.staged(aligned(pairs), run, "links"), run).select(F.col("node").alias("print"), "component")
    unsettled = storage.staged(_unsettled(members, joined), run, "unsettled")
    rarest = storage.staged(_rarest(unsettled.join(kmers, "print"), similarity), run, "rarest")
    more = aligned(storage.staged(_remaining_pairs(rarest, similarity), run, "remaining_pairs"))
    part = lambda name: unsettled.select(F.col("print").alias(name), F.col("component").alias(f"{name}_component"))
    bridges = more.join(part("a"), "a").join(part("b"), "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    merged = components(storage.staged(bridges, run, "bridges"), f"{run}/merged").select(F.col("node").alias("component"), F.col("component").alias("whole"))
    placed = (texts.select("print", "doc_id").join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
              .join(merged, "component", "left").select("print", "doc_id", F.coalesce("whole", "component").alias("component")))
    named = placed.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    by_print = placed.select("print", "component").join(named, "component").select("print", "group_id")
    return (seen.select("doc_id", "print").join(by_print, "print").select("doc_id", "group_id")
            .union(docs.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("group_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
