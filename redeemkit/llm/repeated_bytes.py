"""Remove long byte strings that already occurred earlier in the corpus.

The corpus is stored as slices of whole documents in order.  A long string can
only repeat where all shorter strings inside it do.  So a sample of short
strings is compared first, and windows that hold a unique one are settled.
The hashes of the other windows are compared in passes: a slice sends its
distinct windows as sorted runs, tasks merge the runs of all slices, and every
slice learns by one bit per window whether an earlier slice has it.  No text is
compared outside its slice, and a pass moves only its share of the windows, so
disk use stays in proportion to the corpus however much of it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import text as tx
from redeemkit.sources import storage

WINDOW = 100
#: Passes for a corpus in which everything repeats; others need fewer.
PASSES = 8
BUCKET_BYTES = 8 << 20
#: One in so many short strings is compared.
SAMPLED = 16


def _stored_slices(docs: DataFrame, run: str) -> DataFrame:
    """``slice``, ``doc_ids``, ``ends`` and ``data``, in ascending order of ``doc_id``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def join(batches):
        shard, part = TaskContext.get().partitionId(), 0
        for batch in tx.slices(batches, "text"):
            data, offsets = tx.utf8(batch.column("text"))
            names = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard << 32 | part]), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                 pa.array([offsets[1:]], pa.list_(pa.int64())), pa.array([data.tobytes()], pa.binary())],
                ["slice", "doc_ids", "ends", "data"])
            part += 1

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return storage.staged(ordered.mapInArrow(join, f"slice long, doc_ids array<{kind}>, ends array<long>, data binary"), run, "slices")


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(keys)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(keys) else ordered


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ascending order of their keys, where each group of equal ones begins there, and each group's first place."""
    order = np.argsort(keys)
    ordered = keys[order]
    begin = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else order
    return order, begin, np.minimum.reduceat(order, begin) if len(keys) else order


def _short(size: int) -> int:
    """Length of the short strings: a window of ``size`` bytes holds many of them, and few repeat by chance."""
    return max(2 * size // 5, 1)


def _sample(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the sampled short strings."""
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = tx.every_window_hash(data, _short(size))
    at = np.flatnonzero(hashes < np.uint64((1 << 64) // SAMPLED))
    return at, tx.mix(hashes[at])


def _unsettled(n: int, unique: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of windows without any of the ``unique`` short strings start and end, in ``n`` bytes."""
    reach = size - _short(size)
    start = np.concatenate(([0], unique + 1))
    end = np.minimum(np.concatenate((unique - reach, [n])), n - size + 1)
    return start[end > start], end[end > start]


def _windows(data: np.ndarray, ends: np.ndarray, runs: tuple[np.ndarray, np.ndarray], size: int, passes: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and pass of each window in ``runs`` that lies in one document."""
    start, end = runs
    length = end - start
    at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    at = at[ends[np.searchsorted(ends, at, side="right")] >= at + size] if len(at) else at
    keys = tx.span_hashes(data, at, at + size) if len(at) else np.zeros(0, np.uint64)
    return at, keys, ((keys & np.uint64(0xFFFF)) * np.uint64(passes) >> np.uint64(16)).astype(np.uint8)


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of hashes begins in sorted ``keys``, and the end."""
    borders = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, borders), [len(keys)]))


def _sent(number: int, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The sorted ``keys`` of a slice, one row per bucket that has any."""
    edges = _bucket_edges(keys, buckets)
    full = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), number, np.int64)),
         pa.array([keys[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())], ["bucket", "slice", "keys"])


def _told(keys: np.ndarray, buckets: int, answers: dict[int, bytes]) -> np.ndarray:
    """The answer to each of the ``keys`` that :func:`_sent` sent."""
    edges = _bucket_edges(keys, buckets)
    out = np.zeros(len(keys), bool)
    for b in np.flatnonzero(np.diff(edges)):
        out[edges[b]:edges[b + 1]] = np.unpackbits(np.frombuffer(answers[int(b)], np.uint8), count=edges[b + 1] - edges[b])
    return out


def _compared(table: pa.Table, earlier_only: bool) -> pa.Table:
    """For one bucket: a bit for each key of each slice, set if another (or only an earlier) slice has the key too."""
    table = table.sort_by("slice")
    runs = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
    keys = np.concatenate(runs)
    order, begin, first = _grouped(keys)
    seen = np.ones(len(keys), bool)
    seen[first if earlier_only else order[begin[np.diff(begin, append=len(keys)) == 1]]] = False
    cuts = np.cumsum([len(r) for r in runs])[:-1]
    return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"),
                     "seen": pa.array([np.packbits(s).tobytes() for s in np.split(seen, cuts)], pa.binary())})


def _answered(sent: DataFrame, earlier_only: bool) -> DataFrame:
    return sent.groupBy("bucket").applyInArrow(lambda table: _compared(table, earlier_only), "slice long, bucket int, seen binary")


def _parts(batches):
    """Each slice of the ``batches``: its row, bytes and document ends."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row, np.frombuffer(row.column("data")[0].as_buffer(), np.uint8), np.array(row.column("ends")[0].as_py(), np.int64)


def _marked(slices: DataFrame, run: str, buckets: int, size: int) -> DataFrame:
    """The slices with ``first`` and ``last``: the runs of windows that a sample of short strings leaves unsettled."""
    def ask(batches):
        for row, data, _ in _parts(batches):
            yield _sent(row.column("slice")[0].as_py(), _distinct(_sample(data, size)[1]), buckets)

    def mark(batches):
        for row, data, _ in _parts(batches):
            at, hashes = _sample(data, size)
            keys, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            repeats = (counts > 1) | _told(keys, buckets, {a["bucket"]: a["seen"] for a in row.column("seen")[0].as_py() or []})
            first, last = _unsettled(len(data), at[~repeats[which]], size)
            yield pa.RecordBatch.from_arrays(
                [*(row.column(c) for c in kept), pa.array([first], pa.list_(pa.int64())), pa.array([last], pa.list_(pa.int64()))],
                [*kept, "first", "last"])

    kept = slices.columns
    sent = slices.select("slice", "ends", "data").mapInArrow(ask, "bucket int, slice long, keys binary")
    found = storage.staged(_answered(sent, earlier_only=False), run, "short")
    told = found.groupBy("slice").agg(F.collect_list(F.struct("bucket", "seen")).alias("seen"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slices.schema)
    return storage.staged(slices.join(told, "slice", "left").mapInArrow(mark, f"{schema}, first array<long>, last array<long>"), run, "marked")


def _runs(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    first, last = (np.array(row.column(c)[0].as_py(), np.int64) for c in ("first", "last"))
    return first, last


def _asked(slices: DataFrame, turn: int, passes: int, buckets: int, size: int) -> DataFrame:
    def ask(batches):
        for row, data, ends in _parts(batches):
            _, keys, turns = _windows(data, ends, _runs(row), size, passes)
            yield _sent(row.column("slice")[0].as_py(), _distinct(keys[turns == turn]), buckets)

    return slices.select("slice", "ends", "data", "first", "last").mapInArrow(ask, "bucket int, slice long, keys binary")


def covered(data: np.ndarray, ends: np.ndarray, runs: tuple[np.ndarray, np.ndarray], answers: dict[int, dict[int, bytes]],
            passes: int, buckets: int, size: int) -> np.ndarray:
    """True for each byte of a slice inside a window that also starts earlier."""
    at, hashes, turns = _windows(data, ends, runs, size, passes)
    edge = np.zeros(len(data) + 1, np.int32)
    for turn in range(passes):
        mine = np.flatnonzero(turns == turn)
        keys = hashes[mine]
        order, begin, first = _grouped(keys)
        again = np.ones(len(mine), bool)
        again[first] = _told(keys[first], buckets, answers.get(turn, {}))
        hit = at[mine[again]]
        edge[hit] += 1
        edge[hit + size] -= 1
    return np.cumsum(edge[:-1]) > 0


def removals(docs: DataFrame, size: int = WINDOW, passes: int = PASSES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the remaining bytes) per document.

    A byte goes if it lies in a string of ``size`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same
    one.  Strings never cross documents.  Null and empty texts have no bytes;
    rows that share a ``doc_id`` are taken in some order.  A pass compares up
    to one part in ``passes`` of the corpus's windows.
    """
    run = storage.new_run_dir(docs.sparkSession, "repeated_bytes")
    slices = _stored_slices(docs, run)
    n_bytes = slices.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    slices = _marked(slices, run, 8 * n_bytes // SAMPLED // BUCKET_BYTES + 1, size)
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda n, x: n + x)
    windows = slices.agg(F.sum(total("last") - total("first"))).first()[0] or 0
    passes = max(-(-windows * passes // max(n_bytes, 1)), 1)
    buckets = 8 * windows // passes // BUCKET_BYTES + 1
    answers = None
    for turn in range(passes):
        part = storage.staged(_answered(_asked(slices, turn, passes, buckets, size), earlier_only=True), run, f"seen-{turn}")
        part = part.withColumn("turn", F.lit(turn))
        answers = part if answers is None else answers.union(part)
    told = answers.groupBy("slice").agg(F.collect_list(F.struct("turn", "bucket", "seen")).alias("seen"))

    def remove(batches):
        for row, raw, ends in _parts(batches):
            answers = {}
            for a in row.column("seen")[0].as_py() or []:
                answers.setdefault(a["turn"], {})[a["bucket"]] = a["seen"]
            gone = covered(raw, ends, _runs(row), answers, passes, buckets, size)
            starts = np.concatenate(([0], ends[:-1]))
            spans = tx.runs(gone, np.concatenate(([0], ends)))
            cuts = np.searchsorted(spans.row, np.arange(len(ends) + 1))
            listed = [[{"start": int(a), "end": int(b)} for a, b in zip(spans.start[x:y] - s, spans.end[x:y] - s)]
                      for x, y, s in zip(cuts[:-1], cuts[1:], starts)]
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_ids")[0].values, pa.array(ends - starts),
                 pa.array(listed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([raw[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return slices.join(told, "slice", "left").select("doc_ids", "ends", "data", "first", "last", "seen").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier text, and a digest of what remains."""
    found = removals(spark.read.parquet(f"{data_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
