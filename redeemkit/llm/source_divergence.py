"""How the vocabulary of each source departs from that of its language.

Only terms that several documents of a language hold take part.  Counting
every distinct term to find them would shuffle mostly misspellings and junk,
so prefixes are refined level by level: a prefix that too few documents hold
has no frequent term below it and is discarded before longer ones are
counted.  Survivors of a level are marked in a bitmap of fixed size; two
prefixes that share a place can only keep a term too long, and complete terms
are counted exactly at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.llm import text as tx
from redeemkit.sources import storage

LEAST_DOCUMENTS = 3
#: Bytes of the prefixes counted at each level.
LEVELS = (6, 12)
#: Places in a level's bitmap, as a power of two: 2 MB.
PLACE_BITS = 24
SCALE = 1_000_000_000
TOP_TERMS = 200
#: Cells of the matrix of terms and sources that are compared at a time.
CELLS = 1 << 20

_LETTER = tx.byte_class(lambda b: b >= 0x80 or chr(b).isalpha())
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


def _terms(part: pa.RecordBatch) -> tuple[np.ndarray, tx.Spans]:
    """Bytes of the texts with A-Z in lower case, and the spans of their terms."""
    data, offsets = tx.utf8(part.column("text"))
    return _FOLD[data], tx.runs(_LETTER[data], offsets)


def _codes(column: pa.Array) -> np.ndarray:
    """A number for each row's value, the same wherever the value stands."""
    data, offsets = tx.utf8(column)
    return tx.span_hashes(data, offsets[:-1], offsets[1:])


def _places(data: np.ndarray, words: tx.Spans, langs: np.ndarray, length: int) -> np.ndarray:
    """Place of each term's prefix in the bitmap of its level; languages are kept apart."""
    prefixes = tx.span_hashes(data, words.start, np.minimum(words.end, words.start + length))
    return (tx.mix(prefixes ^ langs[words.row]) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _only(words: tx.Spans, keep: np.ndarray) -> tx.Spans:
    return tx.Spans(words.start[keep], words.end[keep], words.row[keep])


def _surviving(docs: DataFrame, level: int, earlier, least: int) -> np.ndarray:
    """Packed bitmap of the places at ``level`` whose prefixes at least ``least`` documents hold.

    ``earlier`` is the broadcast bitmap of the level before, or None.
    """
    def count(batches):
        held = np.zeros(1 << PLACE_BITS, np.int32)
        alive = None if earlier is None else np.unpackbits(earlier.value, bitorder="little").view(bool)
        for part in tx.slices(batches, "text"):
            data, words = _terms(part)
            langs = _codes(part.column("lang"))
            if alive is not None:
                words = _only(words, alive[_places(data, words, langs, LEVELS[level - 1])])
            # A document counts once for each prefix, however many of its terms begin with it.
            once = np.unique(words.row << PLACE_BITS | _places(data, words, langs, LEVELS[level])) & ((1 << PLACE_BITS) - 1)
            found, n = np.unique(once, return_counts=True)
            held[found] += n.astype(np.int32)
        found = np.flatnonzero(held)
        for at in range(0, len(found), 1 << 16):
            some = found[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some].astype(np.int64))], ["place", "n"])

    frequent = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    at = F.col("place") + 1  # Spark numbers the values of its bitmaps from one.
    maps = frequent.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    packed = np.zeros(1 << (PLACE_BITS - 3), np.uint8)
    for row in maps:
        start = (row["part"] - 1) * len(row["bits"])
        packed[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return packed


def _counted(docs: DataFrame, last) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` and ``n`` for the terms whose longest prefix survived, in parts to be added up."""
    def count(batches):
        alive = np.unpackbits(last.value, bitorder="little").view(bool)
        for part in tx.slices(batches, "text"):
            data, words = _terms(part)
            langs, sources = _codes(part.column("lang")), _codes(part.column("source"))
            words = _only(words, alive[_places(data, words, langs, LEVELS[-1])])
            size = words.end - words.start
            group = tx.mix(langs + tx.mix(sources))
            key = tx.span_hashes(data, words.start, words.end) ^ group[words.row]
            order = np.argsort(key, kind="stable")
            key, size, row = key[order], size[order], words.row[order]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (size[1:] != size[:-1])
            other_row = fresh.copy()
            other_row[1:] |= row[1:] != row[:-1]
            first = np.flatnonzero(fresh)
            if not len(first):
                continue
            start, size = words.start[order][first], size[first]
            ends = np.concatenate(([0], np.cumsum(size)))
            letters = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
            terms = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])
            of = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(of), part.column("source").take(of), terms,
                 pa.array(np.add.reduceat(other_row.astype(np.int64), first)), pa.array(np.diff(np.append(first, len(order))))],
                ["lang", "source", "term", "docs", "n"])

    return docs.mapInArrow(count, "lang string, source string, term string, docs long, n long")


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms that at least ``least`` documents of a language hold.

    ``docs`` has ``lang``, ``source`` and ``text``; a null is an empty text and
    each row is a document.  A term is a run of letters and non-ASCII
    characters, with A-Z in lower case.  Returns ``lang``, ``term``, its
    occurrences ``n``, and per source that has it ``sources`` with ``source``
    and ``n``.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    context, bitmap = docs.sparkSession.sparkContext, None
    for level in range(len(LEVELS)):
        bitmap = context.broadcast(_surviving(docs, level, bitmap, least))
    counts = _counted(docs, bitmap).groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= least).drop("docs"))


def _share(count: str, total: str) -> Column:
    """A term's smoothed share in billionths, at least one, from two SQL expressions; decimals keep the product exact."""
    return F.expr(f"1 + cast({count} + 1 as decimal(20,0)) * {SCALE} div cast({total} as decimal(20,0))")


def _pair_sums(terms: DataFrame, groups: list) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: departures between two sources, summed over parts of the terms.

    ``groups`` lists each language's sources.  The result has a row per pair of
    them, so the list is always far smaller than what is returned.
    """
    shared = terms.sparkSession.sparkContext.broadcast(groups)

    def add(batches):
        of_lang: dict[str, list] = {}
        for g in shared.value:
            of_lang.setdefault(g["lang"], []).append(g)
        known = {lang: ({g["source"]: i for i, g in enumerate(rows)}, np.array([g["n"] + g["terms"] for g in rows], np.int64))
                 for lang, rows in of_lang.items()}
        sums = {lang: np.zeros((len(at), len(at)), np.int64) for lang, (at, _) in known.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            lists = batch.column("sources")
            lengths = lists.value_lengths().to_numpy()
            items = lists.flatten()
            names, counts = items.field("source").to_pylist(), items.field("n").to_numpy()
            term = np.repeat(np.arange(len(langs)), lengths)
            for lang in set(langs):
                at, totals = known[lang]
                mine = np.flatnonzero(langs == lang)
                place = np.full(len(langs), -1)
                place[mine] = np.arange(len(mine))
                hit = np.flatnonzero(place[term] >= 0)
                held = np.zeros((len(mine), len(at)), np.int64)
                held[place[term[hit]], [at[names[i]] for i in hit]] = counts[hit]
                for i in range(0, len(mine), max(CELLS // len(at), 1)):
                    shares = _exact_shares(held[i:i + max(CELLS // len(at), 1)], totals)
                    for other in range(len(at)):
                        q = shares[:, other:other + 1]
                        sums[lang][:, other] += ((shares - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            names = list(known[lang][0])
            if total.any():
                for i, name in enumerate(names):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(total[i])],
                        ["lang", "source", "item", "value"])

    return terms.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long")


def _exact_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + (counts + 1) * SCALE // totals``, in two steps so that no product leaves 64 bits."""
    step = 31_250
    high, rest = np.divmod((counts + 1) * step, totals)
    return 1 + high * (SCALE // step) + rest * (SCALE // step) // totals


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank what sets each source apart from others of its language.

    ``p`` and ``q`` are a term's smoothed shares, in billionths, in the source
    and in what it is compared with; the departure is ``(p - q)^2 / q``.  Part
    ``pair`` ranks all other sources of the language by their departure over
    all frequent terms.  Part ``term`` ranks the ``top`` terms that the source
    uses more than its language does.  Every ``lang`` and ``source`` that
    occurs is a group, even without terms; nulls are empty texts.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``; equal values
    are ranked by item.
    """
    run = storage.new_run_dir(docs.sparkSession, "source_divergence")
    terms = storage.staged(frequent_terms(docs, least), run, "terms")
    found = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    per_source = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = storage.staged(found.join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left").na.fill(0), run, "groups")

    sums = _pair_sums(terms, groups.where("terms > 0").orderBy("lang", "source").collect()).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0).withColumn("part", F.lit("pair")))

    used = (terms.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_term_n"), F.inline("sources"))
            .join(groups.withColumnRenamed("n", "source_n"), ["lang", "source"])
            .withColumns({"p": _share("n", "source_n + terms"), "q": _share("lang_term_n", "lang_n + terms")}))
    own = used.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return (ranked(pairs).unionByName(ranked(own).where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank what sets each source of the corpus apart."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text"))
