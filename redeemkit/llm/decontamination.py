"""Find benchmark questions and answers inside documents.

Every run of ten words of a benchmark item is a pattern of one Aho-Corasick
automaton over normalised text.  Each document is normalised and scanned
once; matches are mapped back to its words and to offsets in the original.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redeemkit.llm import text as tx

WINDOW = 10
MAX_PATTERN_BYTES = 8 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """Words of ``text``: letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def windows(text: str | None, size: int = WINDOW) -> set[tuple[str, int]]:
    """Patterns of an item, each with its number of words; a short item is one pattern."""
    words = normal_words(text)
    return {(_joined(part), len(part)) for i in range(max(len(words) - size, 0) + 1)
            if (part := words[i:i + size])}


def _joined(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class Matcher:
    """The automaton over the windows of ``(item_id, text)`` rows."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        holders: dict[tuple[str, int], set] = defaultdict(set)
        for item, text in items:
            for pattern in windows(text, size):
                holders[pattern].add(item)
        self.automaton = ahocorasick.Automaton()
        for (pattern, length), found in holders.items():
            self.automaton.add_word(pattern, (length, found))
        if holders:
            self.automaton.make_automaton()
        self.empty = not holders

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, maximal runs of hit words (end exclusive), and matched items."""
        words = normal_words(text)
        if self.empty or not words:
            return len(words), [], set()
        hits = list(self.automaton.iter(_joined(words)))
        if not hits:
            return len(words), [], set()
        ends = {end: i for i, end in enumerate(accumulate(len(w) + 1 for w in words), 1)}
        spans, items = [], set()
        for end, (length, found) in hits:
            spans.append((ends[end] - length, ends[end]))
            items |= found
        return len(words), merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined into maximal ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte offsets in the UTF-8 ``text`` of spans given in words."""
    if not spans:
        return []
    at = [m.span() for m in _WORD.finditer(text.encode("utf-8", "surrogatepass").lower())]
    return [(at[a][0], at[b - 1][1]) for a, b in spans]


_FOUND = "n_words long, hit_words array<struct<start:int,end:int>>, hit_bytes array<struct<start:int,end:int>>, hit_items array<string>"


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], size: int) -> DataFrame:
    """``docs`` with the matches of ``items`` added to those already in its columns."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = docs.columns
    found = StructType.fromDDL(_FOUND)
    kinds = [pa.int64(), *[pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))] * 2, pa.list_(pa.string())]

    def match(batches):
        matcher = Matcher(shared.value, size)
        for part in tx.slices(batches, "text"):
            rows = []
            for text in part.column("text").to_pylist():
                n, spans, held = matcher.scan(text)
                rows.append((n, [dict(start=a, end=b) for a, b in spans],
                             [dict(start=a, end=b) for a, b in original_spans(text, spans)],
                             sorted(str(i) for i in held if i is not None)))
            new = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*names, *found.names])

    return docs.mapInArrow(match, StructType([*docs.schema.fields, *found.fields]))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                  max_pattern_bytes: int = MAX_PATTERN_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words``, ``hit_bytes`` and ``hit_items``.

    ``hit_words`` and ``hit_bytes`` are the maximal runs of words, and of bytes
    of the text, inside any occurrence of a window of ``benchmark``
    (``item_id``, ``text``); ``hit_items`` are the items with such windows, as
    sorted strings.  An item of fewer than ``size`` words is one window; null
    and wordless texts match nothing.  A benchmark of more than
    ``max_pattern_bytes`` is searched in parts of about that size, one
    automaton each, and the matches are united.  Columns of ``docs`` with
    these names are replaced.
    """
    names = StructType.fromDDL(_FOUND).names
    docs = docs.drop(*names)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // max_pattern_bytes) or 1
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        earlier = {n: f"_{n}" for n in names} if part else {}
        docs = _scan(docs.withColumnsRenamed(earlier), [tuple(r) for r in mine.collect()], size)
        if part:
            docs = docs.withColumns({
                "hit_words": _united(F.concat("hit_words", "_hit_words")),
                "hit_bytes": _united(F.concat("hit_bytes", "_hit_bytes")),
                "hit_items": F.array_sort(F.array_union("hit_items", "_hit_items")),
            }).drop(*earlier.values())
    return docs


def _united(spans):
    """Sorted spans with overlapping or touching ones joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined) \
            .otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
