"""Find credentials in documents with Spark SQL functions alone.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Beyond these, any long unbroken string whose densest
window of characters is as random as a key of its character class counts as
a secret, unless the allow-list knows its form.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.naming import free_names


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    expression: str
    group: int = 0
    least: int = 1


#: Words one of which each assignment has; others need no search.
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
ENTROPY = "entropy"
_ORDER = {kind: i for i, kind in enumerate([*(p.kind for p in PATTERNS), ENTROPY])}

WINDOW = 20
#: Spans collected at a time within one text.
BLOCK = 256
#: Characters in each part of a text that is redacted.
PART = 4096
CANDIDATE = Pattern(ENTROPY, rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Bits per character from which a window of each character class is random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Z0-9]+$|^[a-z0-9]+$", 3.6), (r"", 3.8))
#: Strings that are never keys: no digit or no letter, UUIDs, dates and paths of plain words or numbers.
#: The repeated part of a path never gives back what it matched, so long paths need no deep recursion.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[/_=+-]*([a-z]+|[A-Z]?[a-z]+|[A-Z]+|[0-9]+)([/_=+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*+[/_=+-]*$")

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans_of(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Carry a state from item to item and collect the spans that each step gives.

    ``step`` takes the state and an item; it returns the next state and an
    array of spans.  Spans are gathered in blocks, so a text with very many
    of them does not copy a growing array at every step.
    """
    def in_block(done: Column, item: Column) -> Column:
        state, found = step(done["state"], item)
        return F.struct(state.alias("state"), F.when(F.size(found) > 0, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    def block(done: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(items, first, BLOCK), F.struct(done["state"].alias("state"), F.array().cast(_SPANS).alias("found")), in_block)
        return _once(inner, lambda x: F.struct(x["state"].alias("state"), F.concat(done["found"], F.array(x["found"])).alias("found")))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(firsts, begin, block, lambda done: F.flatten(done["found"]))


def _located(text: Column, pattern: Pattern) -> Column:
    """Spans of a pattern's matches, in characters, from the lengths of matches and of what lies between."""
    matches = lambda group: F.regexp_extract_all(text, F.lit(pattern.expression), F.lit(group))
    steps = F.arrays_zip(F.transform(F.split(text, pattern.expression, -1), F.length).alias("gap"), matches(0).alias("match"),
                         matches(pattern.group).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(_ORDER[pattern.kind]).alias("rank"), F.lit(pattern.kind).alias("kind"),
                        end.alias("end"), x["match"].alias("value"))
        return end, F.when(F.length(x["value"]) >= pattern.least, F.array(span)).otherwise(F.array()).cast(_SPANS)

    return _once(steps, lambda steps: _spans_of(steps, F.lit(0), step))


def window_entropy(value: Column, size: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``size`` characters in a row.

    The sum of ``count * log2(count)`` over the window's characters is
    carried along and changes only by the character that enters and the one
    that leaves.  A shorter string has entropy 0.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(0.0)
    count = lambda text, letter: F.length(text) - F.length(F.replace(text, letter, F.lit("")))

    def step(done: Column, letter: Column) -> Column:
        full = F.length(done["window"]) == size
        first = F.substring(done["window"], 1, 1)
        leaving = count(done["window"], first)
        rest = F.when(full, F.substring(done["window"], 2, size)).otherwise(done["window"])
        entering = count(rest, letter)
        total = (done["total"] - F.when(full, weight(leaving) - weight(leaving - 1)).otherwise(0.0)
                 + weight(entering + 1) - weight(entering))
        window = F.concat(rest, letter)
        return F.struct(window.alias("window"), total.alias("total"),
                        F.when(F.length(window) == size, F.least(done["least"], total)).otherwise(done["least"]).alias("least"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(size * math.log2(size)).alias("least"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: math.log2(size) - done["least"] / size)


def _random(value: Column) -> Column:
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    least = F.lit(None)
    for form, bits in reversed(CLASSES):
        least = F.when(value.rlike(form), bits).otherwise(least)
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def _left_over(candidates: Column, taken: Column) -> Column:
    """The parts of ``candidates``, of ``WINDOW`` characters or more, outside the spans ``taken``.

    All spans are visited once, by start.  The state holds the candidate met
    last, from where on it is still free, and how far ``taken`` reaches.
    """
    last_rank = _ORDER[ENTROPY]

    def part(state: Column, end: Column) -> Column:
        value = F.substring(state["value"], state["free"] - state["start"] + 1, end - state["free"])
        found = F.struct(state["free"].alias("start"), F.lit(last_rank).alias("rank"), F.lit(ENTROPY).alias("kind"), end.alias("end"), value.alias("value"))
        return F.when(end - state["free"] >= WINDOW, F.array(found)).otherwise(F.array()).cast(_SPANS)

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        opens = x["rank"] == last_rank
        reach = F.when(opens, state["reach"]).otherwise(F.greatest(state["reach"], x["end"]))
        following = F.struct(
            F.when(opens, x["start"]).otherwise(state["start"]).alias("start"),
            F.when(opens, F.greatest(x["start"], reach)).otherwise(F.greatest(state["free"], x["end"])).alias("free"),
            F.when(opens, x["end"]).otherwise(state["end"]).alias("end"),
            F.when(opens, x["value"]).otherwise(state["value"]).alias("value"), reach.alias("reach"))
        return following, part(state, F.when(opens, state["end"]).otherwise(F.least(state["end"], x["start"])))

    closing = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(last_rank).alias("rank"), F.lit(ENTROPY).alias("kind"),
                       F.lit(2**31 - 1).alias("end"), F.lit("").alias("value"))
    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("free"), F.lit(0).alias("end"), F.lit("").alias("value"), F.lit(0).alias("reach"))
    return _once(F.array_sort(F.concat(taken, candidates, F.array(closing).cast(_SPANS))), lambda spans: _spans_of(spans, start, step))


def with_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``start``, ``end`` (characters, end exclusive), ``kind`` and ``value``.

    Spans are sorted by start, then kind.  Pattern matches are leftmost and
    do not overlap within a kind; entropy spans lie in what these leave of
    each long string.  Null and empty texts have none.  A column named as ``spans`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lowered = F.lower(body)
    hinted = F.lit(False)
    for word in _KEYWORDS:
        hinted = hinted | F.contains(lowered, F.lit(word))
    hints = {"assign": hinted, "access": F.contains(body, F.lit("AKIA"))}
    none = F.array().cast(_SPANS)
    found = [F.when(hints.get(p.kind, body.rlike(p.expression)), _located(body, p)).otherwise(none) for p in PATTERNS]
    dense = F.when(body.rlike(CANDIDATE.expression), _located(body, CANDIDATE)).otherwise(none)
    base, rest = free_names(docs, "_base", "_dense")
    out = docs.withColumns({base: F.array_sort(F.concat(*found)), rest: dense})
    extra = F.when(F.size(rest) > 0, F.filter(_left_over(F.col(rest), F.col(base)), lambda x: _random(x["value"]))).otherwise(none)
    return out.withColumn(spans, F.array_sort(F.concat(base, extra))).drop(base, rest)


def redacted(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts are unchanged."""
    body, (found, parts) = F.col(text), free_names(docs, "_secrets", "_parts")

    def between(start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, taken from the few parts that hold it."""
        first = F.floor(start / PART).cast("int")
        near = F.array_join(F.slice(F.col(parts), first + 1, F.floor(end / PART).cast("int") - first + 1), "")
        return F.substring(near, start - first * PART + 1, end - start)

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        # A span that begins inside an earlier one only widens it.
        piece = F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["kind"].alias("kind"), x["end"].alias("end"),
                         F.concat(between(at, x["start"]), F.lit(mark)).alias("value"))
        return F.greatest(at, x["end"]), F.when(x["start"] >= at, F.array(piece)).otherwise(F.array()).cast(_SPANS)

    pieces = F.transform(_spans_of(F.col(found), F.lit(0), step), lambda x: x["value"])
    clean = F.concat(F.array_join(pieces, ""), between(F.array_max(F.transform(found, lambda x: x["end"])), F.length(body)))
    return (with_secrets(docs, text, found)
            .withColumn(parts, F.when(F.size(found) > 0, F.regexp_extract_all(body, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))))
            .withColumn(text, F.when(F.size(found) > 0, clean).otherwise(body)).drop(found, parts))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts by pattern, a digest of the pattern spans and the list of all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs)
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of_kind(p.kind).alias(f"n_{p.kind}") for p in PATTERNS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != ENTROPY)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
