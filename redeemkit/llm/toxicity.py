"""Toxicity scores from a learned lexicon, tolerant of misspellings.

The lexicon holds whole words and word beginnings that mark labelled toxic
documents.  Each distinct word of a text runs as a Levenshtein automaton
over the lexicon's trie, so all terms within one edit are found in one
walk.  Hits inside quotations or next to reporting words count apart from
others, and a logistic model weighs the kinds of hits.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.sampling import bounded_sample
from redeemkit.sources import storage

MAX_LABELLED_ROWS = 6_000
CACHED_WORDS = 500_000
BEGINNINGS = range(4, 9)
FUZZY_FROM = 5
HEAD = 3
CONTEXT_WORDS = 6
FEATURES = ("exact", "misspelled", "quoted", "density")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Letters, with the digits that stand between them.
_WORD = re.compile(r"[^\W\d_]+(?:\d+[^\W\d_]+)*")
_REPORTING = frozenset(
    "said says called calls quote quoted quotes wrote word term sagte nannte zitat wort dit mot citation "
    "dijo palabra cita".split())
_OPENING, _CLOSING = re.compile(r"[\"“„«‘][^\"”“»’]*$"), re.compile(r"^[^\"“„«‘]*[\"”“»’]")


@dataclass
class Node:
    """A trie node; ``whole`` and ``beginning`` say which kinds of term end here.

    At the root, ``heads`` leads to the node of each term's first ``HEAD`` letters.
    ``starts`` has the first ``FUZZY_FROM`` letters of the terms that may differ by
    an edit, whole and without one letter of the head.
    """

    children: dict[str, Node] = field(default_factory=dict)
    whole: bool = False
    beginning: bool = False
    heads: dict[str, Node] = field(default_factory=dict)
    starts: set[str] = field(default_factory=set)


def build_trie(terms: list[str]) -> Node:
    """Trie of lexicon terms; a term that ends in ``*`` matches any continuation."""
    root = Node()
    for term in terms:
        node, letters = root, term.rstrip("*")
        for i, letter in enumerate(letters, 1):
            node = node.children.setdefault(letter, Node())
            if i == min(HEAD, len(letters)):
                root.heads[letters[:i]] = node
        if term.endswith("*"):
            node.beginning = True
        else:
            node.whole = True
        if len(letters) >= FUZZY_FROM:
            start = letters[:FUZZY_FROM]
            root.starts.update([start, *(start[:i] + start[i + 1:] for i in range(HEAD))])
    return root


def nearest(root: Node, word: str) -> int | None:
    """Fewest edits (0 or 1) that turn ``word``, or its beginning, into a term; None beyond.

    Bit ``i`` of ``exact`` and ``edited`` says that ``i`` letters of the word
    are read with no edit or one.  Only terms of ``FUZZY_FROM`` letters or
    more may differ by an edit, which can be in any letter.  A term whose head
    is edited begins like the word once a letter is left out of either or
    both.  Where none does, the walk starts below the head, and most words
    need no walk.
    """
    starts, head = root.starts, word[:HEAD]
    changed = word[:FUZZY_FROM - 1] in starts or any(
        word[:i] + word[i + 1:end] in starts for i in range(HEAD) for end in (FUZZY_FROM, FUZZY_FROM + 1))
    first = root.heads.get(head)
    if first is None and not changed:
        return None
    places: dict[str, int] = {}
    for i, letter in enumerate(word):
        places[letter] = places.get(letter, 0) | 1 << i
    end = 1 << len(word)
    full = (end << 1) - 1
    best = None
    states = [(root, 1, 2 & full, 0) if changed else (first, 1 << len(head), 2 << len(head) & full, len(head))]
    while states:
        node, exact, edited, depth = states.pop()
        if (node.whole and exact & end) or (node.beginning and exact):
            return 0
        if depth >= FUZZY_FROM and ((node.whole and edited & end) or (node.beginning and edited)):
            best = 1
        for letter, child in node.children.items():
            here = places.get(letter, 0)
            now = (exact & here) << 1
            slipped = ((edited & here) << 1 | exact | exact << 1 | now << 1) & full
            if now or slipped:
                states.append((child, now, slipped, depth + 1))
    return best


class Scanner:
    """Finds lexicon terms in texts and sums them up as features."""

    def __init__(self, terms: list[str]):
        self.root = build_trie(terms)
        self.reach = max((len(t) for t in terms), default=0) + 2
        self.known: dict[str, int | None] = {}

    def _match(self, word: str) -> int | None:
        if word not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            # A term can also stand beside a digit, as in "2idiots" or "mp3idiot".
            parts = [word] if word.isalpha() else [word, *_LETTERS.findall(word)]
            self.known[word] = min((d for p in parts if (d := nearest(self.root, p[:self.reach])) is not None), default=None)
        return self.known[word]

    def features(self, text: str | None) -> tuple[float, ...]:
        """Counts of ``FEATURES`` on a logarithmic scale; zeros for a text without words."""
        lowered = (text or "").lower()
        words = [w[:self.reach] if w.isalpha() else w for w in _WORD.findall(lowered)]
        found = {w: d for w in set(words) if (d := self._match(w)) is not None}
        if not found:
            return (0.0,) * len(FEATURES)
        spans = [m.span() for m in _WORD.finditer(lowered)]
        counts = [0, 0, 0]
        for i, word in enumerate(words):
            distance = found.get(word)
            if distance is not None:
                counts[2 if self._quoted(lowered, words, spans, i) else distance] += 1
        return *(float(np.log1p(c)) for c in counts), float(np.log1p(1000 * (counts[0] + counts[1]) / len(words)))

    @staticmethod
    def _quoted(text: str, words: list[str], spans: list[tuple[int, int]], i: int) -> bool:
        low, high = max(i - CONTEXT_WORDS, 0), min(i + CONTEXT_WORDS, len(words) - 1)
        if _REPORTING.intersection(words[low:i]):
            return True
        return bool(_OPENING.search(text[spans[low][0]:spans[i][0]]) and _CLOSING.search(text[spans[i][1]:spans[high][1] + 1]))


def _terms_of(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}


def learn_lexicon(labelled: DataFrame, least_documents: int = 4, least_share: float = 0.9) -> list[str]:
    """Terms that occur almost only in toxic documents (``text``, ``toxic``).

    A term must be in ``least_documents`` toxic ones, which make up
    ``least_share`` of all that hold it.  Beginnings that a shorter chosen one
    already covers are left out; whole words stay, since their misspellings
    need not share a beginning.  The lexicon is as large as the labelled
    documents make it.
    """
    def count(frames):
        seen = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[int(toxic)].update(_terms_of(text))
        yield pd.DataFrame([(t, n, seen[0][t]) for t, n in seen[1].items()], columns=["term", "toxic", "clean"])
        yield pd.DataFrame([(t, 0, n) for t, n in seen[0].items() if t not in seen[1]],
                           columns=["term", "toxic", "clean"])

    totals = (labelled.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    chosen = (totals.where((F.col("toxic") >= least_documents)
                           & (F.col("toxic") >= least_share * (F.col("toxic") + F.col("clean"))))
              .orderBy(F.desc("toxic"), F.length("term"), "term").collect())
    terms: set[str] = set()
    for term in (r["term"] for r in chosen):
        if not term.endswith("*") or not any(term[:n] + "*" in terms for n in range(min(BEGINNINGS), len(term))):
            terms.add(term)
    return sorted(terms)


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def _featured(docs: DataFrame, terms: list[str], kept: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(frames):
        scanner = Scanner(shared.value)
        for frame in frames:
            found = np.array([scanner.features(t) for t in frame["text"]], float).reshape(-1, len(FEATURES))
            yield frame[kept].assign(**{name: found[:, i] for i, name in enumerate(FEATURES)})

    kinds = [f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in kept]
    return docs.select(*kept, "text").mapInPandas(scan, ", ".join([*kinds, *(f"{n} double" for n in FEATURES)]))


def score(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7,
          max_labelled_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored, and
    of repeated ids the larger label counts) for some of ``docs``; about
    ``max_labelled_rows`` of them teach the lexicon and the weights.  Null
    and empty texts get the score of a text without hits.  Without labels of
    both classes every score is 0.
    """
    spark = docs.sparkSession
    known = labelled.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(known, "doc_id", max_labelled_rows)
    lessons = storage.staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"),
                             storage.new_run_dir(spark, "toxicity"), "lessons").repartition(spark.sparkContext.defaultParallelism)
    terms = learn_lexicon(lessons)
    seen = _featured(lessons, terms, ["toxic"]).toPandas()
    if seen["toxic"].nunique() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    weights = fit_weights(seen[list(FEATURES)].to_numpy(), seen["toxic"].to_numpy())
    total = F.lit(float(weights[-1]))
    for name, weight in zip(FEATURES, weights):
        total = total + F.col(name) * float(weight)
    return (_featured(docs, terms, ["doc_id"]).withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", *FEATURES)
