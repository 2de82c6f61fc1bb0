"""Dual-tree search returns what scoring every pair returns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from redeemkit.llm import lexical_search


def plain(docs, items, top=50):
    """The definition, pair by pair."""
    terms = lambda text: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:top], 1)}
    return out


def corpus(n, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é漢", "Mixed"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda size: " ".join(draw.choices(words, weights, k=size))
    docs = [(i, text(draw.randint(0, 120))) for i in range(n)]
    docs += [(n + i, docs[3][1]) for i in range(80)] + [(5000, None), (5001, "--"), (None, docs[4][1]), (5002, "w7 " * 60_000)]
    return docs, [(i, text(draw.randint(1, 30))) for i in range(45)] + [(100, None), (101, ""), (102, "nowhere"), (103, docs[3][1]), (104, "W7, w7!")]


def searched(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, terms string").repartition(4)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    got = [(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in lexical_search.search(docs, items, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("options", [{}, {"top": 3}, {"max_queries": 20}])
def test_equals_scoring_every_pair(spark, options):
    docs, items = corpus(900, 1)
    assert searched(spark, docs, items, **options) == plain(docs, items, options.get("top", 50))


def test_empty_tables(spark):
    docs, items = corpus(9, 2)
    assert searched(spark, [], items) == searched(spark, docs, []) == searched(spark, docs, [(1, None)]) == set()


def test_bounds_skip_batches_without_losing_a_pair():
    draw = np.random.default_rng(0)
    impacts = np.where(draw.random((2000, 60)) < 0.05, draw.integers(1, 1000, (2000, 60)), 0).astype(float)
    weights = np.where(draw.random((60, 30)) < 0.1, draw.integers(1, 9000, (60, 30)), 0).astype(float)
    scores = impacts @ weights
    floors = np.sort(scores, axis=0)[-5].astype(np.int64).clip(1)
    maxima = np.maximum.reduceat(weights, np.arange(0, 30, lexical_search.QUERY_LEAF), axis=1)
    row, query, score = lexical_search._pairs(impacts, lexical_search.Queries(weights, maxima, (1, 1), floors), floors)
    assert {*zip(row, query, score)} == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero((scores >= floors) & (scores > 0)))}
