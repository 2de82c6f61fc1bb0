"""Exact ranked search of many short texts in a corpus, by a dual-tree method.

Queries and documents both form hierarchies.  A node holds, for every term,
the largest weight that anything below it has, so the product of two nodes
bounds the score of every pair below them.  Where that bound stays under the
weakest score that still counts for the node's queries, the whole batch of
pairs is skipped; the rest is scored in full.

Only terms of the queries matter.  Each document is reduced to these once,
and both the statistics and the search read the reduced table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.llm import text as tx
from redeemkit.llm.sampling import bounded_sample
from redeemkit.sources import storage

TOP = 50
#: Queries searched together, and bytes of their texts; more are searched in several turns.
MAX_QUERIES = 512
MAX_QUERY_BYTES = 256 << 10
#: Documents whose scores set the first bounds. The result does not depend on them.
SEED_DOCUMENTS = 20_000
#: Documents below each node of the two levels, and queries below each node.
BATCH, LEAF, QUERY_LEAF = 256, 16, 8
#: Cells of the matrix of documents and terms held at a time.
CELLS = 1 << 21
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and which terms of ``vocabulary`` the text holds, how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches):
        known = shared.value
        for part in tx.slices(batches, "text"):
            lengths, found, often = [], [], []
            for text in part.column("text").to_pylist():
                terms = terms_of(text)
                held = Counter(i for i in map(known.get, terms) if i is not None)
                lengths.append(len(terms))
                found.append(list(held))
                often.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "often"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(reduce, f"doc_id {kind}, n long, terms array<int>, often array<int>")


@dataclass
class Queries:
    """The hierarchy over queries: weights per term, and the maxima of each group of ``QUERY_LEAF``."""

    weights: np.ndarray  # terms x queries
    maxima: np.ndarray  # terms x nodes
    mean_length: tuple[int, int]  # documents and all their terms
    floors: np.ndarray  # scores that a result must reach


def _impacts(part: pa.RecordBatch, n_terms: int, mean_length: tuple[int, int]) -> np.ndarray:
    """Documents x terms: how much each term's weight counts in a document.

    All values are whole numbers, and so are their products with weights;
    as long as sums stay below 2**53, floating point adds them exactly.
    """
    documents, total = mean_length
    lists = part.column("terms")
    row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
    often = part.column("often").flatten().to_numpy().astype(np.int64)
    length = 50 + 50 * part.column("n").to_numpy() * documents // total
    out = np.zeros((part.num_rows, n_terms))
    out[row, lists.flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 20 * length[row])
    return out


def _pairs(impacts: np.ndarray, queries: Queries, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, query and score of all pairs that reach the query's floor; documents are best sorted by length."""
    rows, which, scores = [], [], []
    node_floors = np.minimum.reduceat(floors, np.arange(0, len(floors), QUERY_LEAF))
    leaves = np.maximum.reduceat(impacts, np.arange(0, len(impacts), LEAF))
    batches = np.maximum.reduceat(leaves, np.arange(0, len(leaves), BATCH // LEAF))
    open_nodes = batches @ queries.maxima >= node_floors
    for i, nodes in enumerate(open_nodes):
        mine = np.flatnonzero(np.repeat(nodes, QUERY_LEAF)[:len(floors)])
        if not len(mine):
            continue
        first = i * BATCH // LEAF
        hit = leaves[first:first + BATCH // LEAF] @ queries.weights[:, mine] >= floors[mine]
        mine, below = mine[hit.any(axis=0)], np.flatnonzero(hit.any(axis=1)) + first
        if not len(mine):
            continue
        at = (below[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(impacts)]
        found = impacts[at] @ queries.weights[:, mine]
        a, b = np.nonzero((found >= floors[mine]) & (found > 0))
        rows.append(at[a])
        which.append(mine[b])
        scores.append(found[a, b].astype(np.int64))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, which, scores))


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query, by falling score and then ``doc_id``."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = found.column("query").to_numpy()
    start = np.searchsorted(query, query, side="left")
    return found.filter(pa.array(np.arange(len(query)) - start < top))


def _search(postings: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score``: the best documents of each task, which hold the best of all."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        known = shared.value
        n_terms, n_queries = known.weights.shape
        best, floors, waiting = None, known.floors.copy(), 0
        for batch in batches:
            batch = batch.sort_by("n")
            step = max(min(CELLS // n_terms, 4 * BATCH), BATCH)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                row, query, score = _pairs(_impacts(part, n_terms, known.mean_length), known, floors)
                if not len(row):
                    continue
                found = pa.table({"query": query, "doc_id": part.column("doc_id").take(pa.array(row)), "score": score})
                best = found if best is None else pa.concat_tables([best, found])
                waiting += len(row)
                if waiting > top * n_queries // 4:
                    best, waiting = _best(best, top).combine_chunks(), 0
                    full = np.bincount(best.column("query").to_numpy(), minlength=n_queries) == top
                    last = np.full(n_queries, np.iinfo(np.int64).max)
                    np.minimum.at(last, best.column("query").to_numpy(), best.column("score").to_numpy())
                    floors[full] = np.maximum(floors[full], last[full])
        if best is not None:
            yield from _best(best, top).combine_chunks().to_batches()

    kind = postings.schema["doc_id"].dataType.simpleString()
    return postings.where("n > 0 and size(terms) > 0").mapInArrow(search, f"query long, doc_id {kind}, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _turn(docs: DataFrame, items: list, top: int, run: str) -> DataFrame:
    """Search for some ``items``: rows of ``item_id`` and ``text``."""
    spark = docs.sparkSession
    sets = [set(terms_of(text)) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*sets)))}
    postings = storage.staged(_postings(docs, vocabulary), run, "postings")
    size = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, total = int(size[0]), int(size[1] or 0)
    held = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], float)
    # Queries that share common words, and so mostly a language, become neighbours.
    order = sorted(range(len(items)), key=lambda i: sorted((-held[vocabulary[t]], t) for t in sets[i]))
    weights = np.zeros((len(vocabulary), len(items)))
    for place, i in enumerate(order):
        mine = [vocabulary[t] for t in sets[i]]
        weights[mine, place] = weight[mine]
    maxima = np.maximum.reduceat(weights, np.arange(0, len(items), QUERY_LEAF), axis=1)
    queries = Queries(weights, maxima, (documents, max(total, 1)), np.ones(len(items), np.int64))
    # A few documents already tell which scores are too low to matter in any task.
    seeds = _search(bounded_sample(postings, "doc_id", SEED_DOCUMENTS), queries, top)
    for row in _ranked(seeds, top).where(F.col("rank") == top).select("query", "score").collect():
        queries.floors[row["query"]] = max(row["score"], 1)
    names = spark.createDataFrame([(place, items[i][0]) for place, i in enumerate(order)], "query long, item_id string")
    return _ranked(_search(postings, queries, top), top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, max_queries: int = MAX_QUERIES) -> DataFrame:
    """The ``top`` documents for each row of ``items`` (``item_id``, ``text``).

    A score adds, over the item's distinct terms, the term's rarity times a
    share that grows with its occurrences and shrinks with the document's
    length, in whole numbers.  Returns ``item_id``, ``rank``, ``doc_id`` and
    ``score``; only scores above 0 count, and equal ones are ranked by
    ``doc_id``, nulls last.  Null and wordless texts find nothing and are never
    found.  Each row of ``items`` is a query of its own, even if ids repeat.
    More than ``max_queries`` items, or very long ones, are searched in several turns.
    """
    run = storage.new_run_dir(docs.sparkSession, "lexical_search")
    kind = items.schema["item_id"].dataType
    wanted = items.where(F.col("text").isNotNull()).select("item_id", "text")
    count, size = wanted.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    turns = max(-(-count // max_queries), -(-size // MAX_QUERY_BYTES), 1)
    out = docs.sparkSession.createDataFrame([], f"item_id string, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for turn in range(turns):
        mine = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).select(F.col("item_id").cast("string"), "text")
        rows = [tuple(r) for r in mine.collect() if terms_of(r["text"])]
        if rows:
            out = out.unionByName(_turn(docs, rows, top, f"{run}/turn-{turn}"))
    return out.withColumn("item_id", F.col("item_id").cast(kind))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    read = lambda name, *columns: spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
    return search(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
