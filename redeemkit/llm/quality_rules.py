"""Learned quality rules: a decision list over text statistics.

Sequential covering grows conjunctions of thresholds that single out
low-quality documents, prunes each on rows it has not seen, and removes the
rows it covers before growing the next.  The ordered list becomes one Spark
conditional expression, so judging a corpus costs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import text as tx
from redeemkit.llm.sampling import bounded_sample
from redeemkit.sources import storage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
MAX_LABELLED_ROWS = 20_000
_WORD = tx.byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
_SYMBOL = tx.byte_class(lambda b: b in b"#*$%&|<>")
_CAPITAL = tx.byte_class(lambda b: 0x41 <= b <= 0x5A)
_MARK = tx.byte_class(lambda b: b in b"!?")


def _batch_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    inside = _WORD[data]
    words = tx.runs(inside, offsets)
    hashes = tx.span_hashes(data, words.start, words.end)
    row_of = np.repeat(np.arange(n), np.diff(offsets))
    chars = inside & ((data & 0xC0) != 0x80)
    out = {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": tx.per_row(chars, row_of, n),
        "n_symbols": tx.per_row(_SYMBOL[data], row_of, n),
        "n_capitals": tx.per_row(_CAPITAL[data], row_of, n),
        "n_marks": tx.per_row(_MARK[data], row_of, n),
    }
    lines = tx.runs(data != 0x0A, offsets)
    worded = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=worded[1:])
    keep = worded[lines.end] > worded[lines.start]
    start, end, row = lines.start[keep], lines.end[keep], lines.row[keep]
    keys = tx.mix(tx.span_hashes(data, start, end) + row.astype(np.uint64))
    first = np.unique(keys, return_index=True)[1]
    out["n_lines"] = np.bincount(row, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(row[first], minlength=n)
    triples, at = tx.window_hashes(hashes, words.row, 3)
    _, which, times = np.unique(tx.mix(triples + words.row[at].astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes) + 3, bool)
    repeated = at[times[which] > 1]
    for i in range(3):
        covered[repeated + i] = True
    out["n_repeat_words"] = tx.per_row(covered[:len(hashes)], words.row, n)
    return out


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of counts per document: ``key`` and the columns of ``COUNTS``.

    Words are runs without ASCII white space.  A line counts as repeated if
    it has a word and equals an earlier line of its text.  Repeated words are
    those inside any 3-word window found twice or more in the text.  A null
    text has no words; repeated rows each get their own row.
    """
    def count(batches):
        for part in tx.slices(batches, "text"):
            found = _batch_statistics(*tx.utf8(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["key", *COUNTS])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    return counted.withColumnRenamed("key", key)


#: Ratios on which rules may set thresholds, each as numerator and denominator.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` (``above``) or ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        top, bottom = FEATURES[self.feature]
        value = F.col(top).cast("double")
        if bottom:
            value = value / F.greatest(F.col(bottom), F.lit(1))
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _feature_table(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: counts[top] / (np.maximum(counts[bottom], 1) if bottom else 1.0)
            for name, (top, bottom) in FEATURES.items()}


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    hit = inside & ((values >= threshold) if above else (values < threshold))
                    hp, hn = (hit & bad).sum(), (hit & ~bad).sum()
                    if hp:
                        won = hp * (np.log2(hp / (hp + hn)) - np.log2(p / (p + n)))
                        if won > gain:
                            best, gain = Condition(name, above, float(threshold)), won
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The rule's beginning that best separates the rows held back for pruning."""
    def worth(length: int) -> float:
        hit = _covers(rule[:length], table)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / max(p + n, 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda i: (worth(i), -i))] if rule else rule


def learn_rules(counts: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12, max_conditions: int = 4, seed: int = 0) -> list[Rule]:
    """An ordered list of rules for bad rows, by growing, pruning and covering.

    A rule enters the list only if, on all rows still uncovered, at least
    ``min_precision`` of those it catches are bad.  With no labelled rows, or
    none of one class, the list is empty and every document is kept.
    """
    table, bad = _feature_table(counts), np.asarray(bad, bool)
    turn = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    pick = lambda rows: {k: v[rows] for k, v in table.items()}
    while len(rules) < max_rules and (left & turn & bad).any() and (left & turn & ~bad).any():
        rule = _grow(pick(left & turn), bad[left & turn], max_conditions)
        rule = _prune(rule, pick(left & ~turn), bad[left & ~turn])
        hit = left & _covers(rule, table)
        if not rule or hit.sum() < 5 or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def matched_rule(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that a row meets, else null."""
    out = None
    for number, rule in enumerate(rules, 1):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        out = F.when(met, number) if out is None else out.when(met, number)
    return F.lit(None).cast("int") if out is None else out


def judge(docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """Statistics of every document, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words repeated.  Others are kept unless a learned rule matches, whose
    number is in ``rule``.  ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad, others ignored); rules learn from about
    ``max_labelled_rows`` of them.  The statistics are stored once, for
    learning and judging.
    """
    spark = docs.sparkSession
    counts = storage.staged(text_statistics(docs), storage.new_run_dir(spark, "quality_rules"), "statistics")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = bounded_sample(known, "doc_id", max_labelled_rows)
    rows = counts.join(sample, "doc_id").select(*COUNTS, "quality").toPandas()
    rules = learn_rules({c: rows[c].to_numpy() for c in COUNTS}, rows["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("rule", matched_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by its statistics and the learned rules."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return judge(read("documents"), read("labels"))
