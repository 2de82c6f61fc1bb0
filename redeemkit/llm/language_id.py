"""Language identification from averaged subword embeddings.

Each text is the average of the embeddings of its hashed byte n-grams, and
a linear softmax turns that average into language probabilities.  Both are
trained together by stochastic gradient descent in numpy.  Since everything
after the lookup is linear, prediction needs one small table of per-n-gram
language scores, summed over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import text as tx
from redeemkit.llm.naming import free_names
from redeemkit.llm.sampling import bounded_sample

BUCKETS = 1 << 14
SIZES = (2, 3, 4)
MAX_TRAINING_ROWS = 3_000
UNDETERMINED = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte of ``data``."""
    n = max(len(data) - size + 1, 0)
    key = np.full(n, size, np.uint32)
    for i in range(size):
        key = key * np.uint32(0x01000193) + data[i:i + n]
    key *= np.uint32(0x9E3779B1)
    return (key >> np.uint32(32 - 14)).astype(np.int32)


def _folded(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower-case letters, all other ASCII as spaces; each row ends in one."""
    out = np.full(len(data) + len(offsets) - 1, 0x20, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = _FOLD[data]
    return out


def _ngrams(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's n-grams, and for each row where its n-grams start.

    N-grams that reach into the next row or start in a run of spaces are
    left out by pointing them at an extra, always-zero bucket.
    """
    found = np.full(len(values), BUCKETS, np.int32)
    found[:max(len(values) - size + 1, 0)] = _buckets(values, size)
    blank = values == 0x20
    found[:-1][blank[:-1] & blank[1:]] = BUCKETS
    for i in range(1, size):
        at = offsets[1:] - i
        found[at[at >= offsets[:-1]]] = BUCKETS
    return found, offsets[:-1]


@dataclass
class LanguageModel:
    """Scores per n-gram bucket and language, and how sure a text must be."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        values = _folded(data, offsets)
        at = offsets + np.arange(n + 1)
        total, count = np.zeros((n, len(self.languages))), np.zeros(n)
        for size in SIZES:
            found, start = _ngrams(values, at, size)
            total += np.add.reduceat(self.scores[found], start, axis=0)
            count += np.add.reduceat((found != BUCKETS).astype(np.float64), start)
        logits = (total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature
        logits -= logits.max(axis=1, keepdims=True)
        out = np.exp(logits)
        return out / out.sum(axis=1, keepdims=True)


def _sample_features(rows: DataFrame) -> pd.DataFrame:
    """Bucket shares of each sampled text, counted on the executors."""
    def count(batches):
        for part in tx.slices(batches, "text", tx.SMALL_SLICE_BYTES):
            data, offsets = tx.utf8(part.column("text"))
            values, at = _folded(data, offsets), offsets + np.arange(len(offsets))
            grams = [_ngrams(values, at, size)[0] for size in SIZES]
            ids, weights = [], []
            for a, b in zip(at[:-1], at[1:]):
                counts = np.bincount(np.concatenate([g[a:b] for g in grams]), minlength=BUCKETS + 1)[:BUCKETS]
                hit = np.flatnonzero(counts)
                ids.append(hit.astype(np.int16).tobytes())
                weights.append((counts[hit] / max(counts.sum(), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array(ids, pa.binary()), pa.array(weights, pa.binary())],
                ["lang", "ids", "weights"])

    return rows.select("lang", "text").mapInArrow(count, "lang string, ids binary, weights binary").toPandas()


def train(sample: pd.DataFrame, dimensions: int = 8, epochs: int = 8, rate: float = 40.0,
          keep_share: float = 0.999, seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax; a fifth of the sample calibrates them.

    On that fifth, the temperature minimises log loss, and ``least_score`` is
    the score that ``keep_share`` of the texts reach, but at most 0.5.
    """
    languages = sorted(sample["lang"].unique())
    truth = sample["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    ids = [np.frombuffer(x, np.int16).astype(np.int64) for x in sample["ids"]]
    weights = [np.frombuffer(x, np.float32) for x in sample["weights"]]
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output = random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = random.permutation(len(truth))
    held, rest = order[:len(order) // 5], order[len(order) // 5:]

    def softmax(x):
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(rest), max(len(rest) // 32, 1)):
            if not len(batch):
                continue
            which = np.repeat(np.arange(len(batch)), [len(ids[i]) for i in batch])
            at, w = np.concatenate([ids[i] for i in batch]), np.concatenate([weights[i] for i in batch])
            mean = np.stack([np.bincount(which, w * embeddings[at, d], len(batch)) for d in range(dimensions)], 1)
            error = softmax(mean @ output + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= np.float32(step / 40) * (mean.T @ error).astype(np.float32)
            bias -= np.float32(step / 400) * error.sum(axis=0).astype(np.float32)
            for d in range(dimensions):
                embeddings[:, d] -= np.float32(step) * np.bincount(at, w * back[which, d], BUCKETS).astype(np.float32)
    scores = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    scores[:BUCKETS] = embeddings @ output
    temperature, least = 1.0, 0.0
    if len(held):
        logits = np.stack([weights[i] @ scores[ids[i]] for i in held]) + bias
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), truth[held]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        least = float(min(np.quantile(softmax(logits / temperature).max(axis=1), 1 - keep_share), 0.5))
    return LanguageModel(languages, scores, bias, temperature, least)


def learn(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """A model from about ``max_rows`` rows of ``docs`` with text and ``lang``; None without any."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sample = _sample_features(bounded_sample(known, "doc_id", max_rows))
    return train(sample) if len(sample) else None


_LETTER = r"\p{L}"


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    A null text, one without a letter, or a missing model gives ``und``,
    score 0 and no acceptance.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0),
                                 "lang_accepted": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("lang_score", pa.float64())])

    # Only texts travel to Python, and only predictions come back.
    @F.arrow_udf("lang_pred string, lang_score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        labels = np.array(known.languages, dtype=object)
        for batch in texts:
            parts = []
            for part in tx.slices([pa.RecordBatch.from_arrays([batch], ["text"])], "text", tx.SMALL_SLICE_BYTES):
                found = known.probabilities(*tx.utf8(part.column("text")))
                best = found.argmax(axis=1)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(labels[best], pa.string()), pa.array(found[np.arange(len(best)), best])], fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    (found,) = free_names(docs, "_language")
    lettered = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False))
    # Called non-deterministic, the function runs once a row even where a later filter asks for its result.
    return (docs.withColumn(found, predict.asNondeterministic()("text"))
            .withColumn("lang_pred", F.when(lettered, F.col(found)["lang_pred"]).otherwise(UNDETERMINED))
            .withColumn("lang_score", F.when(lettered, F.col(found)["lang_score"]).otherwise(0.0))
            .withColumn("lang_accepted", lettered & (F.col("lang_score") >= model.least_score)).drop(found))


def held_out(key: str = "doc_id", parts: int = 5, part: int = 0):
    """True for the rows whose key's checksum falls in ``part`` of ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")
