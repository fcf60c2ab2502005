"""Toxicity scores from subword-bag embeddings and a linear softmax.

Words are lower-cased, marked at both ends and cut into byte n-grams.  Each n-gram has a
learned vector (found by hash), a text is the average of its vectors, and a linear softmax
reads the average.  Vectors and softmax are trained together.  A misspelt word never seen in
training still shares most of its n-grams with the word it stands for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.hashing import IS_SPACE, MULTIPLIER, mix, pieces
from quotelake.llm.labelled import fold, labelled_texts
from quotelake.llm.tables import read_table

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
MAX_LABELLED = 6_000       # rows used for fitting
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
SHARPNESS = 100.0          # the softmax reads the average times this: few words decide a text
PRIOR_NGRAMS = 300         # neutral n-grams added to every average, so short texts stay near 0
EPOCHS, BATCH, RATE, DECAY = 5, 64, 0.1, 1e-2


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams that stay inside one word, its end marks included."""
    found = [_piece_buckets(p) for p in pieces(text.lower().encode("utf-8", "replace"))]
    return np.concatenate(found) if len(found) > 1 else found[0]


def _piece_buckets(data: bytes) -> np.ndarray:
    raw = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    space = IS_SPACE[raw]
    letters = np.where(space, np.uint8(0x20), raw).astype(np.uint64)
    shortest, found = min(NGRAMS), []
    rolling = np.zeros(raw.size, dtype=np.uint64)
    inner = np.zeros(raw.size, dtype=bool)  # white space strictly inside the n-gram
    for n in range(1, max(NGRAMS) + 1):
        size = raw.size - n + 1
        if size <= 0:
            break
        rolling = rolling[:size] * MULTIPLIER + letters[n - 1:] + np.uint64(1)
        if n > 2:
            inner = inner[:size] | space[n - 2:n - 2 + size]
        if n >= shortest:
            found.append(rolling[~inner[:size]])
    if not found:
        return np.empty(0, dtype=np.int64)
    return (mix(np.concatenate(found)) % np.uint64(BUCKETS)).astype(np.int64)


class ToxicityModel:
    """The trained vectors and softmax, kept as what scoring needs of them.

    A softmax over two classes depends on the difference of their weights only, and the
    average of vectors times that difference is the average of one number per n-gram.
    """

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.margins = (SHARPNESS * vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def score(self, text: str) -> float:
        buckets = ngram_buckets(text)
        margin = float(self.margins[buckets].sum(dtype=np.float64)) / (buckets.size + PRIOR_NGRAMS)
        return float(1 / (1 + np.exp(-np.clip(margin + self.bias, -30, 30))))


def fit(examples: list[tuple[str, int]], seed: int = 7) -> ToxicityModel:
    """Train vectors and softmax jointly by mini-batches of Adam steps."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    labels = np.array([y for _, y in examples], dtype=np.int64)
    share = np.clip((labels.sum() + 1) / (labels.size + 2), 0.01, 0.99)
    bias = np.log(np.array([1 - share, share], dtype=np.float32))
    bags = [np.unique(b, return_counts=True) for b in (ngram_buckets(t) for t, _ in examples)]
    bags = [(ids.astype(np.int32), (n / (n.sum() + PRIOR_NGRAMS)).astype(np.float32)) for ids, n in bags]
    usable = np.flatnonzero([ids.size > 0 for ids, _ in bags])
    squares = np.full(BUCKETS, 1e-8, dtype=np.float32)
    for epoch in range(EPOCHS):
        order = rng.permutation(usable)
        rate = RATE * (1 - epoch / EPOCHS)
        for i in range(0, order.size, BATCH):
            batch = order[i:i + BATCH]
            ids = np.concatenate([bags[j][0] for j in batch])
            parts = np.concatenate([bags[j][1] for j in batch])
            sizes = np.array([bags[j][0].size for j in batch])
            starts = np.cumsum(sizes) - sizes
            means = SHARPNESS * np.add.reduceat(vectors[ids] * parts[:, None], starts)
            logits = means @ weights + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(batch.size), labels[batch]] -= 1  # gradient of the log loss
            pull = np.repeat(SHARPNESS * chance @ weights.T, sizes, axis=0) * parts[:, None]
            touched, where = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(where, pull[:, d], touched.size)
                                 for d in range(DIMENSIONS)], 1).astype(np.float32)
            squares[touched] += (gradient ** 2).mean(1)
            vectors[touched] -= rate * (gradient / np.sqrt(squares[touched])[:, None]
                                        + DECAY * vectors[touched])
            weights -= rate * means.T @ chance / batch.size
            bias -= rate * chance.mean(0)
    return ToxicityModel(vectors, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   column: str = "score") -> DataFrame:
    """All rows with the toxicity of their whole text, 0 to 1; a null text reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(column, score(text))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the labelled documents outside the held-out fold, then score all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(labelled_texts(docs, labels, "toxic", FOLDS, HELD_OUT, MAX_LABELLED))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
