"""Document quality from a byte-level convolutional network, trained and run in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover it from end to end.  Learned
filters slide over every chunk and each keeps its strongest response.  A document is described
by the mean and the maximum of those responses over its chunks, and a logistic unit combines
them into one probability.

The input of a filter is one-hot, so a filter is a table of one weight per place and byte.
For scoring, neighbouring places are merged into tables over byte pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.labelled import fold, labelled_texts
from quotelake.llm.tables import read_table

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
MAX_LABELLED = 3_000       # rows used for fitting
WIDTH = 6                  # bytes under a filter
FILTERS = 16
CHUNK, STRIDE = 512, 384
CHUNKS_AT_ONCE = 256
EPOCHS, BATCH, RATE = 6, 32, 0.02


def chunks(data: bytes) -> np.ndarray:
    """Rows of CHUNK bytes at every STRIDE, the last padded with zeros; one row at least."""
    count = 1 + max(0, -(-(len(data) - CHUNK) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + CHUNK, dtype=np.uint8)
    padded[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def pair_tables(filters: np.ndarray) -> np.ndarray:
    """Filter weights of places 2i and 2i+1 added for every pair of bytes."""
    return (filters[0::2][:, :, None, :] + filters[1::2][:, None, :, :]).reshape(
        WIDTH // 2, 65536, FILTERS)


def responses(tables: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Response of each filter at each place of each chunk."""
    pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
    places = rows.shape[1] - WIDTH + 1
    total = tables[0][pairs[:, :places]]
    for i in range(1, WIDTH // 2):
        total += tables[i][pairs[:, 2 * i:2 * i + places]]
    return total


class QualityModel:
    """Trained filters and the logistic unit over pooled responses."""

    def __init__(self, filters: np.ndarray, offsets: np.ndarray, weights: np.ndarray,
                 bias: float):
        self.filters, self.offsets, self.weights, self.bias = filters, offsets, weights, bias
        self._tables: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": None}

    def score(self, text: str) -> float:
        if self._tables is None:
            self._tables = pair_tables(self.filters)
        rows = chunks(text.encode("utf-8", "replace"))
        total, best = np.zeros(FILTERS), np.zeros(FILTERS)
        for i in range(0, len(rows), CHUNKS_AT_ONCE):
            pooled = np.maximum(responses(self._tables, rows[i:i + CHUNKS_AT_ONCE]).max(1)
                                + self.offsets, 0)
            total += pooled.sum(0)
            best = np.maximum(best, pooled.max(0))
        margin = np.concatenate([total / len(rows), best]) @ self.weights + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class Adam:
    """Step sizes from running means of a parameter's gradient and its square."""

    def __init__(self, value: np.ndarray):
        self.value, self.mean, self.square, self.steps = value, 0 * value, 0 * value, 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        self.value -= rate * (self.mean / (1 - 0.9 ** self.steps)) / (
            np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-6)


def fit(examples: list[tuple[str, int]], seed: int = 7) -> QualityModel:
    """Train filters and logistic unit together; gradients pass through the pooled places only."""
    rng = np.random.default_rng(seed)
    filters = Adam(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32))
    offsets = Adam(np.zeros(FILTERS, dtype=np.float32))
    weights = Adam(rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32))
    labels = np.array([y for _, y in examples], dtype=np.float32)
    share = np.clip((labels.sum() + 1) / (labels.size + 2), 0.01, 0.99)
    bias = Adam(np.full(1, np.log(share / (1 - share)), dtype=np.float32))
    cut = [chunks(t.encode("utf-8", "replace")) for t, _ in examples]
    for epoch in range(EPOCHS):
        order = rng.permutation(len(cut))
        rate = RATE * (1 - epoch / EPOCHS)
        for i in range(0, order.size, BATCH):
            batch = order[i:i + BATCH]
            rows = np.concatenate([cut[j] for j in batch])
            sizes = np.array([len(cut[j]) for j in batch])
            starts = np.cumsum(sizes) - sizes
            found = responses(pair_tables(filters.value), rows)
            place = found.argmax(1)
            top = np.take_along_axis(found, place[:, None], 1)[:, 0] + offsets.value
            pooled = np.maximum(top, 0)
            best = np.maximum.reduceat(pooled, starts)
            features = np.hstack([np.add.reduceat(pooled, starts) / sizes[:, None], best])
            chance = 1 / (1 + np.exp(-np.clip(features @ weights.value + bias.value, -30, 30)))
            error = (chance - labels[batch]) / batch.size
            back = error[:, None] * weights.value
            is_best = pooled == np.repeat(best, sizes, axis=0)
            pull = (np.repeat(back[:, :FILTERS] / sizes[:, None], sizes, axis=0)
                    + np.repeat(back[:, FILTERS:], sizes, axis=0) * is_best) * (top > 0)
            gradient = np.zeros((WIDTH, 256, FILTERS), dtype=np.float32)
            chunk, each = np.arange(len(rows))[:, None], np.arange(FILTERS)[None]
            for k in range(WIDTH):
                np.add.at(gradient[k], (rows[chunk, place + k], each), pull)
            weights.step(features.T @ error, rate)
            bias.step(error.sum(keepdims=True), rate)
            offsets.step(pull.sum(0), rate)
            filters.step(gradient, rate)
    return QualityModel(filters.value, offsets.value, weights.value, float(bias.value[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  column: str = "score") -> DataFrame:
    """All rows with the quality of their whole text, 0 to 1; a null text reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(column, score(text))


def fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on labelled documents outside the held-out fold."""
    return fit(labelled_texts(docs, labels, "quality", FOLDS, HELD_OUT, MAX_LABELLED))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the labelled documents outside the held-out fold, then score all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
