"""Quality scores: random-indexing word vectors, pooled per document, and a two-layer network.

Every token has a fixed sparse random vector.  The vector of a word is the sum of the random vectors of the
tokens around it, over all documents, so words in like company get like vectors.  Words are hashed into
``buckets`` rows, which bounds the table whatever the vocabulary.  A document is the mean vector of its tokens,
with its length and its share of distinct tokens.  A small numpy network learns the probability of good quality
from a bounded sample of labelled documents, and a temperature fitted on documents left out of the training
makes its probabilities match what is seen.

Null and empty texts have a vector of zeros and the score the network gives it.  Without any labelled document
every score is 0.5.  Repeated rows get equal scores.  Long texts are read whole, piece by piece.  An empty table gives no
rows, and further columns are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import in_fold, labelled_sample, table, token_hashes

_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[!-/:-@\[-`{-~]")


@dataclass(frozen=True)
class QualitySettings:
    """``rows`` bounds the labelled sample; words within ``reach`` tokens are company."""

    rows: int = 10_000
    buckets: int = 2**18
    size: int = 32
    reach: int = 2
    hidden: int = 32
    epochs: int = 60


def tokens(text: str | None, buckets: int) -> np.ndarray:
    return (token_hashes(text, _TOKEN) % np.uint32(buckets)).astype(np.int64)


def add_company(sums: np.ndarray, found: np.ndarray, reach: int) -> None:
    """Add to every word's row the random vectors of its neighbours: two entries each, +1 and -1."""
    buckets, size = sums.shape
    words, rows = np.unique(found, return_inverse=True)
    added = np.zeros((len(words), size), np.int64)
    rng = np.random.default_rng(5)
    plus, minus = rng.integers(0, size, buckets), rng.integers(0, size, buckets)
    for step in range(1, reach + 1):
        for row, near in ((rows[:-step], found[step:]), (rows[step:], found[:-step])):
            for place, sign in ((plus, 1), (minus, -1)):
                added += sign * np.bincount(row * size + place[near], minlength=added.size).reshape(added.shape)
    sums[words] += added


def word_vectors(docs: DataFrame, settings: QualitySettings) -> np.ndarray:
    """The vectors of all word buckets, of length 1, learned from every document."""
    columns = [f"d{i}" for i in range(settings.size)]
    s = settings

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((s.buckets, s.size), np.int64)
        # A gap of bucket 0 keeps the words of two documents apart.
        gap, held, count = np.zeros(s.reach, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                held += [tokens(text, s.buckets), gap]
                count += len(held[-2])
                if count > 500_000:
                    add_company(sums, np.concatenate(held), s.reach)
                    held, count = [], 0
        if held:
            add_company(sums, np.concatenate(held), s.reach)
        used = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame(sums[used], columns=columns).assign(bucket=used)

    schema = ", ".join(f"{c} long" for c in [*columns, "bucket"])
    found = docs.select("text").mapInPandas(gather, schema).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns))
    rows = found.select("bucket", *(F.col(c).cast("float") for c in columns)).toArrow()
    vectors, used = np.zeros((s.buckets, s.size), np.float32), rows["bucket"].to_numpy()
    for i, column in enumerate(columns):
        vectors[used, i] = rows[column].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The document's mean word vector, the log of its length and its share of distinct tokens."""
    found = tokens(text, len(vectors))
    used, counts = np.unique(found, return_counts=True)
    n = max(1, len(found))
    return np.r_[counts.astype(np.float32) @ vectors[used] / n, np.log1p(len(found)), len(used) / n].astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling of the inputs, and the network's layers; ``temperature`` divides its output."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_logits((inputs - self.mean) / self.spread, self.layers)[1] / self.temperature, -35, 35)))


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(vectors: np.ndarray, inputs: np.ndarray, labels: np.ndarray, settings: QualitySettings) -> QualityModel:
    """Train by Adam on four fifths of the rows, then choose the temperature on the last fifth."""
    width = vectors.shape[1] + 2
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, width**-0.5, (width, settings.hidden)), np.zeros(settings.hidden), np.zeros(settings.hidden), np.zeros(1)]
    if not len(labels):
        return QualityModel(vectors, np.zeros(width), np.ones(width), tuple(layers), 1.0)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    x, order = (inputs - mean) / spread, rng.permutation(len(labels))
    left_out, used = order[: len(order) // 5], order[len(order) // 5 :]
    moved, scale, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(settings.epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            hidden, logits = _logits(x[batch], tuple(layers))
            error = (1 / (1 + np.exp(-np.clip(logits, -35, 35))) - labels[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            gradients = [x[batch].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for k, g in enumerate(gradients):
                moved[k] = 0.9 * moved[k] + 0.1 * g
                scale[k] = 0.999 * scale[k] + 0.001 * g * g
                layers[k] = layers[k] - 0.005 * (moved[k] / (1 - 0.9**step)) / (np.sqrt(scale[k] / (1 - 0.999**step)) + 1e-8)
    logits = _logits(x[left_out], tuple(layers))[1]
    tried = np.geomspace(0.5, 5, 40)
    best = min(tried, key=lambda t: _loss(logits / t, labels[left_out])) if len(left_out) else 1.0
    return QualityModel(vectors, mean, spread, tuple(layers), float(best))


def train_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Word vectors from all documents, the network from labelled ones."""
    vectors = word_vectors(docs, settings)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("binary")
    def inputs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: pooled(t, shared.value).tobytes())

    rows = labelled_sample(docs, labels, "quality", settings.rows).select("doc_id", "label", inputs("text").alias("inputs"))
    rows = rows.toPandas().sort_values("doc_id")
    x = np.array([np.frombuffer(b, np.float32) for b in rows["inputs"]]).reshape(len(rows), vectors.shape[1] + 2)
    return fit_network(vectors, x, rows["label"].to_numpy(float), settings)


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The model's probability that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.scores(np.array([pooled(t, shared.value.vectors) for t in texts])).astype(float))

    return score(F.coalesce(F.col(text), F.lit("")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned only from labels outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(~in_fold("doc_id", 4, 2)))
    return docs.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), quality_score(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
