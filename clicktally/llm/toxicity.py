"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A document is the set of its words, their stems, its pairs of neighbouring words and its pairs with
one word between them, each as a 32-bit hash.  FTRL-proximal gives every feature its own learning rate, and
its L1 term leaves all but a few hundred weights at exactly zero, so the model is a small pair of
arrays that every task can hold.  Training sees a bounded sample of labelled rows; scoring reads
every whole text.

Null and empty texts have no features and get the score of the bias alone.  Texts of any length
are scored whole.  Repeated rows get equal scores; further columns pass through untouched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import in_fold, labelled_sample, table, token_hashes

_TOKEN = re.compile(rb"[a-z0-9'\x80-\xff]+")
#: The first bytes of a word, which its inflected forms share.
_STEMS = (4, 5)


@dataclass(frozen=True)
class FtrlSettings:
    """Training parameters; ``rows`` bounds the labelled sample, ``min_docs`` drops rarer features."""

    rows: int = 8_000
    min_docs: int = 5
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def leading(self) -> np.ndarray:
        """Flags of the leading 16 bits that occur among the features: they rule out most grams at once."""
        flags = np.zeros(1 << 16, bool)
        flags[self.features >> np.uint32(16)] = True
        return flags

    def score(self, text: str | None) -> float:
        margin = self.bias
        if len(self.features):
            grams = word_grams(text)
            grams = grams[self.leading[grams >> np.uint32(16)]]
            margin += float(self.weights[positions(self.features, grams)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def word_grams(text: str | None) -> np.ndarray:
    """Hashes of the words, their two stems, neighbouring pairs and pairs that skip one word."""
    words, *stems = token_hashes((text or "").lower(), _TOKEN, _STEMS)
    pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:]
    skips = words[:-2] * np.uint32(0x85EBCA77) + words[2:] * np.uint32(3)
    return np.concatenate([words, pairs, skips, *stems])


def positions(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where the distinct grams stand in the sorted array ``known``; others are left out."""
    if not len(known):
        return np.array([], int)
    at = np.searchsorted(known, grams)
    at[at == len(known)] = 0
    return np.unique(at[known[at] == grams])


def fit_ftrl(docs: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> ToxicityModel:
    """Learn the weights from feature sets and 0/1 labels, one document after another."""
    empty = ToxicityModel(np.array([], np.uint32), np.array([]), 0.0)
    if not len(labels):
        return empty
    known, counts = np.unique(np.concatenate(docs), return_counts=True)
    known = known[counts >= settings.min_docs]
    # Coordinate 0 is the bias; it carries no penalty.
    rows = [np.append(0, positions(known, d) + 1) for d in docs]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    l1 = np.full(len(known) + 1, settings.l1)
    l1[0] = 0

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1[i], 0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for k in order.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            grown = n[i] + gradient * gradient
            z[i] += gradient - (np.sqrt(grown) - np.sqrt(n[i])) / settings.alpha * w
            n[i] = grown
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[1:])
    return ToxicityModel(known[kept], w[1:][kept], float(w[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()) -> ToxicityModel:
    """A model from labelled documents; features are made by the tasks that hold the texts."""

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(word_grams(t)).tobytes())

    rows = (
        labelled_sample(docs, labels, "toxic", settings.rows)
        .select("doc_id", "label", grams("text").alias("grams"))
        .toPandas()
        .sort_values("doc_id")
    )
    return fit_ftrl([np.frombuffer(g, np.uint32) for g in rows["grams"]], rows["label"].to_numpy(float), settings)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """The model's probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    model = train_toxicity(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), toxicity_score(docs.sparkSession, model).alias("score"))
    return scored.where(F.col("score") < threshold).select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned only from labels outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity_score(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
