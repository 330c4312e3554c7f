"""Language identification of mixed texts: per-word scores joined into spans by the Viterbi algorithm.

A word's score for a language is the log probability of its letter trigrams there, counted over all documents
of known language.  The script of a word narrows the candidates to languages written in it.  The Viterbi
algorithm then finds the best sequence of languages over the words of a text, where each change of language
costs ``switch``, so a foreign word stays part of its sentence and a foreign sentence becomes a span of its own.
The language with the most letters is the document's.

Null texts and texts without a letter are ``und`` with score 0, and so is every text if no language is known.
Repeated rows get equal results.  Long texts are labelled whole.  An empty table gives no rows, and further columns are
not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import in_fold, pieces, table

_BUCKETS = 1 << 16
#: Characters times languages of the texts that are labelled together; their scores take about this many bytes.
_GROUP = 64 << 20
#: First and last code point of the main blocks of each script; all other letters share the last number.
SCRIPTS = (
    (0x0041, 0x024F),  # Latin
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x06FF),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0E00, 0x0E7F),  # Thai
    (0x3040, 0x30FF),  # Kana
    (0x4E00, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
)


@cache
def _letters() -> np.ndarray:
    """For every code point 0, or 1 and up: the number of its script, if it is a letter."""
    kinds = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000) * np.uint8(len(SCRIPTS) + 1)
    for i, (first, last) in enumerate(SCRIPTS):
        block = kinds[first : last + 1]
        block[block > 0] = i + 1
    return kinds


def read_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket and script of every letter, and where each word with a letter starts among them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = _letters()[codes]
    at = np.flatnonzero(scripts)
    plain = np.where(scripts > 0, codes, 32)
    grams = plain[at - 1] * np.uint32(0x9E3779B1) ^ plain[at] * np.uint32(0x85EBCA77) ^ plain[at + 1] * np.uint32(0xC2B2AE3D)
    grams ^= grams >> np.uint32(15)
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return grams, scripts[at], starts


def _count(docs: DataFrame) -> DataFrame:
    """(lang, item, n): trigram buckets, and above them scripts, over all documents of known language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                into = sums.setdefault(lang, np.zeros(_BUCKETS + len(SCRIPTS) + 2, np.int64))
                for piece in pieces(text):
                    grams, scripts, _ = read_words(piece)
                    into[:_BUCKETS] += np.bincount(grams, minlength=_BUCKETS)
                    into[_BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS) + 2)
        for lang, found in sums.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "item": used, "n": found[used]})

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInPandas(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every trigram bucket by language, and which scripts a language is written in."""

    names: tuple[str, ...]
    grams: np.ndarray
    scripts: np.ndarray
    switch: float = 12.0

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores (words x languages) and letters per word."""
        scores, letters = [np.zeros((0, len(self.names)), np.float32)], [np.array([], int)]
        for piece in pieces(text):
            grams, scripts, starts = read_words(piece)
            if len(starts):
                found = np.add.reduceat(self.grams[grams], starts, axis=0)
                scores.append(found + self.scripts[scripts[starts]])
                letters.append(np.diff(starts, append=len(grams)))
        return np.concatenate(scores), np.concatenate(letters)

    def label(self, texts: list[str]) -> list[tuple[str, float, str]]:
        """(language, share of its letters, spans as ``language:words`` in order) of every text.

        Texts are labelled in groups, so that memory follows ``_GROUP`` and the longest text, not the number of texts.
        """
        if not self.names:
            return [("und", 0.0, "")] * len(texts)
        out, group, held = [], [], 0
        for text in texts:
            cost = len(text) * len(self.names)
            if group and held + cost > _GROUP:
                out += self._label(group)
                group, held = [], 0
            group.append(text)
            held += cost
        return out + self._label(group) if group else out

    def _label(self, texts: list[str]) -> list[tuple[str, float, str]]:
        found = [self.word_scores(t) for t in texts]
        out = []
        for (_, letters), path in zip(found, best_paths([s for s, _ in found], self.switch), strict=True):
            if not len(path):
                out.append(("und", 0.0, ""))
                continue
            weight = np.bincount(path, letters, len(self.names))
            best = int(weight.argmax())
            edges = np.r_[0, np.flatnonzero(np.diff(path)) + 1, len(path)]
            spans = ",".join(f"{self.names[path[a]]}:{b - a}" for a, b in zip(edges[:-1], edges[1:], strict=True))
            out.append((self.names[best], float(weight[best] / weight.sum()), spans))
        return out


def best_paths(scores: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """The best language of every word of every text; all texts advance word by word together."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    flat = np.concatenate([scores[i] for i in order]) if order else np.zeros((0, 1), np.float32)
    came = np.zeros(flat.shape, np.uint16)
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    here = np.arange(flat.shape[1], dtype=np.uint16)
    best = flat[starts[: active[0]]].astype(np.float64) if steps else None
    last = np.zeros(len(order), np.int64)
    for t in range(1, steps + 1):
        k = active[t] if t < steps else 0
        if k < len(best):
            last[k : len(best)] = best[k:].argmax(axis=1)
            best = best[:k]
        if not k:
            break
        top = best.argmax(axis=1)
        change = best[np.arange(k), top] - switch
        moves = change[:, None] > best
        rows = starts[:k] + t
        came[rows] = np.where(moves, top[:, None], here)
        best = np.where(moves, change[:, None], best) + flat[rows]
    path = np.zeros(len(flat), np.int64)
    for t in range(steps - 1, -1, -1):
        rows = starts[: active[t]] + t
        path[rows] = last[: active[t]]
        last[: active[t]] = came[rows, last[: active[t]]]
    out: list[np.ndarray] = [path[:0]] * len(order)
    for i, start, length in zip(order, starts, lengths, strict=True):
        out[i] = path[start : start + length]
    return out


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams and scripts of every document whose language is known."""
    counts = _count(docs).toPandas()
    names = tuple(sorted(counts["lang"].unique()))
    table_ = np.zeros((_BUCKETS + len(SCRIPTS) + 2, len(names)))
    table_[counts["item"].to_numpy(int), [names.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table_[:_BUCKETS] + 0.5, table_[_BUCKETS:]
    used = scripts >= 0.001 * np.maximum(1, scripts.sum(axis=0))
    # Where nobody writes in a script, it rules nobody out.
    barred = np.where(used | ~used.any(axis=1, keepdims=True), 0, -1000)
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), barred.astype(np.float32))


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang_pred``, ``score`` and ``spans``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans string")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.label(list(texts)), columns=["lang_pred", "score", "spans"])

    return label(F.coalesce(F.col(text), F.lit("")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language and spans, learned only outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    model = train_languages(docs.where(~in_fold("doc_id", 4, 2)))
    return docs.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), language(spark, model).alias("found")
    ).select("doc_id", "held_out", "found.*")
