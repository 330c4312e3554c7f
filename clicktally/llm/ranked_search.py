"""Ranked lexical search: the best documents for each query text, by interval bounds on posting lists.

The score is BM25 in whole numbers, so that it doesn't depend on the order of summing.  A term's weight falls with the
number of documents that hold it; its part in a document's score rises with its occurrences there and falls with the
document's length.

Documents are dealt into blocks of about ``block_postings`` postings.  In a block, every term has a posting list in the
order of document ids, and a sparse table over the list that names the posting of highest impact between any two
places.  For a query, an interval of documents can't score more than the sum of its terms' highest impacts in
the interval.  The search opens the interval with the highest bound first: it scores the document where the strongest
term has its highest impact, and splits the interval there.  It ends when no open interval can beat the documents
found.  The best of all blocks are ranked once more.

Queries are the stated, smaller side.  They are handed to the tasks in groups of ``group_bytes`` of text, each with a pass
of its own over the documents.  Null texts and texts without a term hold nothing.  Repeated documents are ranked each
for itself; of rows without an id, the first in order come last among equal scores.  Equal query rows count once.
Texts of any length are read whole.  Empty tables give no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.common import pieces, saved, table

#: A run of letters and digits in the UTF-8 bytes of a text; every character beyond ASCII counts as a letter.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_RESULT = "item long, doc_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    top: int = 10
    block_postings: int = 1 << 20
    group_bytes: int = 32 << 20


def terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs; only A to Z are lower-cased."""
    found: Counter[bytes] = Counter()
    for piece in pieces(text or ""):
        found.update(_TERM.findall(piece.encode("utf-8", "replace").lower()))
    return found


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """The posting lists of a block of documents, one after the other, with a sparse table for range maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int):
        self.documents = documents
        keys = term * documents + doc
        order = np.argsort(keys)
        self.keys, self.doc, self.impact = keys[order], doc[order], impact[order]
        longest = int(np.bincount(term).max()) if len(term) else 0
        # Row r holds, for each posting, the first of the highest of the 2**r postings from it on.
        highest = [np.arange(len(keys), dtype=np.int32)]
        while 1 << len(highest) <= longest:
            half = 1 << (len(highest) - 1)
            left = highest[-1]
            right = np.concatenate([left[half:], left[len(left) - half :]])
            highest.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.highest = np.stack(highest)

    def place(self, terms_: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """For each document (row) and term (column), the first posting at or after the document."""
        return np.searchsorted(self.keys, terms_ * self.documents + doc[:, None])

    def strongest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact between postings, 0 where there are none, and its document."""
        length = end - start
        some = length > 0
        row = np.frexp(np.maximum(length, 1))[1] - 1
        a = self.highest[row, np.where(some, start, 0)]
        b = self.highest[row, np.where(some, end - (1 << row), 0)]
        best = np.where(self.impact[a] >= self.impact[b], a, b)
        return np.where(some, self.impact[best], 0), self.doc[best]


def best_documents(postings: Postings, terms_: np.ndarray, weights: np.ndarray, top: int, width: int = 32) -> list[tuple]:
    """(document, score) of the ``top`` documents, highest score first, then first document.

    Each step opens the ``width`` most promising intervals at once.
    """
    if not len(postings.keys) or not len(terms_):
        return []
    first, last = np.array([0]), np.array([postings.documents])
    start, end = postings.place(terms_, first), postings.place(terms_, last)
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    impact, at = postings.strongest(start, end)
    bound, split = _bound(impact * weights, at)
    while True:
        full = len(docs) == top
        # An interval is done if even its first document could only tie with a better one.
        least, after = (scores[-1], docs[-1]) if full else (0, -1)
        open_ = np.flatnonzero((bound > least) | ((bound == least) & (first < after)))
        if not len(open_):
            return list(zip(docs.tolist(), scores.tolist(), strict=True))
        chosen = open_[np.lexsort((first[open_], -bound[open_]))]
        now, later = chosen[: width if full else 1], chosen[width if full else 1 :]
        doc = split[now]
        here = postings.place(terms_, doc)
        found = postings.keys[np.minimum(here, len(postings.keys) - 1)] == terms_ * postings.documents + doc[:, None]
        gained = (np.where(found, postings.impact[np.minimum(here, len(postings.keys) - 1)], 0) * weights).sum(axis=1)
        docs, scores = np.concatenate([docs, doc]), np.concatenate([scores, gained])
        best = np.lexsort((docs, -scores))[:top]
        docs, scores = docs[best], scores[best]
        a = np.concatenate([start[now], here + found])
        b = np.concatenate([here, end[now]])
        impact, at = postings.strongest(a, b)
        new_bound, new_split = _bound(impact * weights, at)
        first = np.concatenate([first[later], first[now], doc + 1])
        start, end = np.concatenate([start[later], a]), np.concatenate([end[later], b])
        bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _bound(gain: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most that one document of each interval can score, and the document where the strongest term peaks."""
    return gain.sum(axis=1), at[np.arange(len(gain)), gain.argmax(axis=1)]


def _hits(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, times): the length of every document and its occurrences of the queries' terms."""

    @F.pandas_udf("n long, term array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text)
            held = [(vocabulary[t], found[t]) for t in found.keys() & vocabulary.keys()]
            rows.append((found.total(), [t for t, _ in held], [n for _, n in held]))
        return pd.DataFrame(rows, columns=["n", "term", "times"])

    rows = docs.select("doc_id", count(F.coalesce("text", F.lit(""))).alias("hit"))
    return rows.select("doc_id", "hit.*")


def _search(docs: DataFrame, items: list[Counter[bytes]], s: SearchSettings) -> DataFrame:
    """(item, doc_id, score): the best documents of each block for each item, by its place in the list."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    hits = saved(_hits(docs, vocabulary), "term-hits")
    sizes = hits.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("term"))).first()
    documents, total, postings = (int(x or 0) for x in sizes)
    holding = dict(hits.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weight = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    queries = []
    for item in items:
        known = np.array([vocabulary[t] for t in item], np.int64)
        gains = np.array([item[t] for t in item], np.int64) * weight[known]
        queries.append((known[gains > 0], gains[gains > 0]))

    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids, n = block["doc_id"], block["n"].to_numpy().astype(np.int64)
        found = block["term"].combine_chunks()
        doc = np.repeat(np.arange(len(n)), np.diff(found.offsets.to_numpy()))
        times = block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * n * documents // max(total, 1)
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
        index = Postings(found.flatten().to_numpy().astype(np.int64), doc, impact, len(n))
        rows = [(i, d, score) for i, q in enumerate(queries) for d, score in best_documents(index, *q, s.top)]
        item, at, score = (np.array([r[k] for r in rows], np.int64) for k in range(3))
        return pa.table({"item": item, "doc_id": ids.take(pa.array(at)), "score": score})

    blocks = math.ceil(max(postings, 1) / s.block_postings)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return hits.where(F.size("term") > 0).groupBy(block.alias("block")).applyInArrow(search, _RESULT)


def best_matches(docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """(item_id, rank, doc_id, score): the highest-scoring documents of each item, only those above 0."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(max(size, 1) / settings.group_bytes)
    items = items.select("item_id", "text").distinct()
    found = None
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
        part = _search(docs, [terms(r["text"]) for r in rows], settings)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.top)
        part = part.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
