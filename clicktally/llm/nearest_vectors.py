"""Nearest vectors by inner product: vantage-point trees, one per shard.

Vectors are dealt into shards by the hash of their id, and every query is sent to every shard.  There a tree splits the
vectors again and again: those nearer than the median to a vantage point, and the others.  A query first looks at the leaf
it belongs to, which gives a bound on its k-th best distance, and then walks the tree.  By the triangle inequality it can
leave out a branch whose distances from the vantage point differ from its own by more than that bound.
``relaxation`` multiplies the difference first: 1 gives exactly the nearest vectors, more looks at less.

The largest inner product is the smallest distance once every vector has one more component that brings all to the
same length, and the query's is 0.  Leaves are compared with many queries at once; the scores of the few that matter are
then summed component by component, so that equal vectors get equal scores in every shard.  Of equal vectors in a shard
only the first ids can be among the nearest, so a vector that is repeated a million times is held once.

Work and the copies of queries grow with queries times shards: queries are the stated, smaller side.  A task holds the vectors
of one shard and one batch of queries.

Null ids, null and zero vectors, and vectors with null or non-finite components take no part.  Vectors are compared with
queries of as many components.  Repeated rows count once; of several vectors under one id each is a candidate, and the
first in order asks.  Ties go to the smaller id.  Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.common import table


@dataclass(frozen=True)
class SearchSettings:
    """``shard_rows`` bounds the vectors of a task; small tables still get ``least_shards``, to use several cores."""

    neighbours: int = 20
    relaxation: float = 1.0
    shard_rows: int = 1 << 18
    least_shards: int = 8
    leaf: int = 512


@dataclass
class Node:
    """A leaf holds the rows ``start`` to ``end``.  Other nodes know each child's least and greatest distance."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    children: list[tuple[Node, float, float]] = field(default_factory=list)


class VantageTree:
    """Distinct vectors in the order of the tree's leaves, each with the first ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        # Equal vectors become neighbours in the order of a random weighting; their ids ascend.
        weighted = (vectors * np.random.default_rng(3).standard_normal(vectors.shape[1])).sum(axis=1)
        order = np.lexsort((ids, weighted))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        once = new | np.append(True, ids[1:] != ids[:-1])
        self.ids, vectors, first = ids[once], vectors[new], np.flatnonzero(new[once])
        self.vectors, self.settings = vectors, settings
        squared = (self.vectors**2).sum(axis=1)
        self.longest = float(squared.max())
        self.missing = np.sqrt(self.longest - squared)
        self.rows = np.arange(len(first))
        self.root = self._grow(0, len(first), np.random.default_rng(5))
        self.vectors = self.vectors[self.rows]
        # One id more than asked for: a query doesn't find itself.
        self.starts = first[self.rows]
        self.ends = np.minimum(np.append(first[1:], len(self.ids))[self.rows], self.starts + settings.neighbours + 1)

    def _grow(self, start: int, end: int, rng: np.random.Generator) -> Node:
        node = Node(start, end)
        if end - start <= self.settings.leaf:
            return node
        rows = self.rows[start:end]
        vantage = rows[rng.integers(len(rows))]
        squared = ((self.vectors[rows] - self.vectors[vantage]) ** 2).sum(axis=1)
        distance = np.sqrt(squared + (self.missing[rows] - self.missing[vantage]) ** 2)
        order = np.argsort(distance, kind="stable")
        self.rows[start:end], distance = rows[order], distance[order]
        half = len(rows) // 2
        node.vantage = np.append(self.vectors[vantage], self.missing[vantage])
        for a, b in ((0, half), (half, len(rows))):
            node.children.append((self._grow(start + a, start + b, rng), distance[a], distance[b - 1]))
        return node

    def nearest(self, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of the nearest vectors; ``own`` are the queries' ids, which they don't find."""
        search = _Search(self, queries)
        search.home(self.root, np.arange(len(queries)))
        search.walk(self.root, np.arange(len(queries)))
        query, row, score = search.found
        counts = self.ends[row] - self.starts[row]
        each = np.repeat(np.arange(len(row)), counts)
        ids = self.ids[np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[row][each]]
        query, score = query[each], score[each]
        other = ids != own[query]
        return first_of_each(query[other], ids[other], score[other], self.settings.neighbours)


def first_of_each(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of every query, highest score first, then smallest id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[keep], score[keep]


class _Search:
    """The state of a batch of queries: the best rows so far, and the score that a further row has to reach."""

    def __init__(self, tree: VantageTree, queries: np.ndarray):
        self.tree, self.queries = tree, queries
        self.squared = (queries**2).sum(axis=1)
        self.least = np.full(len(queries), -np.inf)
        self.own_leaf = np.full(len(queries), -1)
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        # Sums in another order differ by less than this.
        self.slack = 1e-12 * np.sqrt(self.squared * tree.longest)

    def _distance(self, node: Node, queries: np.ndarray) -> np.ndarray:
        gap = self.queries[queries] - node.vantage[:-1]
        return np.sqrt((gap**2).sum(axis=1) + node.vantage[-1] ** 2)

    def home(self, node: Node, queries: np.ndarray) -> None:
        """Look at the leaf that each query would lie in."""
        if not len(queries):
            return
        if node.vantage is None:
            self.own_leaf[queries] = node.start
            self._compare(node, queries)
            return
        (near, _, limit), (far, _, _) = node.children
        inside = self._distance(node, queries) <= limit
        self.home(near, queries[inside])
        self.home(far, queries[~inside])

    def walk(self, node: Node, queries: np.ndarray) -> None:
        """Look at all leaves that the bound doesn't rule out."""
        if node.vantage is None:
            queries = queries[self.own_leaf[queries] != node.start]
            if len(queries):
                self._compare(node, queries)
            return
        distance = self._distance(node, queries)
        for child, low, high in node.children:
            gap = np.maximum(np.maximum(distance - high, low - distance), 0) * self.tree.settings.relaxation
            # The k-th best distance so far; a little more, for rounding.
            reach = self.squared[queries] + self.tree.longest - 2 * (self.least[queries] - self.slack[queries])
            wanted = gap**2 <= reach * (1 + 1e-9)
            if wanted.any():
                self.walk(child, queries[wanted])

    def _compare(self, node: Node, queries: np.ndarray) -> None:
        k = self.tree.settings.neighbours + 1
        about = self.queries[queries] @ self.tree.vectors[node.start : node.end].T
        least = self.least[queries]
        if about.shape[1] > k:
            least = np.maximum(least, np.partition(about, about.shape[1] - k, axis=1)[:, -k])
        query, row = np.nonzero(about >= (least - self.slack[queries])[:, None])
        if not len(query):
            return
        query, row = queries[query], row + node.start
        score = (self.queries[query] * self.tree.vectors[row]).sum(axis=1)
        touched = np.zeros(len(self.queries), bool)
        touched[query] = True
        old = touched[self.found[0]]
        merged = (np.concatenate([f[old], new]) for f, new in zip(self.found, (query, row, score), strict=True))
        query, row, score = merged
        # Rows of a leaf are in no order of ids: the smallest id of equal vectors decides between ties.
        order = np.lexsort((self.tree.ids[self.tree.starts[row]], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == k - 1]] = score[place == k - 1]
        best = (part[place < k] for part in (query, row, score))
        self.found = tuple(np.concatenate([f[~old], new]) for f, new in zip(self.found, best, strict=True))


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """(query_id, rank, vec_id, score) for every row of ``queries``; both tables have ``vec_id`` and ``embedding``."""
    vectors, queries = (
        df.where(F.col("vec_id").isNotNull() & _usable("embedding")).select(F.col("vec_id").cast("long"), "embedding")
        for df in (vectors, queries)
    )
    shards = max(settings.least_shards, math.ceil(vectors.count() / settings.shard_rows))
    size = F.size("embedding").alias("size")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    held = vectors.select(size, shard, F.lit(0).alias("asks"), "vec_id", "embedding")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asking = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asking = asking.select(size, every_shard, F.lit(1).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the shard's vectors, which come first, then answer its queries batch by batch."""
        ids, parts, tree = [], [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False) == 1
            own, rows = batch["vec_id"].to_numpy(zero_copy_only=False), _matrix(batch["embedding"], batch.num_rows)
            if not asks.all():
                ids.append(own[~asks])
                parts.append(rows[~asks])
            if asks.any() and parts:
                tree = tree or VantageTree(np.concatenate(ids), np.concatenate(parts), settings)
                query, found, score = tree.nearest(own[asks], rows[asks])
                starts = np.searchsorted(query, np.arange(asks.sum() + 1))
                hits = pa.StructArray.from_arrays([pa.array(found), pa.array(score)], ["vec_id", "score"])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), hits)
                yield pa.RecordBatch.from_arrays([pa.array(own[asks]), lists], ["query_id", "hits"])

    rows = held.unionAll(asking).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
    found = rows.groupBy("size", "shard").applyInArrow(search, "query_id long, hits array<struct<vec_id: long, score: double>>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.select("query_id", F.inline("hits")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= settings.neighbours).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
