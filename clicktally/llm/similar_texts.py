"""Similarity join of documents: a chosen-path join on the Jaccard similarity of word shingles.

A text is the set of its five-word shingles.  Each run starts with all texts in one node.  A node
has a random order of all possible shingles; every text takes the shingle of its own that comes first
and moves on to the child of that shingle.  Two texts stay together with a probability equal to their
similarity.  Nodes that are small enough stop and become leaves; the others split again, up to
``depth`` times (a corpus of billions needs 4, where 2 do for millions).  Runs repeat with new orders, as
many as it takes for a pair at the threshold to meet in a leaf with the target recall, even if all its nodes
split to the full depth.

All pairs within a leaf are compared exactly.  A leaf that can't be split, such as thousands of near
copies, is compared in blocks, so that no task holds more than two blocks, and nothing is left out.
Pairs are counted where they are found, never written: a leaf returns, for each text, its number of links
and the first text it is connected to.  Leaves with the same members are compared once.

Copies of one text count as one text with a weight.  Texts of one to four words are one shingle.  Null
texts and texts without a word are linked to nothing.  Repeated rows are copies of each other, and documents without
an id are told apart by their texts.  Long texts are hashed piece by piece.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import saved, table, token_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class JoinSettings:
    """``leaf`` texts or ``leaf_bytes`` of shingle hashes make the largest block that is compared at once."""

    threshold: float = 0.8
    recall: float = 0.999
    words: int = 5
    depth: int = 2
    leaf: int = 1024
    leaf_bytes: int = 8 << 20

    @property
    def runs(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.threshold**self.depth))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 32-bit hashes of all runs of ``words`` words; a shorter text is one run."""
    h = token_hashes(text, _WORD).astype(np.uint64)
    n = max(1, len(h) - words + 1) if len(h) else 0
    mixed = np.zeros(n, np.uint64)
    for k in range(min(words, len(h))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32))


@cache
def _orders(count: int) -> np.ndarray:
    """Odd factors; multiplying by one, modulo 2**32, puts all hashes in a new order."""
    return np.random.default_rng(11).integers(0, 2**31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def paths(found: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """The node that a text reaches at each depth of each run, as ``runs * depth`` hashes."""
    first = (found * _orders(runs * depth)).min(axis=1).reshape(runs, depth).astype(np.uint64)
    node = np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    out = np.empty((runs, depth), np.uint64)
    for d in range(depth):
        node = (node ^ first[:, d]) * np.uint64(0x9E3779B97F4A7C15)
        node ^= node >> np.uint64(31)
        out[:, d] = node
    return out.astype(np.int64).ravel()


def _sketches(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """(doc_id, text_key, n, nodes) of every document; text_key is null where there is no word."""
    runs, depth, words = s.runs, s.depth, s.words

    @F.pandas_udf("n int, nodes array<bigint>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        nodes = [paths(x, runs, depth) if len(x) else None for x in sets]
        return pd.DataFrame({"n": [len(x) for x in sets], "nodes": nodes})

    rows = docs.select("doc_id", F.md5("text").alias("text_key"), sketch(F.coalesce("text", F.lit(""))).alias("s"))
    return rows.select("doc_id", F.when(F.col("s.n") > 0, F.col("text_key")).alias("text_key"), "s.n", "s.nodes")


def _leaves(texts: DataFrame, s: JoinSettings) -> DataFrame:
    """(text_key, run, leaf, size, bytes) of all texts that share a leaf with another text."""
    rows = texts.select("text_key", "n", F.posexplode(F.expr(
        f"transform(sequence(0, {s.runs - 1}), r -> slice(nodes, r * {s.depth} + 1, {s.depth}))"
    )).alias("run", "path"))
    found = None
    for level in range(1, s.depth + 1):
        rows = rows.withColumn("leaf", F.element_at("path", level))
        sizes = rows.groupBy("leaf").agg(
            F.count(F.lit(1)).alias("size"),
            (4 * F.sum("n")).alias("bytes"),
            F.bit_xor(F.xxhash64("text_key")).alias("members"),
        )
        shared = saved(rows.join(sizes.where("size > 1"), "leaf"), "similar-nodes")
        small = (F.col("size") <= s.leaf) & (F.col("bytes") <= s.leaf_bytes) | F.lit(level == s.depth)
        ended = shared.where(small).select("text_key", "run", "leaf", "size", "bytes", "members")
        found = ended if found is None else found.unionAll(ended)
        rows = shared.where(~small).select("text_key", "n", "run", "path")
        if rows.isEmpty():
            break
    return found


def compare_block(rows: pa.Table, threshold: float) -> pa.Table:
    """Links and connections of one leaf or pair of blocks.

    Columns in: text_key, copies, run, leaves (one per run, 0 if none), side (0, 1: blocks to compare
    with each other; 2: all with all), shingles.  A pair counts in the first run that brings it together.
    """
    rows = rows.sort_by("text_key")
    sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = counts > 1
    column, owner = (np.cumsum(often) - 1)[column][often[column]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    side = np.array(rows["side"].to_pylist())
    linked &= (side[:, None] != side[None, :]) | (side == 2)[:, None]
    root = np.arange(len(sets))
    if linked.any():
        while True:
            nearest = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
            nearest = nearest[nearest]
            if (nearest == root).all():
                break
            root = nearest
        leaves = np.array(rows["leaves"].to_pylist())
        for earlier in range(rows["run"][0].as_py()):
            there = leaves[:, earlier]
            linked &= (there[:, None] != there[None, :]) | (there == 0)[:, None]
    links = linked @ np.array(rows["copies"].to_pylist(), np.int64)
    used = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
    keys = rows["text_key"].combine_chunks()
    return pa.table({"text_key": keys.take(pa.array(used)), "links": links[used], "root": keys.take(pa.array(root[used]))})


def _links(docs: DataFrame, texts: DataFrame, leaves: DataFrame, s: JoinSettings) -> DataFrame:
    """(text_key, links, root) from every leaf; a text may have several rows."""
    first = leaves.groupBy("members", "size").agg(F.min(F.struct("run", "leaf")).alias("first")).select("first.leaf")
    runs = F.expr(f"transform(sequence(0, {s.runs - 1}), r -> coalesce(by_run[r], 0L))")
    by_text = (
        leaves.groupBy("text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("by_run"))
        .select("text_key", runs.alias("leaves"))
    )
    # One document stands for all copies of its text, so that a frequent text is read once.
    chosen = by_text.join(texts.select("text_key", "copies", "first_id"), "text_key")
    words = s.words

    @F.pandas_udf("binary")
    def shingle_set(t: pd.Series) -> pd.Series:
        return t.map(lambda x: shingles(x, words).tobytes())

    digests = docs.select("doc_id", F.md5("text").alias("digest"), "text")
    sets = (
        digests.join(chosen, (F.col("digest") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("text_key", "copies", "leaves", shingle_set("text").alias("shingles"))
        .dropDuplicates(["text_key"])
    )
    blocks = F.greatest(F.ceil(F.col("size") / s.leaf), F.ceil(F.col("bytes") / s.leaf_bytes)).cast("int")
    members = (
        leaves.join(first, "leaf", "left_semi")
        .select("text_key", "run", "leaf", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("text_key", F.lit("block")), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "text_key",
            "run",
            "leaf",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
        )
    )
    threshold = s.threshold
    return (
        members.join(sets, "text_key")
        .groupBy("leaf", "low", "high")
        .applyInArrow(lambda rows: compare_block(rows, threshold), "text_key string, links long, root string")
    )


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of the edges (a, b): the root is the first node of its component.

    Rounds alternate two steps: every node passes its later neighbours to its first neighbour, then every
    node passes its earlier ones.  The number of rounds grows with the logarithm of a component's size.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionAll(near.where("low < a")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low)
        edges = saved(small.where("a != b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _grouped(docs: DataFrame, settings: JoinSettings) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key) of every document, and (text_key, copies, first_id, links, root) of every distinct text."""
    sketches = saved(_sketches(docs, settings), "sketches")
    texts = sketches.where(F.col("text_key").isNotNull()).groupBy("text_key").agg(
        F.first("n").alias("n"),
        F.first("nodes").alias("nodes"),
        F.count(F.lit(1)).alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    texts = saved(texts, "texts")
    links = saved(_links(docs, texts, _leaves(texts, settings), settings), "links")
    roots = connected(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    ranked = (
        texts.select("text_key", "copies", "first_id")
        .join(links.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
        .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    return sketches.select("doc_id", "text_key"), ranked


def similar_documents(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    ``class_id`` is the smallest id of the documents connected by links, null if none has an id; ``n_links`` counts the
    other documents whose similarity reaches the threshold, copies of the same text included.
    """
    keys, texts = _grouped(docs, settings)
    ids = texts.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = texts.join(ids, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return keys.join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each_group(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """The documents without the others of their class: the one with the smallest id stays.

    Every row is judged by its id and its text together, so documents that share an id don't fall with each other.
    """
    keys, texts = _grouped(docs, settings)
    first = F.min(F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "text_key")).alias("first")
    classes = texts.groupBy("root").agg(first, F.sum("copies").alias("size")).where("size > 1")
    repeated = keys.groupBy("text_key", "doc_id").count().where("count > 1")
    repeated = repeated.select(F.col("text_key").alias("again"), "doc_id")
    judged = texts.join(classes, "root").join(
        repeated, (F.col("text_key") == F.col("again")) & F.col("first_id").eqNullSafe(F.col("doc_id")), "left"
    )
    stays = F.col("text_key") == F.col("first.text_key")
    judged = saved(judged.select("text_key", "first_id", stays.alias("stays"), F.isnotnull("again").alias("again")), "judged")
    digest, verdict = "digest_of_row", "verdict_on_row"
    rows = docs.withColumn(digest, F.md5("text")).join(
        judged.select(F.col("text_key").alias(digest), F.struct("first_id", "stays", "again").alias(verdict)), digest, "left"
    )
    kept = rows.where(
        F.col(verdict).isNull() | (F.col(f"{verdict}.stays") & F.col("doc_id").eqNullSafe(F.col(f"{verdict}.first_id")))
    )
    if not judged.where("stays AND again").isEmpty():
        # Rows equal in id and text: one of them stays.
        again = F.coalesce(f"{verdict}.again", F.lit(False))
        kept = kept.where(~again).unionByName(kept.where(again).dropDuplicates([digest]))
    return kept.drop(digest, verdict)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document at five-word shingles and similarity 0.8."""
    return similar_documents(table(spark, data_dir, "documents"))
