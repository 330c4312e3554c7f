"""Merkle manifest, nearest vectors and ranked search against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import manifest, nearest_vectors, ranked_search

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node over the leaves, and each leaf's siblings (before, after) level by level."""
    proofs, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(a, min(a + 16, len(leaves))) for a in range(0, len(leaves), 16)]
        for run in runs:
            for j in run:
                step = ("".join(leaves[run[0] : j]), "".join(leaves[j + 1 : run[-1] + 1]))
                for i in members[j]:
                    proofs[i].append(step)
        leaves = [digest(*(leaves[j] for j in run)) for run in runs]
        members = [[i for j in run for i in members[j]] for run in runs]
    return leaves[0], proofs


def frame_of_leaves(spark, groups: dict[str | None, int]):
    rows = [(g, i, digest(str(g), str(i)), i) for g, n in groups.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "group STRING, order BIGINT, digest STRING, number BIGINT")
    return leaves.select("group", "order", "digest", F.struct("group", "number").alias("item"))


@pytest.mark.parametrize(
    "groups",
    [{"a": 1}, {"a": 17}, {None: 1, "b": 1}, {None: 3, "": 16, "a": 257, "b": 1, "é": 4097}, {f"s{i:02}": 1 for i in range(18)}],
)
def test_proofs_equal_a_plain_tree(spark, groups):
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([digest(str(g), str(i)) for i in range(groups[g])]) for g in ordered]
    root, above = tree([top for top, _ in trees])
    want = {
        (g, i): (top, root, steps + up)
        for g, (top, proofs), up in zip(ordered, trees, above, strict=True)
        for i, steps in enumerate(proofs)
    }
    found = manifest.merkle_proofs(frame_of_leaves(spark, groups)).withColumn("folded", manifest.folded(F.col("digest"), "proof"))
    got = {(r.item.group, r.item.number): (r.subroot, r.root, [tuple(s) for s in r.proof], r.folded) for r in found.collect()}
    assert {k: v[:3] for k, v in got.items()} == want
    assert {v[3] for v in got.values()} == {root}


def test_manifest_of_an_empty_table_and_of_odd_rows(spark, tmp_path):
    rows = [(5, "Text", "en", "a", 4), (5, "Text", "en", "a", 4), (None, None, None, None, None), (10, "", "en", None, 0), (15, "X" * 100_000, None, "a", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("leaf", F.lit("another column"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    leaf = digest("1:5", "1:a", "2:en", "1:4", "4:Text")
    assert [r.leaf for r in found if r.doc_id == 5] == [leaf, leaf]
    assert {r.doc_id: r.verified for r in found if r.doc_id is None} == {None: True}
    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0


def plain_neighbours(rows, asking, k):
    want = set()
    for query, own in asking:
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in rows if i != query)[:k]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    return want


def test_nearest_vectors_equal_a_plain_search_with_ties_and_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)]) for i in range(400)]
    rows += [(i, [1.0, 1.0, 0.0, 0.0, 2.0, 0.0]) for i in range(400, 700)]
    good = [(i, v) for i, v in rows if any(v)]
    odd = [(None, [1.0] * 6), (900, None), (901, [0.0] * 6), (902, [float("nan")] + [1.0] * 5), (903, [None] + [1.0] * 5), (904, [float("inf")] * 6)]
    vectors = spark.createDataFrame([*rows, rows[7], *odd], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    settings = nearest_vectors.SearchSettings(neighbours=5, leaf=8, least_shards=3)
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 9 = 0 OR vec_id IS NULL"), settings)
    got = found.collect()
    assert {tuple(r) for r in got} == plain_neighbours(good, [(i, v) for i, v in good if i % 9 == 0], 5)
    assert len(got) == len({(r.query_id, r.rank) for r in got})
    assert nearest_vectors.nearest(vectors.where("false"), vectors).count() == 0
    assert nearest_vectors.nearest(vectors, vectors.where("false")).count() == 0


def test_vectors_of_other_sizes_are_not_compared(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 1.0]), (3, [1.0, 1.0, 1.0])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = nearest_vectors.nearest(vectors, vectors)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


def test_pruning_looks_at_less_and_stays_exact_without_relaxation():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8)) * 10
    vectors = centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(4000)
    exact = [set(np.argsort(-(vectors @ q), kind="stable")[1:11]) for q in vectors[:50]]
    for relaxation, least in ((1.0, 1.0), (3.0, 0.9)):
        settings = nearest_vectors.SearchSettings(neighbours=10, leaf=32, relaxation=relaxation)
        tree_ = nearest_vectors.VantageTree(ids, vectors, settings)
        query, found, _ = tree_.nearest(ids[:50], vectors[:50])
        hits = sum(int(i) in exact[q] for q, i in zip(query, found, strict=True))
        assert hits >= least * 500


def plain_ranking(docs, text, top):
    split = lambda t: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = [(i, split(t)) for i, t in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scored = []
    for i, c in counts:
        m, score = 25 + 75 * c.total() * total // max(length, 1), 0
        for term, times in split(text).items():
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in other for _, other in counts) + 1)))
            score += times * weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        scored.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)]


def test_ranked_search_equals_plain_scores(spark):
    rng = np.random.default_rng(3)
    words = ["Über", "alpha", "ALPHA", "beta", "gamma7", "漢字", "delta", "x"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(300)]
    docs += [(i, "alpha beta, same text") for i in range(300, 400)] + [(400, None), (401, ""), (402, " .;"), (403, "alpha " * 50_000)]
    items = [(1, "alpha gamma7 gamma7"), (2, "same text"), (3, "nowhere"), (4, None), (5, "漢字 über Über"), (2, "same text")]
    table = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").withColumn("term", F.lit("another column"))
    asked = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    want = sorted((i, *row) for i, text in items[:5] for row in plain_ranking(docs, text, 10))
    for settings in (ranked_search.SearchSettings(), ranked_search.SearchSettings(block_postings=100, group_bytes=20)):
        assert sorted(tuple(r) for r in ranked_search.best_matches(table, asked, settings).collect()) == want
    assert ranked_search.best_matches(table.where("false"), asked).count() == 0
    assert ranked_search.best_matches(table, asked.where("false")).count() == 0
