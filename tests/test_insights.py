"""Click model, related topics, misspelt topics and users over ranges of hours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.operators import related, relevance, spelling, visitors
from clicktally.plans import insight_jobs
from clicktally.plans.log_jobs import parsed_log
from clicktally.plans.search_jobs import click_hour
from clicktally.session import run_folder


def test_click_model_recovers_the_relevance_behind_made_up_clicks(spark):
    """Made-up searches: a page is clicked if it is seen and relevant; results change places every hour."""
    rng = np.random.default_rng(4)
    seen = np.array([1.0, 0.7, 0.5, 0.3, 0.2])
    truth = rng.uniform(0.1, 0.9, (30, 5))
    clicks, raw = [], np.zeros((30, 5))
    for topic in range(30):
        for hour in range(3):
            place = rng.permutation(5)
            hits = rng.random((400, 5)) < truth[topic] * seen[place]
            raw[topic] += hits.sum(axis=0)
            clicks += [(hour, int(s), f"t{topic}", f"p{p}", int(place[p]) + 1) for s, p in zip(*np.nonzero(hits), strict=True)]
            # A search without a click leaves no line; here another page is always clicked, so that all are counted.
            clicks += [(hour, s, f"t{topic}", "other", 6) for s in range(400)]
    table = spark.createDataFrame(clicks, "period INT, search BIGINT, name STRING, url STRING, position INT")
    pages, examined = relevance.fit_relevance(relevance.position_counts(table.unionAll(table.limit(1000))), rounds=60, tolerance=1e-3)
    found = np.zeros((30, 5))
    for r in pages.where("url <> 'other'").collect():
        found[int(r["name"][1:]), int(r["url"][1:])] = r["relevance"]
        assert r["clicks"] == raw[int(r["name"][1:]), int(r["url"][1:])]
    assert np.abs(np.array([examined[p] for p in range(1, 6)]) / examined[1] - seen).max() < 0.07
    # Only the product of both is seen in clicks, so relevance is compared up to one common factor.
    assert np.abs(found * truth.sum() / found.sum() - truth).mean() < 0.04
    assert np.corrcoef(found.ravel(), truth.ravel())[0, 1] > 0.97 > np.corrcoef(raw.ravel(), truth.ravel())[0, 1] + 0.1


def test_click_model_without_clicks(spark):
    none = spark.createDataFrame([], "period INT, search BIGINT, name STRING, url STRING, position INT")
    pages, examined = relevance.fit_relevance(relevance.position_counts(none))
    assert pages.count() == 0 and examined == {}


def test_related_topics_equal_a_dense_walk(spark):
    rng = np.random.default_rng(6)
    counts = rng.integers(0, 4, (12, 9)) * (rng.random((12, 9)) < 0.3)
    counts[:, 0] += 1
    counts[11] = 0
    counts[11, 8], counts[:11, 8] = 5, 0
    names = ["", "a", "A", "it's", *(f"t{i}" for i in range(8))]
    rows = [(names[t], f"u{u}", int(n)) for (t, u), n in np.ndenumerate(counts) if n]
    found = related.related_topics(spark.createDataFrame(rows, "name STRING, url STRING, count BIGINT"), ["a", "", "t7"])
    step = (counts / counts.sum(axis=1, keepdims=True)) @ (counts / np.maximum(counts.sum(axis=0), 1)).T
    power, score = np.eye(12), np.zeros((12, 12))
    for k in range(1, 11):
        power = power @ step
        score += 0.5**k * power
    want = {}
    for start in (1, 0, 11):
        for t in range(12):
            if t != start and score[start, t] > 0:
                want[names[start], names[t]] = (score[start, t], score[start, t] * counts.sum() / counts[t].sum())
    got = {(r["topic"], r["related_topic"]): (r["score"], r["lift"]) for r in found.collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert got["a", ""][1] == pytest.approx(got["", "a"][1])


def test_related_topics_carry_only_shared_pages_through_the_rounds(spark, monkeypatch):
    rows = [(f"t{i % 4}", f"only-{i}", 1) for i in range(2000)] + [(f"t{i}", "home", 2) for i in range(4)]
    kept, write = {}, related.written

    def counted(df, job):
        found = write(df, job)
        kept[job] = max(kept.get(job, 0), found.count())
        return found

    monkeypatch.setattr(related, "written", counted)
    found = related.related_topics(spark.createDataFrame(rows, "name STRING, url STRING, count BIGINT"), ["t0"], rounds=2).collect()
    assert {r["related_topic"] for r in found} == {"t1", "t2", "t3"}
    assert kept.pop("topic-pages") == 2004 and max(kept.values()) == 4


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(counts: dict[str, int]) -> set[tuple]:
    found = set()
    for name, count in counts.items():
        near = []
        for other, more in counts.items():
            if more >= 5 * count and abs(len(other) - len(name)) <= 2 and other != name:
                distance = edits(name, other)
                if distance <= min(2, len(name) / 4):
                    near.append((distance, -more, other.encode()))
        if near:
            distance, more, other = min(near)
            found.add((name, count, other.decode(), -more, distance))
    return found


def test_misspelt_topics_equal_all_pairs(spark, sf_small):
    log = {r["name"]: r["count"] for r in insight_jobs.topic_counts(parsed_log(spark, sf_small)).collect()}
    rng = np.random.default_rng(9)
    made_up = {"": 100, "abc": 50, "abd": 1}
    for _ in range(400):
        name = "".join(rng.choice(list("ab天"), rng.integers(3, 13)))
        made_up[name] = int(rng.choice([1, 2, 5, 10, 60]))
    for counts in (log, made_up):
        table = spark.createDataFrame(list(counts.items()), "name STRING, count BIGINT")
        got = [tuple(r) for r in spelling.suggestions(table).collect()]
        assert set(got) == plain_suggestions(counts) and len(got) == len(set(got))


def test_users_of_hour_ranges_are_near_the_exact_number(spark, sf_mid):
    visits = parsed_log(spark, sf_mid).where("uid NOT IN ('', '-')").select(click_hour().alias("hour"), "uid").where("hour <> 3")
    folder = run_folder(spark, "ranges-test")
    early = F.col("uid") < "8"
    for load in (visits.where(early), visits.where(~early), visits.where(early)):
        visitors.store_hour_sketches(load, folder)
    users = [set() for _ in range(24)]
    for r in visits.distinct().collect():
        users[r["hour"]].add(r["uid"])
    found = visitors.users_in_hour_ranges(spark, folder).collect()
    assert len(found) == 300
    for first, last, estimate in found:
        exact = len(set().union(*users[first : last + 1]))
        assert abs(estimate - exact) <= 0.05 * exact
