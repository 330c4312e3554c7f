"""Queue decoding against Python's decoder, and sketches against exact counts."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from clicktally.plans import log_jobs, queue_jobs, text_jobs


def py_fields(line: str) -> list[str]:
    t = line.rstrip(",")
    return t.split(",") if t else [""]


def records(data_dir):
    return pq.read_table(f"{data_dir}/log_messages.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_decode_matches_python_replacement_decoding(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {
        (r["partition"], r["offset"]): None if r["value"] is None else r["value"].decode("utf-8", "replace")
        for r in records(data_dir)
    }
    rows = queue_jobs.decode_kafka_values(spark, data_dir).collect()
    got = {(r["partition"], r["offset"]): r["value"] for r in rows}
    assert len(rows) == len(records(data_dir)) and got == want


def test_invalid_records_reasons(spark, sf_mid):
    want = {}
    for r in records(sf_mid):
        v = r["value"]
        if v is None:
            reason = "null"
        else:
            try:
                text = v.decode("utf-8")
            except UnicodeDecodeError:
                reason = "encoding"
            else:
                reason = None if len(py_fields(text)) == 6 else "fields"
        if reason:
            want[(r["partition"], r["offset"])] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in queue_jobs.kafka_invalid_records(spark, sf_mid).collect()}
    assert got == want and set(got.values()) == {"null", "encoding", "fields"}


def test_queue_backfill_counts_match_brute_force(spark, sf_mid):
    want = Counter()
    for r in records(sf_mid):
        if r["value"] is None:
            continue
        f = py_fields(r["value"].decode("utf-8", "replace"))
        if len(f) == 6:
            want[f[2].replace("[", "").replace("]", "")] += 1
    got = {r["name"]: r["count"] for r in queue_jobs.kafka_batch_topic_counts(spark, sf_mid).collect()}
    assert got == dict(want)


def exact_topics(data_dir):
    c = Counter()
    for v in pq.read_table(f"{data_dir}/log_lines.parquet", columns=["value"]).column(0).to_pylist():
        f = py_fields(v)
        if len(f) == 6:
            c[f[2].replace("[", "").replace("]", "")] += 1
    return c


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_distinct_topic_estimate_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = len(exact_topics(data_dir))
    est = log_jobs.approx_distinct_topics(spark, data_dir).first()["topics_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_are_exactly_the_frequent_topics(spark, sf_mid):
    exact = exact_topics(sf_mid)
    n = sum(exact.values())
    got = {r["name"]: r["count_estimate"] for r in log_jobs.approx_top_topics(spark, sf_mid).collect()}
    must = {k for k, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in got)


def test_distinct_word_estimate_within_five_percent(spark, sf_mid):
    import re

    words = set()
    for v in pq.read_table(f"{sf_mid}/text_lines.parquet", columns=["value"]).column(0).to_pylist():
        words.update(re.findall(r"[^ \t\n\r\f]+", v))
    est = text_jobs.approx_distinct_words(spark, sf_mid).first()["words_estimate"]
    assert abs(est - len(words)) <= 0.05 * len(words)


def test_heavy_hitter_threshold_is_exact_at_the_boundary(spark):
    from clicktally.operators.sketches import heavy_hitters

    # 100 rows: "hot" holds exactly 1 of them, so it is at 1% and must be reported.
    rows = [("hot",)] + [(f"k{i}",) for i in range(99)]
    got = heavy_hitters(spark.createDataFrame(rows, "k STRING"), "k", share=0.01).collect()
    assert {r["k"] for r in got} == {"hot"} | {f"k{i}" for i in range(99)}
    rows = [("hot",)] * 3 + [(f"k{i}",) for i in range(397)]
    got = heavy_hitters(spark.createDataFrame(rows, "k STRING"), "k", share=0.0075, candidates=300).collect()
    assert [r["k"] for r in got] == ["hot"]


def test_heavy_hitters_take_small_shares(spark, sf_mid):
    from clicktally.operators.sketches import heavy_hitters

    exact = exact_topics(sf_mid)
    topics = log_jobs.clean_topics(spark, sf_mid)
    got = {r["name"]: r["count_estimate"] for r in heavy_hitters(topics, "name", share=0.002).collect()}
    assert got == {k: c for k, c in exact.items() if c >= 0.002 * sum(exact.values())}


def test_distinct_estimate_counts_the_empty_string_but_not_null(spark):
    from clicktally.operators.sketches import approx_distinct

    rows = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "k STRING")
    assert approx_distinct(rows, "k", "n").first()["n"] == 2
    assert approx_distinct(rows.where("false"), "k", "n").first()["n"] == 0


def test_frequent_items_report_every_key_at_the_share(spark):
    from clicktally.operators.sketches import frequent_items

    rows = spark.range(300_000).selectExpr("CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'edge' ELSE string(id) END AS k")
    got = {r["k"]: r["count_estimate"] for r in frequent_items(rows, "k").collect()}
    assert set(got) == {"hot", "edge"}
    assert 6000 <= got["hot"] <= 6060 and 3000 <= got["edge"] <= 3060
