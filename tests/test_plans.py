"""Physical plans: no Python in the loop, pruned scans, one shuffle per count, top-k without a sort."""

from __future__ import annotations

import re

from spark_helpers import plan_text

from clicktally.plans import log_jobs, text_jobs


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", plan))


def test_topic_counts_prune_scan_and_shuffle_once(spark, sf_mid):
    plan = plan_text(log_jobs.topic_counts(spark, sf_mid), "simple")
    assert "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert shuffles(plan) == 1
    assert plan.count("HashAggregate") >= 2  # partial aggregate before the shuffle, final after


def test_both_counts_from_one_scan_and_one_shuffle(spark, sf_mid):
    plan = plan_text(log_jobs.topic_and_period_counts(spark, sf_mid), "simple")
    assert plan.count("FileScan parquet") == 1 and shuffles(plan) == 1 and "Expand" in plan


def test_rankings_use_top_k_not_a_full_sort(spark, sf_mid):
    for df in (log_jobs.entry_top_topics(spark, sf_mid), text_jobs.top_words_take(spark, sf_mid)):
        plan = plan_text(df, "simple")
        assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def test_word_counts_have_no_python(spark, sf_mid):
    for fn in (text_jobs.word_count_whitespace, text_jobs.word_count_space, text_jobs.word_count_nonempty, text_jobs.document_word_count):
        plan = plan_text(fn(spark, sf_mid), "simple")
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_heavy_hitters_broadcast_only_the_bounded_candidates(spark, sf_mid):
    plan = plan_text(log_jobs.heavy_users(spark, sf_mid), "simple")
    assert "BroadcastExchange" in plan
    assert "approx_top_k" in plan


def test_topic_estimates_read_the_log_once(spark, sf_mid):
    plan = plan_text(log_jobs.approx_top_topics(spark, sf_mid), "simple")
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_reconciliation_reads_the_log_once_for_each_part(spark, sf_mid):
    # Lines, topics, periods and cells are made apart from each other, or there would be nothing to reconcile.
    plan = plan_text(log_jobs.count_consistency_check(spark, sf_mid), "simple")
    assert plan.count("FileScan parquet") == 4 and "Exchange hashpartitioning" in plan


def test_count_table_is_shuffled_once_to_be_read(spark):
    from clicktally.session import run_folder
    from clicktally.sinks.count_table import CountTable

    table = CountTable(spark, run_folder(spark, "read-plan-test"), {"hour": "BIGINT", "name": "STRING"})
    table.upsert_add(spark.createDataFrame([(0, "rain", 2), (3600, "rain", 1)], "hour BIGINT, name STRING, count BIGINT"), "load", 1)
    plan = plan_text(table.read().where("hour = 3600"), "simple")
    assert shuffles(plan) == 1
    # A filter on a key reaches the files.
    assert "EqualTo(hour,3600)" in plan


def test_no_topic_passes_through_the_session_window(spark, sf_mid):
    from clicktally.plans import search_jobs

    for job in (search_jobs.user_sessions, search_jobs.next_searches):
        plan = plan_text(job(spark, sf_mid), "formatted")
        details = plan.split("\n\n")
        windows = [d for d in details if ") Window\n" in d and "lag(second" in d]
        assert windows and not any("topic" in d or "keywords" in d for d in windows)
