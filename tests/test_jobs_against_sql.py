"""Every job that has reference SQL returns the same rows as DuckDB running it.

Run over the sf0.01 tables and over the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest
from spark_helpers import assert_same_rows, data_root, duck_rows, spark_rows

from clicktally.plans import archive_jobs, count_table_jobs, hourly_jobs, log_jobs, search_jobs, text_jobs, warehouse_jobs

JOBS = [
    (log_jobs, "parse_log_strict"),
    (log_jobs, "parse_log_first_six"),
    (log_jobs, "parse_delimited_configured"),
    (log_jobs, "split_log_fields"),
    (log_jobs, "clean_topics"),
    (log_jobs, "event_row_keys"),
    (log_jobs, "topic_counts"),
    (log_jobs, "entry_top_topics"),
    (log_jobs, "topic_counts_raw"),
    (log_jobs, "period_counts"),
    (log_jobs, "topic_and_period_counts"),
    (log_jobs, "invalid_line_quarantine"),
    (log_jobs, "field_count_histogram"),
    (log_jobs, "repeated_lines"),
    (log_jobs, "count_consistency_check"),
    (log_jobs, "heavy_users"),
    (log_jobs, "log_file_quality"),
    (search_jobs, "hourly_views"),
    (search_jobs, "user_sessions"),
    (search_jobs, "next_searches"),
    (search_jobs, "topic_report"),
    (count_table_jobs, "table_log_to_count_tables"),
    (count_table_jobs, "read_count_tables"),
    (count_table_jobs, "exposure_total"),
    (count_table_jobs, "top_topics"),
    (count_table_jobs, "top_periods"),
    (count_table_jobs, "dashboard_payload"),
    (count_table_jobs, "upsert_add_topic_counts"),
    (count_table_jobs, "upsert_add_period_counts"),
    (count_table_jobs, "upsert_replace_topic_counts"),
    (count_table_jobs, "upsert_replace_period_counts"),
    (count_table_jobs, "upsert_add_replayed_batch"),
    (count_table_jobs, "narrow_counts"),
    (hourly_jobs, "hourly_log_loads"),
    (archive_jobs, "archive_events_to_cells"),
    (archive_jobs, "ingest_counter"),
    (archive_jobs, "event_cells"),
    (archive_jobs, "cells_to_records"),
    (text_jobs, "split_whitespace_tokens"),
    (text_jobs, "split_space_tokens"),
    (text_jobs, "split_nonempty_tokens"),
    (text_jobs, "word_pairs"),
    (text_jobs, "word_count_whitespace"),
    (text_jobs, "word_count_nonempty"),
    (text_jobs, "word_count_space"),
    (text_jobs, "words_by_frequency"),
    (text_jobs, "top_words_take"),
    (text_jobs, "top_words_sql"),
    (text_jobs, "word_count_to_pair_text"),
    (text_jobs, "word_count_to_tab_text"),
    (text_jobs, "document_word_count"),
    (warehouse_jobs, "warehouse_pairs"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, folder, module, name):
    data_dir = f"{data_root()}/{folder}"
    got = spark_rows(getattr(module, name)(spark, data_dir))
    want = duck_rows(data_dir, getattr(module, name.upper() + "_SQL"))
    assert_same_rows(got, want)


@pytest.mark.parametrize(
    "module,name,key",
    [
        (log_jobs, "entry_top_topics", "name"),
        (count_table_jobs, "top_topics", "name"),
        (count_table_jobs, "top_periods", "logtime"),
        (text_jobs, "top_words_take", "word"),
        (text_jobs, "top_words_sql", "word"),
    ],
)
def test_rankings_come_in_rank_order(spark, sf_mid, module, name, key):
    rows = [tuple(r) for r in getattr(module, name)(spark, sf_mid).collect()]
    want = duck_rows(sf_mid, getattr(module, name.upper() + "_SQL"))
    assert rows == want


def test_words_by_frequency_ranks_are_positions(spark, sf_mid):
    rows = text_jobs.words_by_frequency(spark, sf_mid).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["count"], r["word"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
