"""DataFrame -> DataFrame operators of the click-log jobs."""

from clicktally.operators.cells import cells_to_records, event_cells, ingest_count, to_cells
from clicktally.operators.counts import (
    dashboard_snapshot,
    exposure_total,
    payload_json,
    period_counts,
    read_counts,
    top_keys,
    top_periods,
    top_topics,
    topic_and_period_counts,
    topic_counts,
)
from clicktally.operators.parse import (
    clean_topics,
    configured_columns,
    event_row_keys,
    filter_range,
    parse_delimited,
    parse_log,
    parse_log_positional,
    project,
    split_log_fields,
    sql_over_view,
)
from clicktally.operators.quality import (
    consistency_report,
    field_count_histogram,
    file_quality,
    invalid_messages,
    quarantine,
    repeated_lines,
)
from clicktally.operators.sketches import approx_distinct, heavy_hitters
from clicktally.operators.words import (
    tokens,
    top_words,
    top_words_sql,
    word_count,
    word_count_nonempty,
    word_pairs,
    words_by_frequency,
)

__all__ = [
    "approx_distinct",
    "cells_to_records",
    "clean_topics",
    "configured_columns",
    "consistency_report",
    "dashboard_snapshot",
    "event_cells",
    "event_row_keys",
    "exposure_total",
    "field_count_histogram",
    "file_quality",
    "filter_range",
    "heavy_hitters",
    "ingest_count",
    "invalid_messages",
    "parse_delimited",
    "parse_log",
    "parse_log_positional",
    "payload_json",
    "period_counts",
    "project",
    "quarantine",
    "read_counts",
    "repeated_lines",
    "split_log_fields",
    "sql_over_view",
    "to_cells",
    "tokens",
    "top_keys",
    "top_periods",
    "top_topics",
    "top_words",
    "top_words_sql",
    "topic_and_period_counts",
    "topic_counts",
    "word_count",
    "word_count_nonempty",
    "word_pairs",
    "words_by_frequency",
]
