"""Structured Streaming jobs: count tables kept current, word counts and the cell archive."""

from clicktally.streaming.archive import queue_event_ids, start_cell_archive, start_ingest_counter
from clicktally.streaming.counts import (
    await_all,
    delta_writer,
    replace_writer,
    start_delta_counts,
    start_log_pipeline,
    start_running_totals,
    stream_period_deltas,
    stream_period_totals,
    stream_topic_deltas,
    stream_topic_totals,
    use_rocksdb_state,
    writer_id,
)
from clicktally.streaming.ranking import hour_topic_counts, hourly_ranking, start_hourly_ranking
from clicktally.streaming.retries import counts_without_retries, start_counts_without_retries
from clicktally.streaming.words import start_console_preview, start_word_batches, start_word_totals

__all__ = [
    "await_all",
    "counts_without_retries",
    "delta_writer",
    "hour_topic_counts",
    "hourly_ranking",
    "queue_event_ids",
    "replace_writer",
    "start_cell_archive",
    "start_console_preview",
    "start_counts_without_retries",
    "start_delta_counts",
    "start_hourly_ranking",
    "start_ingest_counter",
    "start_log_pipeline",
    "start_running_totals",
    "start_word_batches",
    "start_word_totals",
    "stream_period_deltas",
    "stream_period_totals",
    "stream_topic_deltas",
    "stream_topic_totals",
    "use_rocksdb_state",
    "writer_id",
]
