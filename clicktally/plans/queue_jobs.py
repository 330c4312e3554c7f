"""Batch jobs over message-queue records (``log_messages``): decoding, rejects, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import counts as count_ops
from clicktally.operators import quality
from clicktally.operators.parse import parse_log
from clicktally.sources.files import read_table
from clicktally.sources.queue import decode_messages


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored message-queue records ``(key, value, topic, partition, offset, timestamp, ...)``."""
    return read_table(spark, data_dir, "log_messages")


def decode_kafka_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as ``(partition, offset, value)`` with the value decoded as UTF-8."""
    return decode_messages(messages(spark, data_dir), keep=("partition", "offset"))


def kafka_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot become a valid click line, with the reason."""
    return quality.invalid_messages(messages(spark, data_dir))


def topic_counts_of_records(records: DataFrame) -> DataFrame:
    """Views per topic over queue records: decode, keep six-field lines, count."""
    return count_ops.topic_counts(parse_log(decode_messages(records), keep=[]))


def kafka_batch_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: views per topic over every stored queue record, read as one batch."""
    return topic_counts_of_records(messages(spark, data_dir))
