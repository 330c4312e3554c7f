"""Streaming sources: the message queue, a text socket and replayed folders.

The message-queue source needs Spark's Kafka connector on the classpath
(``spark-sql-kafka``); the socket source needs a reachable host and port.
``replay_stream`` reads a folder of files as a stream with the same columns,
which is how stored queue dumps or rolled log files are backfilled and how the
jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.functions.encoding import decode_utf8

# Columns of a record read from the queue.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def kafka_options(servers: str, topics: str, starting_offsets: str = "earliest", **extra) -> dict:
    """Reader options for a topic subscription; ``extra`` passes further connector options."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def kafka_source(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Subscribe to queue topics as a stream of records (key, value, topic, partition, offset, ...).

    Further ``options`` go to the connector, such as ``**{"kafka.security.protocol": "SASL_SSL"}``.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting_offsets, **options))
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def socket_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, one row per line in column ``value``."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def replay_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Read a folder of files as a stream, a fixed number of files per micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Queue records as text lines: the value decoded as UTF-8, the key dropped."""
    return records.select(*keep, decode_utf8("value").alias("value"))
