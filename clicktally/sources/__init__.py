"""Batch and streaming sources."""

from clicktally.sources.files import (
    PEOPLE_SCHEMA,
    read_table,
    register_table,
    scan_json,
    scan_table,
    scan_text,
    table_path,
)
from clicktally.sources.queue import (
    MESSAGE_SCHEMA,
    decode_messages,
    kafka_options,
    kafka_source,
    replay_stream,
    socket_source,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "PEOPLE_SCHEMA",
    "decode_messages",
    "kafka_options",
    "kafka_source",
    "read_table",
    "register_table",
    "replay_stream",
    "scan_json",
    "scan_table",
    "scan_text",
    "socket_source",
    "table_path",
]
