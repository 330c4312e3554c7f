"""Archiving a stream of click lines as keyed cells, with an ingest counter.

Cells go through Spark's file sink, whose own log makes each micro-batch
appear exactly once even when a batch is replayed after a restart.  The
ingest counter adds each micro-batch's line count -- valid or not -- into a
count table under the batch id, so a replay does not count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions.fields import LOG_COLUMNS
from clicktally.operators.cells import event_cells
from clicktally.sinks.count_table import CountTable
from clicktally.streaming.counts import writer_id

ARCHIVE_TRIGGER = {"processingTime": "1 second"}


def start_cell_archive(
    lines: DataFrame,
    cells_path: str,
    checkpoint: str,
    columns: str | Sequence[str] = LOG_COLUMNS,
    family: str = "log",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the cells of every valid event to a Parquet folder.

    ``lines`` needs ``value`` and a unique event id ``line_id`` (for queue
    records, derive it from partition and offset).
    """
    cells = event_cells(lines, columns, family)
    return (
        cells.writeStream.format("parquet")
        .option("path", cells_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or ARCHIVE_TRIGGER))
        .start()
    )


def start_ingest_counter(
    lines: DataFrame,
    counter: CountTable,
    checkpoint: str,
    row: str = "incRow",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add every micro-batch's number of received lines into the counter cell ``row``."""
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = batch.agg(F.count(F.lit(1)).alias(counter.count)).select(
            F.lit(row).alias(counter.key), counter.count
        )
        counter.upsert_add(delta, writer, batch_id)

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ARCHIVE_TRIGGER))
        .start()
    )


def queue_event_ids(records: DataFrame) -> DataFrame:
    """Queue records as ``(line_id, value)`` lines; topic, partition and offset make the id of a record."""
    from clicktally.functions.encoding import decode_utf8

    return records.select(
        F.concat_ws("-", "topic", "partition", "offset").alias("line_id"),
        decode_utf8("value").alias("value"),
    )
