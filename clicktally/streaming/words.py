"""Streaming word counts over text lines split at single spaces.

* ``start_word_totals`` keeps running totals in state and, in complete mode,
  emits the whole table every trigger: it is printed like a console sink and
  sets the counts of the output table.
* ``start_word_batches`` counts each micro-batch on its own, with no state;
  the output table's ``batches`` tell what each one brought.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions.tokens import split_space
from clicktally.sinks.count_table import CountTable
from clicktally.streaming.counts import start_stateful, use_rocksdb_state, writer_id

WORD_TRIGGER = {"processingTime": "1 second"}


def space_tokens(lines: DataFrame, value: str = "value", alias: str = "value") -> DataFrame:
    return lines.select(F.explode(split_space(value)).alias(alias))


def totals_writer(store: CountTable, writer: str, show: int = 20) -> Callable[[DataFrame, int], None]:
    def write(table: DataFrame, batch_id: int) -> None:
        table = table.persist()
        try:
            store.upsert_replace(table, writer, batch_id)
            if show:
                print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
                table.orderBy(F.desc("count"), F.asc(store.key)).show(show, truncate=False)
        finally:
            table.unpersist()

    return write


def start_word_totals(
    lines: DataFrame,
    store: CountTable,
    checkpoint: str,
    trigger: dict | None = None,
    show: int = 20,
    rocksdb: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running ``(value, count)`` totals of space-split tokens, whole table every trigger."""
    if rocksdb:
        use_rocksdb_state(lines.sparkSession)
    totals = space_tokens(lines).groupBy("value").count()
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(totals_writer(store, writer_id(checkpoint), show))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or WORD_TRIGGER))
    )
    return start_stateful(writer, lines.sparkSession, state_partitions)


def batch_counts_writer(table: CountTable, writer: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert_add(space_tokens(batch, alias=table.key).groupBy(table.key).count(), writer, batch_id)

    return write


def start_word_batches(
    lines: DataFrame, table: CountTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Counts of the space-split tokens of each micro-batch, added into ``table``."""
    return (
        lines.writeStream.foreachBatch(batch_counts_writer(table, writer_id(checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or WORD_TRIGGER))
        .start()
    )


def start_console_preview(
    df: DataFrame, rows: int = 10, mode: str = "append", trigger: dict | None = None, checkpoint: str | None = None
) -> StreamingQuery:
    """Print the leading rows of every micro-batch of a stream, as the jobs log them."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false").outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or WORD_TRIGGER)).start()
