"""Streaming jobs that keep the two count tables current.

Two designs exist, and each must be paired with its own merge:

* **Deltas** (``start_delta_counts``): every micro-batch is counted on its own
  and *added* into both tables.  Spark keeps no state; the tables do.  Each
  write carries the query's writer id and the micro-batch id, and the store
  skips a batch it already holds, so a batch replayed after a restart is not
  added twice.
* **Running totals** (``start_running_totals``): two update-mode aggregations
  keep totals in checkpointed state, and each trigger *replaces* the changed
  keys in its table.  Replacing is idempotent, so a replayed batch rewrites the
  same values.

Adding running totals, or replacing with deltas, gives wrong counts without
any error, so each job wires its own merge.  The same parse and counts serve
batch and streaming input.  Both jobs take a stream of text lines in column
``value`` -- from ``decode_messages`` over the queue source, from a socket, or
from replayed files.
"""

from __future__ import annotations

import time

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators import counts as count_ops
from clicktally.operators.parse import parse_log
from clicktally.sinks.count_table import CountTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_HDFS_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"

DELTA_TRIGGER = {"processingTime": "1 second"}
TOTALS_TRIGGER = {"processingTime": "2 seconds"}


def writer_id(checkpoint: str) -> str:
    """The writer id of a query: its checkpoint folder, whose batch ids it continues."""
    return "stream:" + checkpoint.rstrip("/")


def delta_writer(
    topics: CountTable | None,
    periods: CountTable | None,
    writer: str,
    on_batch: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding one micro-batch's counts into the tables.

    ``on_batch`` is called with the batch id once the tables hold the batch
    (for metrics or alerts); if it raises, the batch is not committed and is
    replayed on restart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = count_ops.topic_and_period_counts(parse_log(batch, keep=[])).persist()
        try:
            for store, kind in ((topics, "topic"), (periods, "period")):
                if store is not None:
                    delta = counts.where(F.col("kind") == kind).select(F.col("key").alias(store.key), "count")
                    store.upsert_add(delta, writer, batch_id)
        finally:
            counts.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    return write


def start_delta_counts(
    lines: DataFrame,
    topics: CountTable | None,
    periods: CountTable | None,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Count each micro-batch of click lines and add it into the tables (every second by default).

    Pass None for a table to feed only the other one.
    """
    writer = lines.writeStream.foreachBatch(delta_writer(topics, periods, writer_id(checkpoint), on_batch))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DELTA_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def replace_writer(
    store: CountTable, writer: str, on_batch: Callable[[int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the changed keys of one table."""

    def write(changed: DataFrame, batch_id: int) -> None:
        store.upsert_replace(changed, writer, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    return write


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself.

    Running totals hold one entry per distinct key and never evict, so state
    must be able to outgrow executor memory.  The provider is fixed when a
    query's checkpoint is created.
    """
    current = spark.conf.get(_STATE_PROVIDER_KEY, None)
    if current is None or current.endswith(_HDFS_PROVIDER_SUFFIX):
        spark.conf.set(_STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def start_stateful(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query, fixing its number of state partitions if asked.

    The count is taken from the session when the query's checkpoint is
    created and kept for the life of the checkpoint, so it is set only for the
    start and the session's own setting is restored afterwards.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_running_totals(
    lines: DataFrame,
    topics: CountTable | None,
    periods: CountTable | None,
    checkpoint_root: str,
    trigger: dict | None = None,
    rocksdb: bool = True,
    on_batch: Callable[[str, int], None] | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep running topic and logtime totals and replace changed keys in each table.

    One update-mode query per table, each with its own checkpoint under
    ``checkpoint_root``; pass None to skip a table.  ``on_batch`` is called
    with ``("topics" | "periods", batch_id)`` after each table write.
    ``state_partitions`` fixes how many partitions hold the totals (default:
    the session's shuffle partitions when the checkpoint is created).
    """
    if rocksdb:
        use_rocksdb_state(lines.sparkSession)
    log = parse_log(lines, keep=[])
    queries = []
    for store, totals, sub in (
        (topics, count_ops.topic_counts(log) if topics is not None else None, "topics"),
        (periods, count_ops.period_counts(log) if periods is not None else None, "periods"),
    ):
        if store is None:
            continue
        checkpoint = f"{checkpoint_root.rstrip('/')}/{sub}"
        writer = (
            totals.writeStream.outputMode("update")
            .foreachBatch(replace_writer(store, writer_id(checkpoint), _bind(on_batch, sub)))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or TOTALS_TRIGGER))
        )
        queries.append(start_stateful(writer, lines.sparkSession, state_partitions))
    return queries


def _bind(hook: Callable[[str, int], None] | None, table: str) -> Callable[[int], None] | None:
    if hook is None:
        return None
    return lambda batch_id: hook(table, batch_id)


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query to end.  If one fails, the others are stopped and its error is raised."""
    until = None if timeout is None else time.monotonic() + timeout
    while True:
        running = [q for q in queries if q.isActive]
        failure = next((q.exception() for q in queries if q not in running and q.exception()), None)
        if failure is not None:
            for q in running:
                q.stop()
            raise failure
        if not running or until is not None and time.monotonic() >= until:
            return
        running[0].awaitTermination(0.5)


def start_log_pipeline(
    lines: DataFrame,
    topics: CountTable | None,
    periods: CountTable | None,
    checkpoint: str,
    mode: str = "deltas",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Feed both count tables from one stream of click lines until stopped.

    ``mode="deltas"`` adds per-batch counts (every second by default);
    ``mode="totals"`` keeps running totals and replaces changed keys (every
    two seconds by default).  The merge always matches the mode.
    """
    if mode == "deltas":
        return [start_delta_counts(lines, topics, periods, checkpoint, trigger)]
    if mode == "totals":
        return start_running_totals(lines, topics, periods, checkpoint, trigger, state_partitions=state_partitions)
    raise ValueError("mode must be 'deltas' or 'totals'")


def stream_topic_deltas(lines: DataFrame, target: CountTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch's topic counts into the topic table."""
    return start_delta_counts(lines, target, None, checkpoint, trigger)


def stream_period_deltas(lines: DataFrame, target: CountTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch's logtime counts into the period table."""
    return start_delta_counts(lines, None, target, checkpoint, trigger)


def stream_topic_totals(
    lines: DataFrame, target: CountTable, checkpoint_root: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep running topic totals and replace the changed topics in the topic table."""
    return start_running_totals(lines, target, None, checkpoint_root, trigger, state_partitions=state_partitions)[0]


def stream_period_totals(
    lines: DataFrame, target: CountTable, checkpoint_root: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep running logtime totals and replace the changed logtimes in the period table."""
    return start_running_totals(lines, None, target, checkpoint_root, trigger, state_partitions=state_partitions)[0]
