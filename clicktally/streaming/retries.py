"""Views per topic from the message queue, with producer retries counted once.

A producer that gets no answer sends its record again, with the same time, key and value but a new offset.  Records are
remembered for as long as retries may come, by the watermark of their own time, so the state stays bounded.  First
sendings and all records are counted by a query each; the difference is the retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.counts import topic_counts
from clicktally.operators.parse import parse_log
from clicktally.sinks.count_table import CountTable
from clicktally.sources.queue import decode_messages
from clicktally.streaming.counts import DELTA_TRIGGER, start_delta_counts, start_stateful, use_rocksdb_state, writer_id

#: What a record and its retries have in common.
RECORD = ["topic", "partition", "timestamp", "key", "value"]


def start_counts_without_retries(
    records: DataFrame,
    clicks: CountTable,
    received: CountTable,
    checkpoint: str,
    memory: str = "24 hours",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Add each micro-batch's topics into both tables: first sendings into ``clicks``, all records into ``received``.

    A record older than ``memory``, measured from the newest one read before it, can't be told from a retry and counts
    as one.  The state continues from the checkpoint, so a retry read after a restart isn't counted again.
    """
    use_rocksdb_state(records.sparkSession)
    first = records.select(*RECORD).withWatermark("timestamp", memory).dropDuplicates(RECORD)
    writer = writer_id(f"{checkpoint}/clicks")

    def write(batch: DataFrame, batch_id: int) -> None:
        clicks.upsert_add(topic_counts(parse_log(decode_messages(batch), keep=[])), writer, batch_id)

    stream = first.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/clicks")
    return [
        start_stateful(stream.trigger(**(trigger or DELTA_TRIGGER)), records.sparkSession, state_partitions),
        start_delta_counts(decode_messages(records), received, None, f"{checkpoint}/received", trigger),
    ]


def counts_without_retries(clicks: CountTable, received: CountTable) -> DataFrame:
    """``(name, count, retries)``: the clicks of each topic, and how often its records were sent again."""
    count = F.coalesce("first", F.lit(0)).cast("bigint")
    once = clicks.read().withColumnRenamed("count", "first")
    return received.read().join(once, "name", "left").select("name", count.alias("count"), (F.col("count") - count).alias("retries"))
