"""Live search sessions from the message queue.

A session is a run of one user's clicks without a pause of more than half an hour.  Clicks may arrive late, and one
may join two sessions into one.  Every micro-batch first sums its clicks into partial sessions where they were read, so a
crawler's clicks don't travel one by one.  The state of a user holds only sessions that a click in time can still
change; older ones are written a last time as closed and forgotten.

The stream appends what it knows of each user it heard from; ``read_sessions`` takes the latest word on each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktally.operators.parse import parse_log
from clicktally.sources.queue import decode_messages
from clicktally.streaming.counts import start_stateful, use_rocksdb_state

#: Longest pause within a session, in microseconds.
PAUSE = 1_800_000_000
_PARTS = "uid STRING, latest TIMESTAMP, first BIGINT, last BIGINT, clicks BIGINT"
_NEWS = "uid STRING, at BIGINT, first BIGINT, last BIGINT, clicks BIGINT, closed BOOLEAN"
_STATE = "first ARRAY<BIGINT>, last ARRAY<BIGINT>, clicks ARRAY<BIGINT>"

Session = tuple[int, int, int]


def joined(parts: Iterable[Session]) -> list[Session]:
    """Partial sessions (first, last, clicks) of one user, joined where no long pause lies between them."""
    sessions: list[Session] = []
    for first, last, clicks in sorted(parts):
        if sessions and first - sessions[-1][1] <= PAUSE:
            start, end, n = sessions[-1]
            sessions[-1] = (start, max(end, last), n + clicks)
        else:
            sessions.append((first, last, clicks))
    return sessions


def _partial_sessions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = batch.sort_values(["uid", "micros"])
        fresh = (rows["uid"] != rows["uid"].shift()) | (rows["micros"].diff() > PAUSE)
        parts = rows.groupby(fresh.cumsum()).agg(
            uid=("uid", "first"), latest=("timestamp", "max"), first=("micros", "min"), last=("micros", "max"), clicks=("micros", "size")
        )
        yield parts


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = list(zip(*state.get, strict=True)) if state.exists else []
    for frame in frames:
        known = joined([*known, *zip(frame["first"].tolist(), frame["last"].tolist(), frame["clicks"].tolist(), strict=True)])
    watermark = state.getCurrentWatermarkMs()
    closed = [last + PAUSE < watermark * 1000 for _, last, _ in known]
    still_open = [session for session, done in zip(known, closed, strict=True) if not done]
    if still_open:
        state.update(tuple(list(column) for column in zip(*still_open, strict=True)))
        # A timeout must lie after the watermark.
        state.setTimeoutTimestamp(max((min(last for _, last, _ in still_open) + PAUSE) // 1000 + 1, watermark + 1))
    else:
        state.remove()
    news = pd.DataFrame(known, columns=["first", "last", "clicks"])
    yield news.assign(uid=key[0], at=state.getCurrentProcessingTimeMs(), closed=closed)


def start_user_sessions(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    late: str = "24 hours",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the sessions of all users current in ``folder``, every two seconds by default.

    Clicks older than ``late``, measured from the newest one read before them, may be left out.  Records without a user
    belong to no session.  Restarted from its checkpoint, the stream continues the sessions that were open.
    """
    use_rocksdb_state(records.sparkSession)
    clicks = parse_log(decode_messages(records, keep=("timestamp",)), keep=["timestamp"]).where(~F.col("uid").isin("", "-"))
    clicks = clicks.select("uid", "timestamp", F.unix_micros("timestamp").alias("micros"))
    parts = clicks.mapInPandas(_partial_sessions, _PARTS).withWatermark("latest", late)
    news = parts.groupBy("uid").applyInPandasWithState(_update, _NEWS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    stream = news.writeStream.format("parquet").outputMode("append").option("path", folder)
    stream = stream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"}))
    return start_stateful(stream, records.sparkSession, state_partitions)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """``(uid, start_time, end_time, clicks)`` of every session, closed or still open, as last written."""
    news = spark.read.schema(_NEWS).parquet(folder)
    newest = F.max("at").over(Window.partitionBy("uid"))
    sessions = news.withColumn("newest", newest).where("closed or at = newest")
    return sessions.select(
        "uid", F.timestamp_micros("first").alias("start_time"), F.timestamp_micros("last").alias("end_time"), "clicks"
    )
