"""Live ranking: the most viewed topics of each hour, next to their views an hour earlier.

The views of every hour and topic are kept in a count table, to which each micro-batch adds its own.  The stream
itself holds no state, so a record counts however late it comes, and a batch replayed after a restart counts once.
Only the hours that a micro-batch touched are ranked again, and the hour after each, whose earlier views it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions.fields import strip_brackets
from clicktally.operators.parse import parse_log
from clicktally.sinks.count_table import CountTable
from clicktally.streaming.counts import TOTALS_TRIGGER, writer_id

HOUR = 3600
#: Key columns of the count table: the hour's epoch seconds and the topic.
HOUR_TOPIC = {"hour": "BIGINT", "name": "STRING"}


def hour_topic_counts(lines: DataFrame, time: str = "timestamp") -> DataFrame:
    """``(hour, name, count)``: views per UTC hour, in epoch seconds, and topic of the valid lines."""
    seconds = F.unix_seconds(time)
    log = parse_log(lines, keep=[time]).where(F.col(time).isNotNull())
    return log.groupBy((seconds - F.pmod(seconds, F.lit(HOUR))).alias("hour"), strip_brackets("keywords").alias("name")).count()


def hourly_ranking(views: DataFrame, n: int = 10) -> DataFrame:
    """``(hour_start, rank, name, count, previous_count)`` of the ``n`` most viewed topics of each hour.

    Ties are ranked by name; ``previous_count`` is 0 for a topic without views in the hour before.
    """
    order = Window.partitionBy("hour").orderBy(F.desc("count"), "name")
    top = views.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    before = views.select((F.col("hour") + HOUR).alias("hour"), "name", F.col("count").alias("previous_count"))
    return top.join(before, ["hour", "name"], "left").select(
        F.timestamp_seconds("hour").alias("hour_start"),
        F.col("rank").cast("bigint").alias("rank"),
        "name",
        "count",
        F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
    )


def start_hourly_ranking(
    lines: DataFrame,
    table: CountTable,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None],
    n: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add each micro-batch's views to ``table`` and hand the changed rankings to ``publish``, every two seconds by default.

    ``lines`` has the columns ``value`` and ``timestamp``; ``table`` has the keys ``HOUR_TOPIC``.  ``publish`` gets the
    whole ranking of every hour that may have changed, and the batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        views = hour_topic_counts(batch).persist()
        try:
            table.upsert_add(views, writer_id(checkpoint), batch_id)
            touched = [row["hour"] for row in views.select("hour").distinct().collect()]
        finally:
            views.unpersist()
        changed = {hour + later for hour in touched for later in (0, HOUR)}
        needed = changed | {hour - HOUR for hour in changed}
        ranking = hourly_ranking(table.read().where(F.col("hour").isin(needed)), n)
        publish(ranking.where(F.unix_seconds("hour_start").isin(changed)), batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or TOTALS_TRIGGER)).start()
