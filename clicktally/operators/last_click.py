"""What a user last clicked before a given time: an as-of join that doesn't gather busy users in one task.

Clicks are kept to the second, so a user has at most one last click per second.  Looking back happens over distinct seconds
only, in rows of a user and a number; topics and pages are joined to the second that was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_click(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """``events`` with ``last_name``, ``last_url`` and ``last_time`` of the same user's latest click before ``timestamp``.

    ``clicks`` has ``(uid, second, line_id, name, url)``, with seconds since 1970; of several clicks in a second the highest
    ``line_id`` counts.  Events without an earlier click, or without a user, keep nulls; each event stays one row.
    """
    latest = clicks.groupBy("uid", "second").agg(F.max(F.struct("line_id", "name", "url")).alias("click"))
    # The last full second that lies before the event.
    asked = F.floor((F.unix_micros("timestamp") - 1) / 1_000_000)
    asked = F.when(~F.col("uid").isin("", "-"), asked).cast("bigint")
    events = events.withColumn("asked", asked)
    none = F.lit(None).cast("bigint")
    seconds = (
        latest.select("uid", "second", F.col("second").alias("clicked"))
        .unionAll(events.where("asked is not null").select("uid", "asked", none))
        .groupBy("uid", "second")
        .agg(F.max("clicked").alias("clicked"))
    )
    back = F.last("clicked", ignorenulls=True).over(Window.partitionBy("uid").orderBy("second"))
    found = seconds.select("uid", F.col("second").alias("asked"), back.alias("second")).where("second is not null")
    last = found.join(latest, ["uid", "second"]).select(
        "uid",
        "asked",
        F.col("click.name").alias("last_name"),
        F.col("click.url").alias("last_url"),
        F.timestamp_seconds("second").alias("last_time"),
    )
    return events.join(last, ["uid", "asked"], "left").drop("asked")
