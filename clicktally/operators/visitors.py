"""Users over any range of hours, from stored summaries.

A HyperLogLog sketch per hour of the day takes a few kilobytes, however many users it has seen, and the union of two
sketches is the sketch of both.  Each load adds its own sketches; a range of hours is answered by merging the sketches
of its hours, so a user active in several hours or loads counts once, and a load that is added twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2**13 registers of a byte: a standard error of about 1.1%.
_REGISTERS = 13
_SCHEMA = "hour INT, users BINARY"


def store_hour_sketches(visits: DataFrame, folder: str) -> None:
    """Add one load's visits ``(hour, uid)`` to the summaries below ``folder``."""
    sketches = visits.where("hour IS NOT NULL").groupBy("hour").agg(F.hll_sketch_agg("uid", _REGISTERS).alias("users"))
    sketches.write.mode("errorifexists").parquet(f"{folder}/load={uuid.uuid4().hex}")


def users_in_hour_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """``(first_hour, last_hour, users_estimate)`` of all 300 ranges within a day, both hours included."""
    hours = spark.read.schema(_SCHEMA).parquet(folder).groupBy("hour").agg(F.hll_union_agg("users").alias("users"))
    first = spark.range(24).select(F.col("id").cast("int").alias("first_hour"))
    ranges = first.select("first_hour", F.explode(F.sequence("first_hour", F.lit(23))).alias("last_hour"))
    # At most 24 sketches meet 300 ranges.
    met = ranges.join(F.broadcast(hours), F.col("hour").between(F.col("first_hour"), F.col("last_hour")), "left")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return met.groupBy("first_hour", "last_hour").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("users_estimate"))
