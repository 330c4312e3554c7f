"""Bursts: the minutes in which a topic was searched far more than usual.

In every minute a topic is either calm, with its usual share p of all views, or bursting, with ``LIFT`` times that share.  The
views seen in a minute make one state likelier than the other, and each start of a burst costs the logarithm of the number
of minutes, so that single lucky minutes don't count.  Of all ways through the minutes, the cheapest one is taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A bursting topic's share of the views, as a multiple of its usual share.
LIFT = 5
_RUNS = "array<struct<first: bigint, last: bigint, views: bigint>>"


def burst_runs(
    places: Sequence[int], views: Sequence[int], before: Sequence[int], lines: Sequence[int], share: float, start_cost: float
) -> list[tuple[int, int, int]]:
    """(first, last, views) of a topic's bursts, from the minutes that hold it, in order.

    ``places`` numbers these minutes among all minutes, ``lines`` counts all views in them and ``before`` all views of earlier minutes.
    A minute without the topic always favours calm, so no burst starts or ends there; what such minutes between
    two others cost follows from their lines alone.
    """
    miss = math.log((1 - LIFT * share) / (1 - share))
    # Savings against staying calm throughout, less bursting minutes second, then the runs as a linked list.
    calm: tuple = (0.0, 0, None)
    burst: tuple | None = None
    for i, place in enumerate(places):
        gain = views[i] * math.log(LIFT) + (lines[i] - views[i]) * miss
        fresh = (calm[0] - start_cost + gain, calm[1] - 1, (place, place, views[i], calm[2]))
        if burst is not None:
            between = (before[i] - before[i - 1] - lines[i - 1]) * miss
            first, _, seen, rest = burst[2]
            longer = (burst[0] + between + gain, burst[1] - (place - places[i - 1]), (first, place, seen + views[i], rest))
            fresh = max(fresh, longer, key=lambda way: way[:2])
        burst = fresh
        calm = max(calm, burst, key=lambda way: way[:2])
    runs, link = [], calm[2]
    while link is not None:
        runs.append(link[:3])
        link = link[3]
    return runs[::-1]


def topic_bursts(views: DataFrame) -> DataFrame:
    """``(name, start_day, start_minute, end_day, end_minute, views)`` from one row ``(name, day, minute)`` per view.

    Topics with a fifth of all views or more have no bursts.  Views are summed per topic and minute first, so a topic's series
    is as long as the time that the log covers, however often it was searched.
    """
    counted = views.groupBy("name", "day", "minute").agg(F.count(F.lit(1)).alias("views"))
    # One row per minute of the log: small enough to be numbered in one task.
    by_time = Window.orderBy("day", "minute")
    minutes = counted.groupBy("day", "minute").agg(F.sum("views").alias("lines"))
    minutes = minutes.select(
        "day",
        "minute",
        "lines",
        F.row_number().over(by_time).cast("bigint").alias("place"),
        (F.sum("lines").over(by_time) - F.col("lines")).alias("before"),
    )
    size = minutes.agg(F.count(F.lit(1)).alias("minutes"), F.sum("lines").alias("total")).first()
    minute_count, total = size["minutes"], size["total"] or 0
    start_cost = math.log(minute_count) if minute_count else 0.0

    # A burst saves at most log(LIFT) per view, so topics with too few views to pay for a start have none.
    enough = (F.col("all_views") * math.log(LIFT) >= start_cost) & (F.col("all_views") * LIFT < total)
    topics = counted.groupBy("name").agg(F.sum("views").alias("all_views")).where(enough)
    series = (
        counted.join(topics, "name")
        .join(minutes, ["day", "minute"])
        .groupBy("name", "all_views")
        .agg(F.sort_array(F.collect_list(F.struct("place", "views", "before", "lines"))).alias("series"))
    )

    @F.pandas_udf(_RUNS)
    def runs(place: pd.Series, seen: pd.Series, before: pd.Series, lines: pd.Series, all_views: pd.Series) -> pd.Series:
        found = [
            burst_runs(p.tolist(), v.tolist(), b.tolist(), n.tolist(), own / total, start_cost)
            for p, v, b, n, own in zip(place, seen, before, lines, all_views, strict=True)
        ]
        return pd.Series([[dict(zip(("first", "last", "views"), run, strict=True)) for run in each] for each in found])

    columns = [F.col(f"series.{c}") for c in ("place", "views", "before", "lines")]
    bursts = series.select("name", F.explode(runs(*columns, "all_views")).alias("run")).select("name", "run.*")
    starts = minutes.select(F.col("place").alias("first"), F.col("day").alias("start_day"), F.col("minute").alias("start_minute"))
    ends = minutes.select(F.col("place").alias("last"), F.col("day").alias("end_day"), F.col("minute").alias("end_minute"))
    return (
        bursts.join(starts, "first")
        .join(ends, "last")
        .select("name", "start_day", "start_minute", "end_day", "end_minute", "views")
    )
