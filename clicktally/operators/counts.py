"""View counts per topic and per time value, and the dashboard's rankings.

Counting is a hash aggregate with map-side partial aggregation, so a hot topic
(one search term can be a tenth of all clicks) collapses to one row per map
task before the shuffle and needs no salting.  Rankings are top-k
(``TakeOrderedAndProject``), never a full sort.  Ties are broken by key in
UTF-8 byte order, which is Spark's default string order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.fields import strip_brackets


def topic_counts(log: DataFrame, clean: bool = True) -> DataFrame:
    """Views per topic: ``(name, count)``.

    With ``clean`` the brackets are removed before grouping, so ``[a]`` and
    ``a`` are one topic; without it the raw ``keywords`` field is the key.
    """
    name = strip_brackets("keywords") if clean else F.col("keywords")
    return log.select(name.alias("name")).groupBy("name").count()


def period_counts(log: DataFrame) -> DataFrame:
    """Views per raw ``logtime`` string: ``(logtime, count)``."""
    return log.select("logtime").groupBy("logtime").count()


def topic_and_period_counts(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both counts from one scan and one shuffle: ``(kind, key, count)``.

    Each record is expanded into a ``topic`` row and a ``period`` row and a
    single aggregate counts both.  Columns named in ``by`` are counted apart and come first.
    """
    return (
        log.select(*by, strip_brackets("keywords").alias("topic"), F.col("logtime").alias("period"))
        .unpivot(list(by), ["topic", "period"], "kind", "key")
        .groupBy(*by, "kind", "key")
        .count()
    )


def exposure_total(topics: DataFrame, count: str = "count") -> DataFrame:
    """Total stored views and number of stored keys: ``(newssum, topics)``."""
    return topics.agg(
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("newssum"),
        F.count(F.lit(1)).alias("topics"),
    )


def top_keys(counts: DataFrame, key: str, n: int = 10, count: str = "count") -> DataFrame:
    """The ``n`` rows with the highest count, ties by key; rows in rank order."""
    return counts.select(key, count).orderBy(F.desc(count), F.asc(key)).limit(n)


def top_topics(topics: DataFrame, n: int = 10) -> DataFrame:
    return top_keys(topics, "name", n)


def top_periods(periods: DataFrame, n: int = 10) -> DataFrame:
    return top_keys(periods, "logtime", n)


def _ranked_array(counts: DataFrame, key: str, n: int) -> DataFrame:
    """One row holding the top ``n`` ``(key, count)`` structs, in rank order."""

    def before(a: Column, b: Column) -> Column:
        return (
            F.when(a["c"] > b["c"], -1)
            .when(a["c"] < b["c"], 1)
            .when(a["k"] < b["k"], -1)
            .when(a["k"] > b["k"], 1)
            .otherwise(0)
        )

    top = top_keys(counts, key, n)
    return top.agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(key).alias("k"), F.col("count").alias("c"))), before
        ).alias("ranked")
    )


def dashboard_snapshot(topics: DataFrame, periods: DataFrame, n: int = 10) -> DataFrame:
    """The one-row dashboard payload.

    ``name``/``newscount`` are the top ``n`` topics and their counts,
    ``newssum`` the total stored views, ``logtime``/``periodcount`` the top
    ``n`` time values.  Paired arrays stay aligned; empty tables give empty
    arrays and 0.  The parts are small one-row aggregates combined by a union
    and a final aggregate, so no part is joined against another.
    """
    t = _ranked_array(topics, "name", n).select(
        F.col("ranked").alias("t"), F.lit(None).cast("bigint").alias("s"), F.lit(None).alias("p")
    )
    s = exposure_total(topics).select(
        F.lit(None).alias("t"), F.col("newssum").alias("s"), F.lit(None).alias("p")
    )
    p = _ranked_array(periods, "logtime", n).select(
        F.lit(None).alias("t"), F.lit(None).cast("bigint").alias("s"), F.col("ranked").alias("p")
    )
    parts = t.unionByName(s, allowMissingColumns=False).unionByName(p)
    one = parts.agg(
        F.first("t", ignorenulls=True).alias("t"),
        F.first("s", ignorenulls=True).alias("s"),
        F.first("p", ignorenulls=True).alias("p"),
    )
    return one.select(
        F.transform("t", lambda x: x["k"]).alias("name"),
        F.transform("t", lambda x: x["c"]).alias("newscount"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("newssum"),
        F.transform("p", lambda x: x["k"]).alias("logtime"),
        F.transform("p", lambda x: x["c"]).alias("periodcount"),
    )


def payload_json(payload: DataFrame) -> DataFrame:
    """The payload row as one JSON object in column ``json``."""
    return payload.select(F.to_json(F.struct(*payload.columns)).alias("json"))


PAYLOAD_SCHEMA = (
    "name ARRAY<STRING>, newscount ARRAY<BIGINT>, newssum BIGINT, "
    "logtime ARRAY<STRING>, periodcount ARRAY<BIGINT>"
)


def tagged_counts(target: str, table: DataFrame, key: str) -> DataFrame:
    """A count table as ``(target, key, count)`` rows."""
    return table.select(F.lit(target).alias("target"), F.col(key).alias("key"), F.col("count"))


def read_counts(newscount: DataFrame, periodcount: DataFrame) -> DataFrame:
    """Both count tables as stored, one ``(target, key, count)`` row per stored row."""
    return tagged_counts("newscount", newscount, "name").unionByName(
        tagged_counts("periodcount", periodcount, "logtime")
    )
