"""Completions for the search box: the most viewed topics that begin with what was typed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def topic_completions(counts: DataFrame, n: int = 10) -> DataFrame:
    """``(prefix, rank, name, count)``: for every prefix of a topic, its ``n`` most viewed topics.

    Prefixes are cut at code points and compare exactly; ties go to the smaller name.  Every task keeps only the best ``n``
    topics of a prefix before the shuffle, so a single letter that begins a third of all topics costs no more than others.
    """
    lengths = F.sequence(F.lit(1), F.char_length("name"))
    typed = counts.where("name <> ''").select("name", "count", F.explode(lengths).alias("length"))
    typed = typed.select(F.expr("substring(name, 1, length)").alias("prefix"), "name", "count")
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("count"), "name"))
    best = typed.withColumn("rank", rank).where(F.col("rank") <= n)
    return best.select("prefix", F.col("rank").cast("bigint").alias("rank"), "name", "count")
