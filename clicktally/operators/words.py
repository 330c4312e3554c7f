"""Word counts over text lines with the three tokenizers.

Counting explodes tokens and runs a hash aggregate; the partial aggregate
before the shuffle is the combiner.  ``words_by_frequency`` numbers every
distinct word without funnelling them through one task: the counts are
range-partitioned by the ranking order, and each word's rank is its position
inside its partition plus the sizes of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.tokens import tokenizer

# Rows within one partition are numbered by monotonically_increasing_id,
# whose low 33 bits are the position inside the partition.
_POSITION_BITS = 33


def tokens(lines: DataFrame, how: str = "whitespace", value: str = "value", keep=("line_id",)) -> DataFrame:
    """Each line with its token array."""
    return lines.select(*keep, tokenizer(how)(value).alias("tokens"))


def word_pairs(lines: DataFrame, how: str = "whitespace", value: str = "value") -> DataFrame:
    """One ``(word, 1)`` row per token occurrence, not aggregated."""
    return lines.select(F.explode(tokenizer(how)(value)).alias("word"), F.lit(1).cast("bigint").alias("count"))


def word_count(lines: DataFrame, how: str = "whitespace", value: str = "value") -> DataFrame:
    """Occurrences per distinct token: ``(word, count)``; case-sensitive."""
    return lines.select(F.explode(tokenizer(how)(value)).alias("word")).groupBy("word").count()


def word_count_nonempty(lines: DataFrame, value: str = "value") -> DataFrame:
    """Frequencies of non-empty tokens split at space, tab, LF, CR and FF."""
    return word_count(lines, "nonempty", value)


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word; rows in rank order."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_words_sql(counts: DataFrame, k: int, view: str = "word_counts") -> DataFrame:
    """``top_words`` through a named view and a SQL ``LIMIT``."""
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(
        f"SELECT word, count FROM {view} ORDER BY count DESC, word ASC LIMIT {int(k)}"
    )


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """Every word with its 1-based rank by count descending, then word: ``(rank, word, count)``.

    The sorted counts are checkpointed so that partition ids and positions
    are fixed; a per-partition size table (one row per partition) gives each
    partition's offset.
    """
    spark = counts.sparkSession
    from clicktally.session import shared_root

    shared_root(spark)
    ordered = (
        counts.select("word", "count")
        .orderBy(F.desc("count"), F.asc("word"))
        .select(
            "word",
            "count",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("pos"),
        )
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition, so this window over all rows is as small as the
    # partition count, and so is the broadcast below.
    offsets = sizes.select(
        "part",
        (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    ).fillna(0, subset=["before"])
    local = F.col("pos") - F.shiftleft(F.col("part").cast("bigint"), _POSITION_BITS)
    # The broadcast join keeps the checkpointed partitions and their order, so
    # rows come out in rank order without another sort.
    return ordered.join(F.broadcast(offsets), "part").select(
        (F.col("before") + local + 1).alias("rank"), "word", "count"
    )
