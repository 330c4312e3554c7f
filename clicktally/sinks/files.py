"""File sinks: word-count text, the cell archive, JSON payloads and previews.

Every writer uses ``errorifexists``: an output folder is written once, by one
job, and Spark's commit protocol makes it appear whole or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.fields import LOG_COLUMNS
from clicktally.operators.cells import to_cells


def pair_lines(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``(word,count)`` text lines."""
    return counts.select(F.format_string("(%s,%d)", F.col(word), F.col(count)).alias("value"))


def tab_lines(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``word<TAB>count`` text lines."""
    return counts.select(F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value"))


def write_pair_text(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` lines in no particular order; fails if ``path`` exists."""
    pair_lines(counts).write.mode("errorifexists").text(path)


def write_tab_text(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``word<TAB>count`` lines sorted by word across the part files.

    The sort range-partitions by word, so part files taken in name order and
    read line by line give the words in ascending order.
    """
    ordered = counts.orderBy(F.asc(word))
    tab_lines(ordered, word, count).write.mode("errorifexists").text(path)


def write_cells(
    events: DataFrame, path: str, columns: Sequence[str] = LOG_COLUMNS, family: str = "log", order: str = "global"
) -> None:
    """Write the cells of events ``(row_key, f)``, ordered by row key, then qualifier.

    Events are put in order whole and turned into cells after that, so that
    one row per event is shuffled and not one per cell.

    ``order="global"``: range partitioning on the unique row key, so part
    files taken in name order hold ascending key ranges and even a very
    active user is spread over many files.  Spark samples the input to find
    the ranges, which runs the upstream scan once more.  ``order="file"``:
    hash partitioning on the row key, each file sorted on its own, with no
    sampling pass -- for archives read by key lookups or whole-table scans.
    """
    if order == "global":
        spread = events.repartitionByRange("row_key")
    elif order == "file":
        spread = events.repartition("row_key")
    else:
        raise ValueError("order must be 'global' or 'file'")
    to_cells(spread.sortWithinPartitions("row_key"), columns, family).write.mode("errorifexists").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a small result (such as the one-row payload) as JSON Lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def preview(df: DataFrame, n: int = 20, title: str | None = None, schema: bool = True) -> DataFrame:
    """Print a DataFrame's schema and first ``n`` rows, as the jobs log them.

    Returns the same first rows as a DataFrame.
    """
    if title:
        print(f"== {title}")
    if schema:
        df.printSchema()
    head = df.limit(n)
    head.show(n, truncate=False)
    return head
