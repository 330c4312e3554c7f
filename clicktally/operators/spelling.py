"""Misspelt topics, each with the far more common topic that was meant.

Two texts within ``d`` edits share a piece: cut one of them into ``d + 1`` pieces, and at least one piece stands
unchanged in the other, at most ``d`` characters away from its place.  So each rare topic brings its pieces, each topic that
may have been meant brings its own text at the places where such pieces would be, and only pairs with a piece in
common are compared.  The number of rows per topic doesn't depend on its length, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A topic was probably meant if it is searched so many times more often.
TIMES_MORE = 5
#: Most edits, and characters of the misspelt topic for each edit.
EDITS, LENGTH_PER_EDIT = 2, 4


def _cut(length: Column, edits: int, piece: Column) -> Column:
    """Where a piece starts in a text of this length cut into ``edits + 1`` nearly equal pieces, from 0 on."""
    return F.floor(length * piece / (edits + 1)).cast("int")


def suggestions(topics: DataFrame) -> DataFrame:
    """``(name, count, suggestion, suggestion_count, distance)`` of every probably misspelt topic.

    ``topics`` has distinct names with their counts.  The nearest topic is suggested, of several the most common one, then
    the first by name.
    """
    topics = topics.select("name", "count", F.char_length("name").alias("length"))
    found = None
    for edits in range(1, EDITS + 1):
        piece = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")
        # Short topics are allowed fewer edits, so they are cut into fewer and longer pieces.
        longest = F.lit(2**31 - 1) if edits == EDITS else F.lit((edits + 1) * LENGTH_PER_EDIT - 1)
        rare = topics.where(F.col("length").between(F.lit(edits * LENGTH_PER_EDIT), longest)).select("*", piece)
        start, end = _cut(F.col("length"), edits, F.col("piece")), _cut(F.col("length"), edits, F.col("piece") + 1)
        rare = rare.select("name", "count", "length", "piece", F.substring("name", start + 1, end - start).alias("text"))
        # What the rare topic's length may be, and where its piece would be then.
        lengths = F.explode(F.sequence(F.col("length") - edits, F.col("length") + edits)).alias("other_length")
        common = topics.where(F.col("count") >= TIMES_MORE).select("name", "count", lengths)
        common = common.where(F.col("other_length").between(F.lit(edits * LENGTH_PER_EDIT), longest)).select("*", piece)
        start, end = (_cut(F.col("other_length"), edits, F.col("piece") + i) for i in (0, 1))
        places = F.explode(F.sequence(F.greatest(start - edits, F.lit(0)), start + edits))
        common = common.select("*", (end - start).alias("size"), places.alias("place"))
        common = common.select(
            F.col("name").alias("suggestion"),
            F.col("count").alias("suggestion_count"),
            F.col("other_length").alias("length"),
            "piece",
            F.substring("name", F.col("place") + 1, F.col("size")).alias("text"),
        ).distinct()
        pairs = rare.join(common, ["length", "piece", "text"]).where(F.col("suggestion_count") >= TIMES_MORE * F.col("count"))
        pairs = pairs.withColumn("distance", F.levenshtein("name", "suggestion", edits)).where("distance > 0")
        pairs = pairs.select("name", "count", "suggestion", "suggestion_count", "distance")
        found = pairs if found is None else found.unionAll(pairs)
    best = F.min(F.struct("distance", (-F.col("suggestion_count")).alias("less"), "suggestion")).alias("best")
    return found.groupBy("name", "count").agg(best).select(
        "name", "count", "best.suggestion", (-F.col("best.less")).alias("suggestion_count"), "best.distance"
    )
