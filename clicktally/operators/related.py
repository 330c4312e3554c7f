"""Related topics by a random walk between topics and the pages that were clicked for them.

Each round picks one of the topic's lines and then one of all lines with the same page, and moves to that line's topic.
Topics that share pages are soon reached.  Topics met everywhere are reached from everywhere, so a topic's score is
also given relative to its share of all lines.

The walks of all start topics run together as columns of one table.  Most pages are clicked for one topic only, and a
walk that picks one stays where it is.  They are summed up to each topic's chance to stay, so that rounds only read the
links of shared pages, with numbers in place of names.  Each round sums the masses by page, then by topic: two
aggregations, and never a row for a pair of topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.session import written


def related_topics(pages: DataFrame, starts: list[str], rounds: int = 10, stay: float = 0.5) -> DataFrame:
    """``(topic, related_topic, score, lift)`` of every topic reached from a start topic within ``rounds``.

    ``pages`` has a row ``(name, url, count)`` for each topic and page.  ``score`` sums the chance to stand on the topic
    after each round, weighted with ``stay`` to the power of the round.
    """
    if not starts:
        return pages.sparkSession.createDataFrame([], "topic STRING, related_topic STRING, score DOUBLE, lift DOUBLE")
    walks = [f"walk_{i}" for i in range(len(starts))]
    clicked = written(pages.select("name", "url", "count"), "topic-pages")
    shared = clicked.groupBy("url").agg(F.sum("count").alias("page_lines"), F.count(F.lit(1)).alias("topics"))
    shared = shared.where("topics > 1").select("url", "page_lines", F.monotonically_increasing_id().alias("page"))
    links = written(clicked.join(written(shared, "shared-pages"), "url").select("name", "page", "count", "page_lines"), "shared-links")
    # Lines without a page lead nowhere.
    lines = clicked.select("name", F.col("count").alias("lines"), F.when(F.col("url").isNotNull(), F.col("count")).alias("alone"))
    lines = lines.unionAll(links.select("name", F.lit(0).cast("bigint"), -F.col("count")))
    topics = lines.groupBy("name").agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("alone"), F.lit(0)).alias("alone"))
    topics = written(topics.select("*", F.monotonically_increasing_id().alias("id")), "topic-lines")
    # A topic's links lie together, so that each task sums them up before they are shuffled.
    chances = links.join(topics, "name").select(
        "id",
        (F.col("alone") / F.col("lines")).alias("stays"),
        "page",
        (F.col("count") / F.col("lines")).alias("to_page"),
        (F.col("count") / F.col("page_lines")).alias("to_topic"),
    )
    chances = written(chances.repartition("id").sortWithinPartitions("id"), "topic-links")

    start = written(
        topics.where(F.col("name").isin(starts)).select(
            "id",
            (F.col("alone") / F.col("lines")).alias("stays"),
            *((F.col("name") == s).cast("double").alias(w) for s, w in zip(starts, walks, strict=True)),
        ),
        "topic-starts",
    )
    # Starting anew in each round, with all that came before weighted once more, adds up the weighted rounds.
    mass = start
    for _ in range(rounds):
        on_pages = chances.select("id", "page", "to_page").join(mass, "id").groupBy("page")
        on_pages = written(on_pages.agg(*(F.sum(F.col(w) * F.col("to_page")).alias(w) for w in walks)), "page-walk")
        moved = chances.join(on_pages, "page").select("id", "stays", *((F.col(w) * F.col("to_topic") * stay).alias(w) for w in walks))
        stayed = mass.select("id", "stays", *((F.col(w) * F.col("stays") * stay).alias(w) for w in walks))
        mass = moved.unionAll(stayed).unionAll(start).groupBy("id", "stays").agg(*(F.sum(w).alias(w) for w in walks))
        mass = written(mass, "topic-walk")
    total = topics.agg(F.sum("lines")).first()[0]
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("topic"), F.col(w).alias("score")) for s, w in zip(starts, walks, strict=True))))
    rows = mass.join(topics, "id").select("name", "lines", each.alias("walk")).where("walk.score > 0 AND walk.topic <> name")
    return rows.select(
        "walk.topic", F.col("name").alias("related_topic"), "walk.score", (F.col("walk.score") * total / F.col("lines")).alias("lift")
    )
