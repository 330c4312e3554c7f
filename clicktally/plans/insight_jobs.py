"""Jobs that learn from the click log.

Relevance of pages, related and misspelt topics, completions for the search box, bursts of interest, users over ranges of
hours, and what the users of the message queue clicked before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.fields import strip_brackets
from clicktally.operators import bursts, completions, related, relevance, spelling, visitors
from clicktally.operators.counts import top_topics, topic_counts
from clicktally.operators.last_click import with_last_click
from clicktally.operators.parse import parse_log
from clicktally.plans.log_jobs import CLEAN_TOPIC_EXPR, VALID_LOG_CTE, log_lines, parsed_log
from clicktally.plans.queue_jobs import messages
from clicktally.plans.search_jobs import click_hour, click_second, log_day
from clicktally.session import run_folder
from clicktally.sources.queue import decode_messages

TOPIC_COMPLETIONS_SQL = (
    VALID_LOG_CTE
    + f""", topics AS (SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS count FROM log GROUP BY 1),
typed AS (SELECT left(name, CAST(k AS BIGINT)) AS prefix, name, count FROM topics, unnest(range(1, length(name) + 1)) AS r(k))
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY count DESC, name) AS rank, name, count
FROM typed QUALIFY rank <= 10"""
)


def topic_pages(log: DataFrame) -> DataFrame:
    """``(name, url, count)``: the lines of each topic and page."""
    return log.groupBy(strip_brackets("keywords").alias("name"), "url").count()


def page_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How relevant each clicked page is to its topic, from 0 to 1, whatever its position in the results.

    The log files are rolled every hour, which is the period in which results are taken as unchanged.  Clicks without a user or with a position beyond 999 tell nothing of a search and are left out.
    """
    log = parse_log(log_lines(spark, data_dir), keep=["file_name"])
    clicks = log.where(~F.col("uid").isin("", "-") & F.col("resultno").rlike(r"\A[1-9][0-9]{0,2}\z"))
    clicks = clicks.select(
        F.substring_index("file_name", "/", -1).alias("period"),
        F.col("uid").alias("search"),
        strip_brackets("keywords").alias("name"),
        "url",
        F.col("resultno").cast("int").alias("position"),
    )
    pages, _ = relevance.fit_relevance(relevance.position_counts(clicks))
    return pages


def related_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Topics whose searchers clicked the same pages as those of the ``n`` most viewed topics."""
    log = parsed_log(spark, data_dir)
    starts = [row["name"] for row in top_topics(topic_counts(log), n).collect()]
    return related.related_topics(topic_pages(log), starts)


def misspelt_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that are probably misspelt, with the topic that was meant."""
    return spelling.suggestions(topic_counts(parsed_log(spark, data_dir)))


def users_in_hour_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users of every range of hours, answered from summaries that this load stores."""
    folder = run_folder(spark, "hour-users")
    visits = parsed_log(spark, data_dir).where(~F.col("uid").isin("", "-")).select(click_hour().alias("hour"), "uid")
    visitors.store_hour_sketches(visits, folder)
    return visitors.users_in_hour_ranges(spark, folder)


def topic_completions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For everything a user may have typed so far, the ``n`` most viewed topics that begin with it."""
    return completions.topic_completions(topic_counts(parsed_log(spark, data_dir)), n)


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each topic was searched far more than usual, with start, end and views."""
    log = parse_log(log_lines(spark, data_dir), keep=["file_name"])
    views = log.select(
        strip_brackets("keywords").alias("name"),
        log_day().alias("day"),
        F.floor(click_second() / 60).cast("int").alias("minute"),
    )
    return bursts.topic_bursts(views.where("minute is not null"))


def messages_with_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click of the message queue with what its user last clicked before it in the log files."""
    place = ("partition", "offset", "timestamp")
    records = parse_log(decode_messages(messages(spark, data_dir), keep=place), keep=place)
    records = records.select(*place, "uid", strip_brackets("keywords").alias("name"))
    log = parse_log(log_lines(spark, data_dir), keep=["line_id", "file_name"]).where(~F.col("uid").isin("", "-"))
    day = F.when(log_day().rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), log_day()).try_cast("date")
    clicks = log.select(
        "uid",
        (F.unix_date(day).cast("bigint") * 86400 + click_second()).alias("second"),
        "line_id",
        strip_brackets("keywords").alias("name"),
        "url",
    )
    found = with_last_click(records, clicks.where("second is not null"))
    return found.select("partition", "offset", "uid", "name", "last_name", "last_url", "last_time")
