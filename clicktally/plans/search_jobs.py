"""Jobs on how people search: views by hour, sessions, what is searched next, and a report on every topic.

A click's time is its ``logtime``, read leniently: one or two digits for the hour, spaces around it and
fractions of a second are allowed.  The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.fields import strip_brackets
from clicktally.operators.parse import parse_log
from clicktally.plans.log_jobs import CLEAN_TOPIC_EXPR, LINE_FIELDS_EXPR, log_lines

TIME = r"\A *([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]+)? *\z"
#: Seconds without a click that end a session.
PAUSE = 1800

_LOG = f"""
WITH lines AS (SELECT line_id, file_name, {LINE_FIELDS_EXPR} AS f FROM log_lines), log AS (
  SELECT line_id, left(regexp_extract(file_name, '[^/]*$'), 10) AS day, f[2] AS uid, f[3] AS keywords,
         f[4] AS resultno, f[6] AS url, regexp_extract(f[1], '{TIME}', ['h', 'm', 's']) AS t
  FROM lines WHERE len(f) = 6
)"""
_SESSIONS = (
    _LOG
    + f""", clicks AS (
  SELECT line_id, day, uid, {CLEAN_TOPIC_EXPR} AS topic,
         CAST(t.h AS INT) * 3600 + CAST(t.m AS INT) * 60 + CAST(t.s AS INT) AS second
  FROM log WHERE uid NOT IN ('', '-') AND t.h <> ''
), gaps AS (
  SELECT *, CASE WHEN second - lag(second) OVER w <= {PAUSE} THEN 0 ELSE 1 END AS fresh, lag(topic) OVER w AS earlier
  FROM clicks WINDOW w AS (PARTITION BY day, uid ORDER BY second, line_id)
)"""
)

HOURLY_VIEWS_SQL = _LOG + " SELECT CAST(nullif(t.h, '') AS INT) AS hour, count(*) AS views FROM log GROUP BY 1"
USER_SESSIONS_SQL = (
    _SESSIONS
    + """, numbered AS (
  SELECT *, CAST(sum(fresh) OVER (PARTITION BY day, uid ORDER BY second, line_id) AS BIGINT) AS session FROM gaps
) SELECT day, uid, session, min(second) AS start_second, max(second) AS end_second, count(*) AS clicks,
         count(DISTINCT topic) AS topics FROM numbered GROUP BY ALL"""
)
NEXT_SEARCHES_SQL = (
    _SESSIONS
    + """, moves AS (
  SELECT earlier AS topic, topic AS next_topic, count(*) AS moves, count(DISTINCT uid) AS users
  FROM gaps WHERE fresh = 0 AND earlier <> topic GROUP BY ALL
) SELECT *, row_number() OVER (PARTITION BY topic ORDER BY users DESC, next_topic) AS rank FROM moves"""
)
TOPIC_REPORT_SQL = (
    _LOG
    + f""", log2 AS (SELECT *, {CLEAN_TOPIC_EXPR} AS name FROM log), urls AS (
  SELECT name, url, count(*) AS n, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, url) AS r
  FROM log2 GROUP BY name, url
) SELECT l.name, count(*) AS views, count(DISTINCT uid) FILTER (uid NOT IN ('', '-')) AS users,
         avg(CASE WHEN regexp_full_match(resultno, '[0-9]{{1,9}}') THEN CAST(resultno AS BIGINT) END) AS mean_position,
         any_value(u.url) AS top_url, any_value(u.n) AS top_url_views
  FROM log2 l JOIN urls u ON l.name = u.name AND u.r = 1 GROUP BY l.name"""
)


def _part(i: int) -> Column:
    """Hour, minute or second of ``logtime``; null if it isn't a time."""
    found = F.regexp_extract("logtime", TIME, i)
    return F.when(found != "", found.cast("int"))


def click_hour() -> Column:
    """Hour of the click, 0 to 23; null if ``logtime`` isn't a time."""
    return _part(1)


def click_second() -> Column:
    """Second of the day of the click; null if ``logtime`` isn't a time."""
    return _part(1) * 3600 + _part(2) * 60 + _part(3)


def log_day() -> Column:
    """Day of the log file, as its name gives it."""
    return F.substring(F.substring_index("file_name", "/", -1), 1, 10)


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per hour of the click; lines whose time can't be read are counted under a null hour."""
    log = parse_log(log_lines(spark, data_dir), keep=[])
    return log.groupBy(click_hour().alias("hour")).agg(F.count(F.lit(1)).alias("views"))


_SECOND = ["day", "uid", "second"]


def timed_clicks(lines: DataFrame) -> DataFrame:
    """(day, uid, second, line_id, topic) of every click whose user and time are known."""
    clicks = parse_log(lines, keep=["line_id", "file_name"]).where("uid not in ('', '-')")
    return clicks.select(
        log_day().alias("day"),
        "uid",
        click_second().alias("second"),
        "line_id",
        strip_brackets("keywords").alias("topic"),
    ).where("second is not null")


def session_seconds(clicks: DataFrame) -> DataFrame:
    """(day, uid, second, session, previous): the session of each second with clicks, and the one before it in the session.

    Sessions are numbered over distinct seconds and nothing else, so the busiest crawler brings one task at most 86,400
    small rows a day, however much it clicks.
    """
    order = Window.partitionBy("day", "uid").orderBy("second")
    before = F.lag("second").over(order)
    seconds = clicks.select(_SECOND).distinct()
    seconds = seconds.withColumn("previous", F.when(F.col("second") - before <= PAUSE, before))
    return seconds.withColumn("session", F.count_if(F.col("previous").isNull()).over(order))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions of a day: when, how many clicks, how many topics."""
    clicks = timed_clicks(log_lines(spark, data_dir))
    keys = ["day", "uid", "session"]
    topics = clicks.groupBy(*_SECOND, "topic").count().join(session_seconds(clicks), _SECOND)
    topics = topics.groupBy(*keys, "topic").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.sum("count").alias("n")
    )
    return topics.groupBy(*keys).agg(
        F.min("first").alias("start_second"),
        F.max("last").alias("end_second"),
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias("topics"),
    )


def next_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic, the topics that users turned to next in the same session, most users first."""
    clicks = timed_clicks(log_lines(spark, data_dir))
    ordered = F.sort_array(F.collect_list(F.struct("line_id", "topic")))["topic"]
    seconds = clicks.groupBy(*_SECOND).agg(ordered.alias("topics"))
    last = seconds.select("day", "uid", F.col("second").alias("previous"), F.element_at("topics", -1).alias("before"))
    steps = session_seconds(clicks).where("previous is not null").join(last, ["day", "uid", "previous"])
    seconds = seconds.join(steps.select(*_SECOND, "before"), _SECOND, "left")
    path = F.when(F.col("before").isNull(), F.col("topics")).otherwise(F.concat(F.array("before"), "topics"))
    pairs = seconds.select("uid", path.alias("path")).select(
        "uid", F.explode(F.arrays_zip(F.col("path").alias("topic"), F.expr("slice(path, 2, size(path))").alias("next_topic"))).alias("p")
    )
    moves = pairs.select("uid", "p.*").where("topic <> next_topic").groupBy("topic", "next_topic", "uid").count()
    ranked = moves.groupBy("topic", "next_topic").agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("users"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("users"), "next_topic"))
    return ranked.withColumn("rank", rank.cast("bigint"))


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, users, mean position of the clicked result and most clicked page of every topic."""
    log = parse_log(log_lines(spark, data_dir), keep=[]).withColumn("name", strip_brackets("keywords"))
    position = F.when(F.col("resultno").rlike(r"\A[0-9]{1,9}\z"), F.col("resultno").cast("bigint"))
    pages = log.groupBy("name", "url").agg(
        F.count(F.lit(1)).alias("n"), F.sum(position).alias("sum"), F.count(position).alias("placed")
    )
    topics = pages.groupBy("name").agg(
        F.sum("n").alias("views"),
        F.try_divide(F.sum("sum").cast("double"), F.sum("placed")).alias("mean_position"),
        F.min(F.struct((-F.col("n")).alias("less"), "url")).alias("top"),
    )
    users = log.where("uid not in ('', '-')").groupBy("name", "uid").count().groupBy("name").agg(F.count(F.lit(1)).alias("users"))
    return topics.join(users, "name", "left").select(
        "name",
        "views",
        F.coalesce("users", F.lit(0)).alias("users"),
        "mean_position",
        F.col("top.url").alias("top_url"),
        (-F.col("top.less")).alias("top_url_views"),
    )
