"""Jobs over the stored count tables ``newscount`` and ``periodcount``.

The batch load counts a click log and adds the counts into both tables under a
batch id; the upserts merge one load by adding or by replacing; the dashboard
jobs read the tables back and rank them.  Stored tables are never modified in
place: a run starts a ``CountTable`` from the stored Parquet table and keeps its
loads under the run's own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.fields import narrow_count
from clicktally.operators import counts as count_ops
from clicktally.operators.parse import parse_log
from clicktally.operators.resent import resent_lines
from clicktally.plans.log_jobs import CLEAN_TOPIC_EXPR, VALID_LOG_CTE, log_lines, parsed_log
from clicktally.session import run_folder
from clicktally.sinks.files import preview, write_json
from clicktally.sinks.count_table import CountTable, merged
from clicktally.sources.files import read_table, scan_text, table_path

TOPIC_KEY = "name"
PERIOD_KEY = "logtime"


def seeded_store(spark: SparkSession, run: str, data_dir: str, table: str, key: str) -> CountTable:
    """A store under ``run`` that starts from the stored table, read in place (nothing is copied)."""
    return CountTable(spark, f"{run}/{table}", key, base=table_path(data_dir, table))


def load_log_counts(
    log: DataFrame,
    topics: CountTable,
    periods: CountTable,
    writer: str,
    batch_id: int,
    stage_dir: str,
    show: bool = True,
) -> None:
    """Count one load of parsed click records and add it into both tables.

    Both counts come from one scan and one shuffle, and are written once under
    ``stage_dir`` (a new sub-folder per attempt) so that the two tables get
    the same fixed numbers without reading the log again.  A load that died
    half-way can simply be run again under its writer and batch id.
    """
    attempt = f"{stage_dir.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    count_ops.topic_and_period_counts(log).write.mode("errorifexists").parquet(attempt)
    staged = log.sparkSession.read.parquet(attempt)
    topic_delta = staged.where(F.col("kind") == "topic").select(F.col("key").alias(TOPIC_KEY), "count")
    period_delta = staged.where(F.col("kind") == "period").select(F.col("key").alias(PERIOD_KEY), "count")
    if show:
        preview(count_ops.top_keys(topic_delta, TOPIC_KEY, 20), 20, title="topic counts of this load", schema=True)
        preview(count_ops.top_keys(period_delta, PERIOD_KEY, 20), 20, title="period counts of this load", schema=True)
    topics.upsert_add(topic_delta, writer, batch_id)
    periods.upsert_add(period_delta, writer, batch_id)


def _both(topics: CountTable, periods: CountTable) -> DataFrame:
    return count_ops.read_counts(topics.read(), periods.read())


# The tables after one load of the lines of log_lines (as files or as the table).
BATCH_LOG_TO_COUNT_TABLES_SQL = TABLE_LOG_TO_COUNT_TABLES_SQL = (
    VALID_LOG_CTE
    + f""", inc_t AS (SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS c FROM log GROUP BY 1),
inc_p AS (SELECT logtime, count(*) AS c FROM log GROUP BY 1)
SELECT 'newscount' AS target, coalesce(s.name, i.name) AS key,
       CAST(coalesce(s.count, 0) + coalesce(i.c, 0) AS BIGINT) AS count
FROM newscount s FULL OUTER JOIN inc_t i ON s.name = i.name
UNION ALL
SELECT 'periodcount', coalesce(s.logtime, i.logtime),
       CAST(coalesce(s.count, 0) + coalesce(i.c, 0) AS BIGINT)
FROM periodcount s FULL OUTER JOIN inc_p i ON s.logtime = i.logtime"""
)


def lasting_tables(spark: SparkSession, folder: str, data_dir: str | None = None) -> tuple[CountTable, CountTable]:
    """The topic and the period table kept under ``folder``, for any number of loads by any number of jobs.

    With ``data_dir``, tables that hold no load yet start from the stored ``newscount`` and ``periodcount``
    there, read in place.
    """
    bases = [data_dir and table_path(data_dir, name) for name in ("newscount", "periodcount")]
    return (
        CountTable(spark, f"{folder}/newscount", TOPIC_KEY, base=bases[0]),
        CountTable(spark, f"{folder}/periodcount", PERIOD_KEY, base=bases[1]),
    )


def batch_log_files_to_count_tables(
    spark: SparkSession, log_path: str, topics: CountTable, periods: CountTable, batch_id: int = 1
) -> DataFrame:
    """The batch job: read click-log text files, count them, add the counts into both tables.

    Each load grows what earlier loads left.  Returns both tables after the load as
    ``(target, key, count)``; loading the same batch id again, from any job, changes nothing.
    Batch ids may come in any order, and several at the same time.
    """
    log = parse_log(scan_text(spark, log_path), keep=[])
    load_log_counts(log, topics, periods, f"batch-load:{batch_id}", batch_id, f"{topics.root}-loads")
    return _both(topics, periods)


def table_log_to_count_tables(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """The batch job over the ``log_lines`` table instead of text files."""
    run = run_folder(spark, "batch-load")
    topics = seeded_store(spark, run, data_dir, "newscount", TOPIC_KEY)
    periods = seeded_store(spark, run, data_dir, "periodcount", PERIOD_KEY)
    log = parse_log(log_lines(spark, data_dir), keep=[])
    load_log_counts(log, topics, periods, f"batch-load:{batch_id}", batch_id, f"{run}/stage-{batch_id}")
    return _both(topics, periods)


def withdraw_resent(lines: DataFrame, topics: CountTable, periods: CountTable, folder: str, batch_id: int = 1) -> DataFrame:
    """Take the views of re-sent file heads out of both tables, after the load of ``lines`` under ``batch_id``.

    A collector that restarts may send a file's first lines again at its end.  Returns these lines, as listed in a new
    folder under ``folder``.  The correction is a load like others: repeated under its batch id, it withdraws nothing more.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    resent_lines(lines).write.mode("errorifexists").parquet(path)
    listed = lines.sparkSession.read.schema(lines.schema).parquet(path)
    counts = count_ops.topic_and_period_counts(parse_log(listed, keep=[]))
    for table, kind in ((topics, "topic"), (periods, "period")):
        less = counts.where(F.col("kind") == kind).select(F.col("key").alias(table.key), (-F.col("count")).alias("count"))
        table.upsert_add(less, f"resent-heads:{batch_id}", batch_id)
    return listed


def withdraw_resent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored tables after loading the log and taking out the views that restarted collectors sent twice."""
    run = run_folder(spark, "withdraw-resent")
    topics = seeded_store(spark, run, data_dir, "newscount", TOPIC_KEY)
    periods = seeded_store(spark, run, data_dir, "periodcount", PERIOD_KEY)
    lines = log_lines(spark, data_dir)
    load_log_counts(parse_log(lines, keep=[]), topics, periods, "batch-load:1", 1, f"{run}/loads", show=False)
    withdraw_resent(lines, topics, periods, f"{run}/resent")
    return _both(topics, periods)


# -- serving ------------------------------------------------------------------

READ_COUNT_TABLES_SQL = """
SELECT 'newscount' AS target, name AS key, count FROM newscount
UNION ALL SELECT 'periodcount', logtime, count FROM periodcount"""


def read_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored tables as they are, as ``(target, key, count)``."""
    return count_ops.read_counts(read_table(spark, data_dir, "newscount"), read_table(spark, data_dir, "periodcount"))


EXPOSURE_TOTAL_SQL = "SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS newssum, count(*) AS topics FROM newscount"


def exposure_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stored views and number of stored topics."""
    return count_ops.exposure_total(read_table(spark, data_dir, "newscount"))


TOP_TOPICS_SQL = "SELECT name, count FROM newscount ORDER BY count DESC, name LIMIT 10"


def top_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The dashboard's topic ranking."""
    return count_ops.top_topics(read_table(spark, data_dir, "newscount"), n)


TOP_PERIODS_SQL = "SELECT logtime, count FROM periodcount ORDER BY count DESC, logtime LIMIT 10"


def top_periods(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The dashboard's time-value ranking."""
    return count_ops.top_periods(read_table(spark, data_dir, "periodcount"), n)


DASHBOARD_PAYLOAD_SQL = """
SELECT (SELECT coalesce(list(name ORDER BY count DESC, name), [])
          FROM (SELECT * FROM newscount ORDER BY count DESC, name LIMIT 10)) AS name,
       (SELECT coalesce(list(count ORDER BY count DESC, name), [])
          FROM (SELECT * FROM newscount ORDER BY count DESC, name LIMIT 10)) AS newscount,
       (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM newscount) AS newssum,
       (SELECT coalesce(list(logtime ORDER BY count DESC, logtime), [])
          FROM (SELECT * FROM periodcount ORDER BY count DESC, logtime LIMIT 10)) AS logtime,
       (SELECT coalesce(list(count ORDER BY count DESC, logtime), [])
          FROM (SELECT * FROM periodcount ORDER BY count DESC, logtime LIMIT 10)) AS periodcount"""


def dashboard_payload(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The one-row dashboard payload, served as one JSON object and read back."""
    payload = count_ops.dashboard_snapshot(
        read_table(spark, data_dir, "newscount"), read_table(spark, data_dir, "periodcount"), n
    )
    path = f"{run_folder(spark, 'dashboard')}/payload"
    write_json(payload, path)
    return spark.read.schema(count_ops.PAYLOAD_SCHEMA).json(path)


# -- merges -------------------------------------------------------------------

UPSERT_ADD_TOPIC_COUNTS_SQL = (
    VALID_LOG_CTE
    + f""", inc AS (SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS c FROM log GROUP BY 1)
SELECT coalesce(s.name, i.name) AS name, CAST(coalesce(s.count, 0) + coalesce(i.c, 0) AS BIGINT) AS count
FROM newscount s FULL OUTER JOIN inc i ON s.name = i.name"""
)


def _merged(spark: SparkSession, data_dir: str, table: str, key: str, how: str, times: int = 1) -> CountTable:
    run = run_folder(spark, f"upsert-{how}-{table}")
    store = seeded_store(spark, run, data_dir, table, key)
    log = parsed_log(spark, data_dir)
    incoming = count_ops.topic_counts(log) if key == TOPIC_KEY else count_ops.period_counts(log)
    for _ in range(times):
        if how == "add":
            store.upsert_add(incoming, f"load-{table}", 1)
        else:
            store.upsert_replace(incoming, f"load-{table}", 1)
    return store


def upsert_add_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table after adding this load's topic counts."""
    return _merged(spark, data_dir, "newscount", TOPIC_KEY, "add").read()


UPSERT_ADD_PERIOD_COUNTS_SQL = (
    VALID_LOG_CTE
    + """, inc AS (SELECT logtime, count(*) AS c FROM log GROUP BY 1)
SELECT coalesce(s.logtime, i.logtime) AS logtime, CAST(coalesce(s.count, 0) + coalesce(i.c, 0) AS BIGINT) AS count
FROM periodcount s FULL OUTER JOIN inc i ON s.logtime = i.logtime"""
)


def upsert_add_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period table after adding this load's logtime counts."""
    return _merged(spark, data_dir, "periodcount", PERIOD_KEY, "add").read()


UPSERT_REPLACE_TOPIC_COUNTS_SQL = (
    VALID_LOG_CTE
    + f""", inc AS (SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS c FROM log GROUP BY 1)
SELECT coalesce(i.name, s.name) AS name, CAST(CASE WHEN i.name IS NOT NULL THEN i.c ELSE s.count END AS BIGINT) AS count
FROM newscount s FULL OUTER JOIN inc i ON s.name = i.name"""
)


def upsert_replace_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table after overwriting known topics with this load's totals."""
    return _merged(spark, data_dir, "newscount", TOPIC_KEY, "replace").read()


UPSERT_REPLACE_PERIOD_COUNTS_SQL = (
    VALID_LOG_CTE
    + """, inc AS (SELECT logtime, count(*) AS c FROM log GROUP BY 1)
SELECT coalesce(i.logtime, s.logtime) AS logtime, CAST(CASE WHEN i.logtime IS NOT NULL THEN i.c ELSE s.count END AS BIGINT) AS count
FROM periodcount s FULL OUTER JOIN inc i ON s.logtime = i.logtime"""
)


def upsert_replace_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period table after overwriting known logtimes with this load's totals."""
    return _merged(spark, data_dir, "periodcount", PERIOD_KEY, "replace").read()


UPSERT_ADD_REPLAYED_BATCH_SQL = UPSERT_ADD_TOPIC_COUNTS_SQL


def upsert_add_replayed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table after the same additive load was applied twice under one batch id."""
    return _merged(spark, data_dir, "newscount", TOPIC_KEY, "add", times=2).read()


NARROW_COUNTS_SQL = (
    VALID_LOG_CTE
    + f""", inc AS (SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS c FROM log GROUP BY 1)
SELECT coalesce(s.name, i.name) AS name, CAST(coalesce(s.count, 0) + coalesce(i.c, 0) AS INTEGER) AS count
FROM newscount s FULL OUTER JOIN inc i ON s.name = i.name"""
)


def narrow_table(table: DataFrame, key: str, path: str) -> DataFrame:
    """Write a count table for a target with a 32-bit count column.

    A count outside the 32-bit range fails the write job, which then commits
    no file; the written table is returned.
    """
    narrowed = table.select(key, narrow_count("count").alias("count"))
    narrowed.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def narrow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged topic table as 32-bit counts; overflow is an error, never a wrap, and nothing is written."""
    table = merged(read_table(spark, data_dir, "newscount"), count_ops.topic_counts(parsed_log(spark, data_dir)), TOPIC_KEY)
    return narrow_table(table, TOPIC_KEY, f"{run_folder(spark, 'narrow-counts')}/newscount")
