"""Jobs over the click-log text table ``log_lines`` of a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables; the tests compare both.  They parse lines with DuckDB's own string
functions, independently of the Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import counts as count_ops
from clicktally.operators import parse as parse_ops
from clicktally.operators import quality, sketches
from clicktally.operators.cells import event_cells
from clicktally.session import run_folder
from clicktally.sinks.files import preview
from clicktally.sources.files import read_table

# DuckDB: the fields of a line (trailing commas removed, split at every comma)
# and the set of valid lines with their six fields.
LINE_FIELDS_EXPR = "string_split(rtrim(value, ','), ',')"
VALID_LOG_CTE = f"""
WITH valid AS (
  SELECT line_id, {LINE_FIELDS_EXPR} AS f FROM log_lines WHERE len({LINE_FIELDS_EXPR}) = 6
), log AS (
  SELECT line_id, f[1] AS logtime, f[2] AS uid, f[3] AS keywords, f[4] AS resultno,
         f[5] AS clickno, f[6] AS url
  FROM valid
)"""
CLEAN_TOPIC_EXPR = "replace(replace(keywords, '[', ''), ']', '')"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``log_lines`` table: one row per physical line of the rolled click-log files."""
    return read_table(spark, data_dir, "log_lines")


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-field click records ``(line_id, logtime, uid, keywords, resultno, clickno, url)``."""
    return parse_ops.parse_log(log_lines(spark, data_dir), keep=["line_id"])


# -- parsing ------------------------------------------------------------------

PARSE_LOG_STRICT_SQL = VALID_LOG_CTE + " SELECT * FROM log"


def parse_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly six fields as records ``(line_id, logtime, ..., url)``."""
    return parsed_log(spark, data_dir)


PARSE_LOG_FIRST_SIX_SQL = f"""
SELECT line_id, f[1] AS logtime, f[2] AS uid, f[3] AS keywords, f[4] AS resultno,
       f[5] AS clickno, f[6] AS url
FROM (SELECT line_id, {LINE_FIELDS_EXPR} AS f FROM log_lines) WHERE len(f) >= 6"""


def parse_log_first_six(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six fields of every line with six or more; shorter lines dropped."""
    return parse_ops.parse_log_positional(log_lines(spark, data_dir), keep=["line_id"], on_short="drop")


def parse_log_positional_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six fields of every line; any shorter line stops the job with an error."""
    return parse_ops.parse_log_positional(log_lines(spark, data_dir), keep=["line_id"], on_short="fail")


CONFIGURED_LOG_COLUMNS = "logtime,uid,keywords,resultno,clickno,url"

PARSE_DELIMITED_CONFIGURED_SQL = f"""
SELECT line_id, map_from_entries(list_zip(['logtime','uid','keywords','resultno','clickno','url'], f)) AS fields
FROM (SELECT line_id, {LINE_FIELDS_EXPR} AS f FROM log_lines) WHERE len(f) = 6"""


def parse_delimited_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines matching the configured column list, as ``(line_id, fields map)``."""
    return parse_ops.parse_delimited(log_lines(spark, data_dir), CONFIGURED_LOG_COLUMNS, keep=["line_id"])


SPLIT_LOG_FIELDS_SQL = f"SELECT line_id, {LINE_FIELDS_EXPR} AS fields FROM log_lines"


def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its comma fields."""
    return parse_ops.split_log_fields(log_lines(spark, data_dir), keep=["line_id"])


CLEAN_TOPICS_SQL = VALID_LOG_CTE + f" SELECT line_id, keywords, {CLEAN_TOPIC_EXPR} AS name FROM log"


def clean_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned topic of every valid line."""
    return parse_ops.clean_topics(parsed_log(spark, data_dir))


EVENT_ROW_KEYS_SQL = VALID_LOG_CTE + " SELECT line_id, uid || ',' || logtime || ',' || CAST(line_id AS VARCHAR) AS row_key FROM log"


def event_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive row key of every valid line."""
    return parse_ops.event_row_keys(parsed_log(spark, data_dir))


# -- counts -------------------------------------------------------------------

TOPIC_COUNTS_SQL = VALID_LOG_CTE + f" SELECT {CLEAN_TOPIC_EXPR} AS name, count(*) AS count FROM log GROUP BY 1"


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per cleaned topic over all valid lines."""
    return count_ops.topic_counts(parsed_log(spark, data_dir))


ENTRY_TOP_TOPICS_SQL = TOPIC_COUNTS_SQL + " ORDER BY count DESC, name LIMIT 10"


def entry_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed topics, in rank order."""
    return count_ops.top_topics(count_ops.topic_counts(parsed_log(spark, data_dir)), 10)


TOPIC_COUNTS_RAW_SQL = VALID_LOG_CTE + " SELECT keywords AS name, count(*) AS count FROM log GROUP BY 1"


def topic_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per verbatim keywords field, brackets kept."""
    return count_ops.topic_counts(parsed_log(spark, data_dir), clean=False)


PERIOD_COUNTS_SQL = VALID_LOG_CTE + " SELECT logtime, count(*) AS count FROM log GROUP BY 1"


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per raw logtime string."""
    return count_ops.period_counts(parsed_log(spark, data_dir))


TOPIC_AND_PERIOD_COUNTS_SQL = (
    VALID_LOG_CTE
    + f""" SELECT 'topic' AS kind, {CLEAN_TOPIC_EXPR} AS key, count(*) AS count FROM log GROUP BY 2
UNION ALL SELECT 'period' AS kind, logtime AS key, count(*) AS count FROM log GROUP BY 2"""
)


def topic_and_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and logtime counts from one scan: ``(kind, key, count)``."""
    return count_ops.topic_and_period_counts(parsed_log(spark, data_dir))


# -- input quality ------------------------------------------------------------

INVALID_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, value, CAST(len({LINE_FIELDS_EXPR}) AS INTEGER) AS field_count
FROM log_lines WHERE len({LINE_FIELDS_EXPR}) <> 6"""


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every line without exactly six fields aside in its own folder, with its field count.

    Returns the quarantined lines as written.
    """
    path = f"{run_folder(spark, 'quarantine')}/lines"
    quality.quarantine(log_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


FIELD_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(len({LINE_FIELDS_EXPR}) AS INTEGER) AS field_count, count(*) AS lines FROM log_lines GROUP BY 1"""


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field count."""
    return quality.field_count_histogram(log_lines(spark, data_dir))


REPEATED_LINES_SQL = """
SELECT value, count(*) AS occurrences FROM log_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines that occur two or more times."""
    return quality.repeated_lines(log_lines(spark, data_dir))


COUNT_CONSISTENCY_CHECK_SQL = (
    VALID_LOG_CTE
    + f"""
SELECT (SELECT count(*) FROM log_lines) AS lines,
       (SELECT count(*) FROM log) AS valid_lines,
       (SELECT count(*) FROM log) AS topic_total,
       (SELECT count(*) FROM log) AS period_total,
       (SELECT 6 * count(*) FROM log) AS cells,
       (SELECT count(DISTINCT {CLEAN_TOPIC_EXPR}) FROM log) AS topics,
       (SELECT count(DISTINCT logtime) FROM log) AS periods"""
)


def count_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reconciliation of the click log; fails when a law does not hold."""
    lines, log = log_lines(spark, data_dir), parsed_log(spark, data_dir)
    return quality.consistency_report(lines, count_ops.topic_counts(log), count_ops.period_counts(log), event_cells(lines))


# -- approximate answers ------------------------------------------------------


def approx_distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct cleaned topics."""
    topics = parse_ops.clean_topics(parsed_log(spark, data_dir), keep=[])
    return sketches.approx_distinct(topics, "name", "topics_estimate")


def approx_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics holding at least 1% of valid lines, with counts estimated in one pass."""
    topics = parse_ops.clean_topics(parsed_log(spark, data_dir), keep=[])
    return sketches.frequent_items(topics, "name", share=0.01)


HEAVY_USERS_SQL = (
    VALID_LOG_CTE
    + " SELECT uid, count(*) AS count FROM log GROUP BY uid HAVING count(*) >= 0.01 * (SELECT count(*) FROM log)"
)


def heavy_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all valid click lines, with their exact counts.

    A crawler or a replaying client shows up here long before it distorts
    the topic ranking; the sketch keeps the cost flat however many users
    there are.
    """
    users = parsed_log(spark, data_dir).select("uid")
    found = sketches.heavy_hitters(users, "uid", share=share, alias="count")
    return found.select("uid", F.col("count").cast("bigint").alias("count"))


LOG_FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len({LINE_FIELDS_EXPR}) = 6) AS valid_lines,
       count(*) FILTER (WHERE len({LINE_FIELDS_EXPR}) <> 6 AND value <> '') AS malformed_lines,
       count(*) FILTER (WHERE value = '') AS empty_lines
FROM log_lines GROUP BY file_name"""


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rolled log file: lines, valid, malformed and empty lines, to find a collector writing bad lines."""
    return quality.file_quality(log_lines(spark, data_dir))


# -- previews -----------------------------------------------------------------


def preview_parsed_log(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Print schema and leading rows of the parsed log and both counts.

    Returns the printed rows as ``(frame, position, row)`` with each row as
    JSON; the log is shown in line order and the counts by rank.
    """
    log = parsed_log(spark, data_dir)
    frames = {
        "parsed_log": log.orderBy("line_id"),
        "topic_counts": count_ops.top_keys(count_ops.topic_counts(log), "name", n),
        "period_counts": count_ops.top_keys(count_ops.period_counts(log), "logtime", n),
    }
    out = None
    for name, df in frames.items():
        head = preview(df, n, title=name)
        rows = head.select(
            F.lit(name).alias("frame"),
            F.to_json(F.struct(*head.columns)).alias("row"),
            F.monotonically_increasing_id().alias("position"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out.select("frame", "position", "row")
