"""Hourly loads: each rolled log file goes into the lasting count tables as a batch of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.fields import LOG_COLUMNS, field_count
from clicktally.operators.counts import exposure_total, topic_and_period_counts
from clicktally.operators.parse import parse_log
from clicktally.plans.count_table_jobs import lasting_tables
from clicktally.plans.log_jobs import CLEAN_TOPIC_EXPR, LINE_FIELDS_EXPR, log_lines
from clicktally.session import run_folder
from clicktally.sinks.count_table import CountTable

_WRITER = "log-file:"

HOURLY_LOG_LOADS_SQL = f"""
WITH raw AS (SELECT regexp_extract(file_name, '[^/]*$') AS load, {LINE_FIELDS_EXPR} AS f FROM log_lines),
log AS (SELECT load, f[1] AS logtime, f[3] AS keywords FROM raw WHERE len(f) = 6),
topic AS (SELECT DISTINCT load, {CLEAN_TOPIC_EXPR} AS name FROM log),
new_topic AS (SELECT min(load) AS load FROM topic WHERE name NOT IN (SELECT name FROM newscount) GROUP BY name),
new_period AS (SELECT min(load) AS load FROM log WHERE logtime NOT IN (SELECT logtime FROM periodcount) GROUP BY logtime),
loads AS (SELECT load, count(*) AS lines, count(*) FILTER (WHERE len(f) = 6) AS valid_lines FROM raw GROUP BY load)
SELECT load, lines, valid_lines,
       (SELECT count(*) FROM topic WHERE topic.load = loads.load) AS topics,
       (SELECT count(*) FROM new_topic WHERE new_topic.load = loads.load) AS new_topics,
       (SELECT count(*) FROM new_period WHERE new_period.load = loads.load) AS new_periods,
       CAST((SELECT coalesce(sum(count), 0) FROM newscount) + sum(valid_lines) OVER (ORDER BY load) AS BIGINT) AS newssum
FROM loads"""


def add_log_loads(lines: DataFrame, topics: CountTable, periods: CountTable, folder: str, submissions: int = 1) -> DataFrame:
    """Add the views of every log file to both tables, one file after another in name order.

    A load is all lines whose ``file_name`` ends in the same name.  All loads are counted in one pass, written to
    ``folder``, which must be new; each then adds only its own keys.  A load that the tables hold already adds
    nothing, whoever hands it in again; ``submissions`` hands each one in several times, as a scheduler that
    retries does.

    Returns one row per load: its lines, valid lines and topics, the topics and logtimes that the tables lacked
    before it, and the sum of all topic counts after it.  A key is new in the first load that has it, so one pass
    over all loads tells what each of them adds.
    """
    spark = lines.sparkSession
    named = lines.withColumn("load", F.substring_index("file_name", "/", -1))
    by_load = topic_and_period_counts(parse_log(named, keep=["load"]), by=["load"])
    by_load.write.mode("errorifexists").partitionBy("kind", "load").parquet(f"{folder}/counts")
    counts = spark.read.schema(by_load.schema).parquet(f"{folder}/counts")
    valid = F.count_if(field_count("value") == len(LOG_COLUMNS))
    loads = named.groupBy("load").agg(F.count(F.lit(1)).alias("lines"), valid.alias("valid_lines"))
    report = loads.join(counts.where("kind = 'topic'").groupBy("load").agg(F.count(F.lit(1)).alias("topics")), "load", "left")
    for table, kind, name in ((topics, "topic", "new_topics"), (periods, "period", "new_periods")):
        added = counts.where(F.col("kind") == kind).join(_held(table), "load", "left_anti")
        first = added.groupBy("key").agg(F.min("load").alias("load"))
        new = first.join(table.read().select(F.col(table.key).alias("key")), "key", "left_anti")
        report = report.join(new.groupBy("load").agg(F.count(F.lit(1)).alias(name)), "load", "left")
    # One row per log file: few enough to be summed up in one task.
    report = report.join(_held(topics).withColumn("held", F.lit(True)), "load", "left")
    grown = F.sum(F.when(F.col("held"), 0).otherwise(F.col("valid_lines"))).over(Window.orderBy("load"))
    before = exposure_total(topics.read()).first()["newssum"]
    report = report.fillna(0, ["topics", "new_topics", "new_periods"]).withColumn("newssum", grown + F.lit(before))
    report.select("load", "lines", "valid_lines", "topics", "new_topics", "new_periods", "newssum").write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    for load in [row["load"] for row in report.select("load").orderBy("load").collect()]:
        for table, kind in ((topics, "topic"), (periods, "period")):
            delta = counts.where((F.col("kind") == kind) & (F.col("load") == load)).select(F.col("key").alias(table.key), "count")
            for _ in range(submissions):
                table.upsert_add(delta, _WRITER + load, 1)
    return report


def _held(table: CountTable) -> DataFrame:
    """The log files that a table holds already."""
    writers = table.loads().where(F.col("writer").startswith(_WRITER))
    return writers.select(F.expr(f"substring(writer, {len(_WRITER) + 1})").alias("load")).distinct()


def hourly_log_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hour's log file added to the stored tables, every load handed in twice."""
    run = run_folder(spark, "hourly-loads")
    return add_log_loads(log_lines(spark, data_dir), *lasting_tables(spark, run, data_dir), f"{run}/loads", submissions=2)
