"""Input-quality checks: quarantine, field histograms, repeats and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.encoding import decode_utf8, is_valid_utf8
from clicktally.functions.fields import LOG_COLUMNS, field_count


def quarantine(lines: DataFrame, value: str = "value", keep=("line_id", "file_name", "line_no")) -> DataFrame:
    """Every line that does not have exactly six fields, with its field count.

    Together with ``parse_log`` every input line lands in exactly one of the
    two outputs (a NULL line is quarantined with a NULL count).
    """
    n = field_count(value)
    return lines.where(n.isNull() | (n != len(LOG_COLUMNS))).select(*keep, value, n.alias("field_count"))


def field_count_histogram(lines: DataFrame, value: str = "value") -> DataFrame:
    """Number of lines per field count: ``(field_count, lines)``."""
    return lines.groupBy(field_count(value).alias("field_count")).agg(F.count(F.lit(1)).alias("lines"))


def file_quality(lines: DataFrame, file_col: str = "file_name", value: str = "value") -> DataFrame:
    """Per log file: all lines, valid (six-field) lines, malformed lines and empty lines.

    Files are few and their partial aggregates tiny, so this is one cheap
    shuffle even over a very large log.
    """
    n = field_count(value)
    valid = F.coalesce(n == len(LOG_COLUMNS), F.lit(False))
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid & (F.coalesce(F.col(value), F.lit("")) != "")).alias("malformed_lines"),
        F.count_if(F.coalesce(F.col(value), F.lit("")) == "").alias("empty_lines"),
    )


def repeated_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-empty line values held by two or more rows: ``(value, occurrences)``."""
    return (
        lines.where(F.col(value) != "")
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def invalid_messages(records: DataFrame) -> DataFrame:
    """Queue records that cannot become a valid click line, with the first reason that applies.

    ``null`` (no value), ``encoding`` (not UTF-8) or ``fields`` (not exactly
    six fields once decoded).
    """
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~is_valid_utf8("value"), F.lit("encoding"))
        .when(field_count(decode_utf8("value")) != len(LOG_COLUMNS), F.lit("fields"))
    )
    return records.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def consistency_report(
    lines: DataFrame, topics: DataFrame, periods: DataFrame, cells: DataFrame, value: str = "value"
) -> DataFrame:
    """One-row reconciliation of a click log with what was made of it; fails when a law does not hold.

    ``lines`` counts all rows and ``valid_lines`` those with six fields; ``topic_total`` and ``period_total``
    are the sums of the counts in ``topics`` and ``periods``, which the columns of these names number;
    ``cells`` counts the archive's cells.  Laws: both totals equal ``valid_lines``, and ``cells`` is six times it.
    """
    names = ["lines", "valid_lines", "topic_total", "period_total", "cells", "topics", "periods"]
    every = F.count(F.lit(1))
    parts = [
        lines.agg(every.alias("lines"), F.count_if(field_count(value) == len(LOG_COLUMNS)).alias("valid_lines")),
        topics.agg(F.sum("count").alias("topic_total"), every.alias("topics")),
        periods.agg(F.sum("count").alias("period_total"), every.alias("periods")),
        cells.agg(every.alias("cells")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    row = rows.agg(*(F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names))
    laws = (
        (F.col("topic_total") == F.col("valid_lines"))
        & (F.col("period_total") == F.col("valid_lines"))
        & (F.col("cells") == F.col("valid_lines") * len(LOG_COLUMNS))
    )
    message = F.concat(F.lit("click log does not reconcile: "), F.to_json(F.struct(*names)))
    return row.where(F.when(laws, F.lit(True)).otherwise(F.raise_error(message)))
