"""Archive jobs: click events as keyed cells, the ingest counter, and reading back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktally.functions.fields import LOG_COLUMNS
from clicktally.operators import cells as cell_ops
from clicktally.operators.parse import configured_columns
from clicktally.plans.log_jobs import VALID_LOG_CTE, log_lines
from clicktally.session import run_folder
from clicktally.sinks.files import write_cells

# DuckDB: the cells of every valid line, one SELECT per configured column.
_KEYED = VALID_LOG_CTE + ", keyed AS (SELECT uid || ',' || logtime || ',' || CAST(line_id AS VARCHAR) AS row_key, * FROM log)"
EVENT_CELLS_SQL = _KEYED + " " + " UNION ALL ".join(
    f"SELECT row_key, 'log' AS family, '{c}' AS qualifier, {c} AS value FROM keyed" for c in LOG_COLUMNS
)
ARCHIVE_EVENTS_TO_CELLS_SQL = EVENT_CELLS_SQL
CELLS_TO_RECORDS_SQL = _KEYED + " SELECT row_key, " + ", ".join(LOG_COLUMNS) + " FROM keyed"
INGEST_COUNTER_SQL = "SELECT 'incRow' AS row_key, 'log' AS family, 'iCol' AS qualifier, count(*) AS count FROM log_lines"


def archive_log(
    lines: DataFrame,
    folder: str,
    columns: str | Sequence[str] = LOG_COLUMNS,
    family: str = "log",
    counter_column: str = "iCol",
    order: str = "global",
) -> tuple[str, str]:
    """Write the cells of every valid event and the ingest counter row under ``folder``.

    Cells go to ``<folder>/cells`` ordered by row key (``order`` as in
    ``write_cells``), the counter to ``<folder>/counter``; both folders are
    new.  Fewer than two configured columns is rejected before anything is
    read.
    """
    names = configured_columns(columns)
    cells_path, counter_path = f"{folder}/cells", f"{folder}/counter"
    write_cells(cell_ops.event_fields(lines, names), cells_path, names, family, order)
    cell_ops.ingest_count(lines, family, column=counter_column).write.mode("errorifexists").parquet(counter_path)
    return cells_path, counter_path


def archive_events_to_cells(spark: SparkSession, data_dir: str, family: str = "log") -> DataFrame:
    """Archive the click log as cells plus an ingest counter; returns the archived cells."""
    cells_path, _ = archive_log(log_lines(spark, data_dir), run_folder(spark, "archive"), LOG_COLUMNS, family)
    return spark.read.parquet(cells_path)


def ingest_counter(spark: SparkSession, data_dir: str, family: str = "log") -> DataFrame:
    """The ingest counter cell over every received line."""
    return cell_ops.ingest_count(log_lines(spark, data_dir), family)


def event_cells(spark: SparkSession, data_dir: str, family: str = "log") -> DataFrame:
    """One cell per valid event and configured column."""
    return cell_ops.event_cells(log_lines(spark, data_dir), LOG_COLUMNS, family)


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the click log, then rebuild one record per row key from the archived cells."""
    cells_path, _ = archive_log(log_lines(spark, data_dir), run_folder(spark, "archive"))
    return cell_ops.cells_to_records(spark.read.parquet(cells_path), LOG_COLUMNS)
