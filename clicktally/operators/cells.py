"""Archiving click events as keyed wide-column cells, and reading them back.

An event becomes one cell per configured column, all under the event's row
key ``uid,logtime,<event id>``; values are kept verbatim, brackets included.
The event id makes keys unique, so repeated lines are separate events and
nothing is merged or lost.  A separate ingest counter counts every received
line, valid or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.fields import LOG_COLUMNS, field_count, row_key, trimmed_line
from clicktally.operators.parse import configured_columns

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
COUNTER_SCHEMA = "row_key STRING, family STRING, qualifier STRING, count BIGINT"


def to_cells(events: DataFrame, columns: Sequence[str] = LOG_COLUMNS, family: str = "log") -> DataFrame:
    """One ``(row_key, family, qualifier, value)`` row per event ``(row_key, f)`` and column.

    The cells of an event follow each other, ordered by qualifier; events keep their order.
    """
    cells = [
        F.struct(F.lit(name).alias("qualifier"), F.get("f", F.lit(i)).alias("value"))
        for name, i in sorted((name, i) for i, name in enumerate(columns))
    ]
    return events.select("row_key", F.lit(family).alias("family"), F.inline(F.array(*cells)))


def event_fields(lines: DataFrame, columns: Sequence[str], value: str = "value", id_col: str = "line_id") -> DataFrame:
    """``(row_key, f)`` of every line whose field count equals the configured column count.

    The row key is built from the second and first fields (uid, logtime) and
    the line's id.
    """
    f = F.split(trimmed_line(value), ",", -1)
    return lines.where(field_count(value) == len(columns)).select(
        row_key(F.get(f, 1), F.get(f, 0), id_col).alias("row_key"), f.alias("f")
    )


def event_cells(
    lines: DataFrame,
    columns: str | Sequence[str] = LOG_COLUMNS,
    family: str = "log",
    value: str = "value",
    id_col: str = "line_id",
) -> DataFrame:
    """Cells of every line whose field count equals the configured column count."""
    cols = configured_columns(columns)
    return to_cells(event_fields(lines, cols, value, id_col), cols, family)


def cells_to_records(cells: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """One record per row key, each column taken from the cell with that qualifier.

    A missing cell gives NULL.  The cells of one event are usually written by
    one task, so the partial aggregate folds them before the shuffle.
    """
    cols = list(columns)
    return cells.groupBy("row_key").pivot("qualifier", cols).agg(F.max("value")).select("row_key", *cols)


def ingest_count(
    lines: DataFrame, family: str = "log", row: str = "incRow", column: str = "iCol"
) -> DataFrame:
    """The ingest counter cell: every received line counts, with no validity check.

    An empty ``column`` turns the counter off and gives no row.
    """
    if not column:
        return lines.sparkSession.createDataFrame([], COUNTER_SCHEMA)
    return lines.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(row).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(column).alias("qualifier"),
        "count",
    )
