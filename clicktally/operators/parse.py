"""Parsing click lines into records, plus the small relational helpers the jobs use.

Two validity rules exist and both are kept:

* ``parse_log`` (the streaming jobs' rule): keep lines with **exactly** six
  fields, drop everything else silently.
* ``parse_log_positional`` (the old batch loader's rule): take the **first**
  six fields, ignore extras, and fail the job on a short line -- or drop it,
  with ``on_short="drop"``.

Fields are counted after trailing commas are removed (see
``clicktally.functions.fields``).  Every operator is a plain projection or
filter, so Catalyst prunes unused fields and the parse runs inside generated
code with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.fields import (
    LOG_COLUMNS,
    field_count,
    row_key,
    strip_brackets,
    trimmed_line,
)
from clicktally.functions.util import col_of


def _fields(value: str):
    return F.split(trimmed_line(value), ",", -1)


def _keep(lines: DataFrame, value: str, keep) -> list[str]:
    if keep is None:
        return [c for c in lines.columns if c != value]
    return list(keep)


def parse_log(lines: DataFrame, value: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """Records of the lines that have exactly six fields; other lines are dropped.

    ``keep`` names input columns to carry along (all but ``value`` by default).
    """
    f = _fields(value)
    return lines.where(field_count(value) == len(LOG_COLUMNS)).select(
        *_keep(lines, value, keep),
        *[F.get(f, i).alias(name) for i, name in enumerate(LOG_COLUMNS)],
    )


def parse_log_positional(
    lines: DataFrame,
    value: str = "value",
    keep: Sequence[str] | None = None,
    on_short: str = "fail",
) -> DataFrame:
    """Records built from the first six fields of each line; later fields are ignored.

    With ``on_short="fail"`` a line with fewer than six fields (an empty line
    included) stops the job with an error.  The check is a filter, so it runs
    even when later steps use only some of the columns.  With
    ``on_short="drop"`` such lines are dropped.
    """
    n = field_count(value)
    need = len(LOG_COLUMNS)
    if on_short == "fail":
        sample = F.substring(F.coalesce(col_of(value), F.lit("NULL")), 1, 200)
        guard = F.when(n >= need, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("click line has fewer than six fields: "), sample))
        )
        lines = lines.where(guard)
    elif on_short == "drop":
        lines = lines.where(n >= need)
    else:
        raise ValueError("on_short must be 'fail' or 'drop'")
    f = _fields(value)
    return lines.select(
        *_keep(lines, value, keep),
        *[F.get(f, i).alias(name) for i, name in enumerate(LOG_COLUMNS)],
    )


def configured_columns(columns: str | Sequence[str]) -> list[str]:
    """Column names from a list or from a comma-separated setting (split like a line).

    At least two distinct names are required: the row key of an event is built
    from its first two fields.
    """
    if isinstance(columns, str):
        names = columns.rstrip(",").split(",")
    else:
        names = list(columns)
    if len(names) < 2:
        raise ValueError(f"at least two columns must be configured, got {names!r}")
    if len(set(names)) != len(names):
        raise ValueError(f"configured columns repeat a name: {names!r}")
    return names


def parse_delimited(
    lines: DataFrame,
    columns: str | Sequence[str],
    value: str = "value",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Lines whose field count equals the configured column count, as a name -> field map."""
    names = configured_columns(columns)
    f = _fields(value)
    return lines.where(field_count(value) == len(names)).select(
        *_keep(lines, value, keep),
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), f).alias("fields"),
    )


def split_log_fields(lines: DataFrame, value: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """Every line with its comma fields (trailing empty fields dropped)."""
    from clicktally.functions.fields import split_fields

    return lines.select(*_keep(lines, value, keep), split_fields(value).alias("fields"))


def clean_topics(log: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Each record's raw ``keywords`` and its cleaned topic ``name`` (brackets removed)."""
    return log.select(*keep, "keywords", strip_brackets("keywords").alias("name"))


def event_row_keys(log: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Archive row key ``uid,logtime,<id>`` of each record."""
    return log.select(id_col, row_key("uid", "logtime", id_col).alias("row_key"))


def project(df: DataFrame, columns: Sequence[str | int], names: Sequence[str] | None = None) -> DataFrame:
    """Pick columns by name or position and optionally rename them."""
    cols = [df.columns[c] if isinstance(c, int) else c for c in columns]
    if names is None:
        return df.select(*cols)
    if len(names) != len(cols):
        raise ValueError("names must match columns one to one")
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])


def sql_over_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Name a DataFrame as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose ``column`` lies in [lo, hi]; NULL is excluded."""
    return df.where(F.col(column).between(lo, hi))
