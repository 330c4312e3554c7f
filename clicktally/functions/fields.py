"""Column expressions over click-log lines.

A click line is ``logtime,uid,keywords,resultno,clickno,url``: comma separated,
no header, no quoting and no trimming.  Collectors often append stray commas,
and the historical loaders split with Java's ``String.split(",")``, which drops
trailing empty fields before counting them.  The expressions here reproduce
that rule with native Spark functions so that parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.functions.util import col_of

# The six fields of a click line, in file order.
LOG_COLUMNS = ("logtime", "uid", "keywords", "resultno", "clickno", "url")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def trimmed_line(line) -> Column:
    """The line with every trailing comma removed."""
    return F.rtrim(col_of(line), F.lit(","))


def split_fields(line) -> Column:
    """Comma fields of a line, trailing empty fields dropped.

    An empty line, or a line of only commas, has one empty field.  Leading and
    inner empty fields are kept, and fields are verbatim.
    """
    t = trimmed_line(line)
    return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, ",", -1))


def field_count(line) -> Column:
    """Number of fields ``split_fields`` gives, computed without building the array.

    After trailing commas are removed, the count is one more than the number of
    commas left.  NULL stays NULL.
    """
    t = trimmed_line(line)
    return (F.length(t) - F.length(F.translate(t, ",", "")) + 1).cast("int")


def strip_brackets(topic) -> Column:
    """Remove every ``[`` and ``]`` from a topic, wherever it occurs."""
    return F.translate(col_of(topic), "[]", "")


def row_key(uid, logtime, event_id=None) -> Column:
    """Archive row key ``uid,logtime[,event_id]``; fields are used verbatim."""
    parts = [col_of(uid), col_of(logtime)]
    if event_id is not None:
        parts.append(col_of(event_id).cast("string"))
    return F.concat_ws(",", *parts)


def format_pair(a, b, sep: str = "@") -> Column:
    """Render two values as ``a<sep>b``; a NULL prints as ``null``."""

    def text(c):
        return F.coalesce(col_of(c).cast("string"), F.lit("null"))

    return F.concat(text(a), F.lit(sep), text(b))


def narrow_count(count, what: str = "count") -> Column:
    """A 64-bit count as a 32-bit integer, raising instead of wrapping on overflow."""
    c = col_of(count)
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of 32-bit range: "), c.cast("string")))
    ).cast("int")
