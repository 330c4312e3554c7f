"""Tokenizers for plain text and the line splitter for whole documents.

Three word counts have always used three different rules, and they give
different answers on blank lines and doubled spaces, so all three are kept:

* ``split_whitespace`` -- runs of space, tab, LF, VT, FF or CR.  A leading run
  yields one empty first token, trailing runs yield nothing, an empty line
  yields ``[""]`` and a line of only whitespace yields ``[]``.
* ``split_space`` -- every single space.  Doubled spaces give empty tokens,
  trailing empty tokens are dropped, tabs do not split.
* ``split_nonempty`` -- maximal runs of characters other than space, tab, LF,
  CR and FF.  Never an empty token; vertical tab stays inside a token.

U+3000 and the no-break space are word characters for all three.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.functions.util import col_of, empty_string_array

# Whitespace for split_whitespace: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# One character that is not whitespace for split_whitespace.
NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"
# Separators for split_nonempty: space, tab, LF, CR, FF (not VT).
NONEMPTY_TOKEN = r"[^ \t\n\r\f]+"


def split_whitespace(line) -> Column:
    """Runs of non-whitespace, plus one empty first token after leading whitespace.

    Written as one extraction and an anchored check so that no regular
    expression runs twice over a line.
    """
    v = col_of(line)
    leading = F.when(v.rlike(r"\A" + WHITESPACE_CLASS + "+" + NON_WHITESPACE), F.array(F.lit(""))).otherwise(
        empty_string_array()
    )
    return F.when(v == "", F.array(F.lit(""))).otherwise(
        F.concat(leading, F.regexp_extract_all(v, F.lit(NON_WHITESPACE + "+"), 0))
    )


def split_space(line) -> Column:
    v = col_of(line)
    body = F.rtrim(v)  # rtrim without a trim string strips U+0020 only
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(body == "", empty_string_array())
        .otherwise(F.split(body, " ", -1))
    )


def split_nonempty(line) -> Column:
    return F.regexp_extract_all(col_of(line), F.lit(NONEMPTY_TOKEN), 0)


def split_lines(text) -> Column:
    """Lines of a document cut at LF, CRLF or CR.

    A final line break starts no further line; NULL and empty text give no
    line; a text of a single line break is one empty line.  CR and CRLF are
    first turned into LF so the split itself needs no alternation, and a
    trailing break is dropped by position, not by another pattern.
    """
    t = col_of(text)
    lines = F.split(F.regexp_replace(t, "\r\n?", "\n"), "\n", -1)
    ends_with_break = t.endswith("\n") | t.endswith("\r")
    return (
        F.when(t.isNull() | (t == ""), empty_string_array())
        .when(ends_with_break, F.slice(lines, 1, F.size(lines) - 1))
        .otherwise(lines)
    )


TOKENIZERS = {
    "whitespace": split_whitespace,
    "space": split_space,
    "nonempty": split_nonempty,
}


def tokenizer(name: str):
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; expected one of {sorted(TOKENIZERS)}") from None
