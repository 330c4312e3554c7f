"""Decoding of message-queue payloads.

Queue values are raw bytes.  Most are UTF-8, but some producers write a legacy
code page or cut a value inside a multi-byte character.  Values are always
read as UTF-8: each maximal invalid byte subsequence becomes one U+FFFD, so no
record is lost and valid text decodes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.functions.util import col_of


def raw_text(value) -> Column:
    """The bytes reinterpreted as a string, without validation."""
    return col_of(value).cast("string")


def decode_utf8(value) -> Column:
    """UTF-8 text of a binary value with invalid sequences replaced; NULL stays NULL."""
    return F.make_valid_utf8(raw_text(value))


def is_valid_utf8(value) -> Column:
    """Whether a binary value is well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(raw_text(value))
