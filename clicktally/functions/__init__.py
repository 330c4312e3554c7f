"""Column -> Column expressions: field splitting, tokenizers, keys and decoding."""

from clicktally.functions.encoding import decode_utf8, is_valid_utf8
from clicktally.functions.fields import (
    LOG_COLUMNS,
    field_count,
    format_pair,
    narrow_count,
    row_key,
    split_fields,
    strip_brackets,
    trimmed_line,
)
from clicktally.functions.tokens import (
    split_lines,
    split_nonempty,
    split_space,
    split_whitespace,
    tokenizer,
)

__all__ = [
    "LOG_COLUMNS",
    "decode_utf8",
    "field_count",
    "format_pair",
    "is_valid_utf8",
    "narrow_count",
    "row_key",
    "split_fields",
    "split_lines",
    "split_nonempty",
    "split_space",
    "split_whitespace",
    "strip_brackets",
    "tokenizer",
    "trimmed_line",
]
