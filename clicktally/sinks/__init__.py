"""Count tables and file sinks."""

from clicktally.sinks.count_table import CountTable, merged
from clicktally.sinks.files import (
    pair_lines,
    preview,
    tab_lines,
    write_cells,
    write_json,
    write_pair_text,
    write_tab_text,
)
__all__ = [
    "CountTable",
    "merged",
    "pair_lines",
    "preview",
    "tab_lines",
    "write_cells",
    "write_json",
    "write_pair_text",
    "write_tab_text",
]
