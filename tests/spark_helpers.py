"""Helpers of the tests: the data folder, a DuckDB view of the tables, row and plan comparison."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

import duckdb

TABLES = ("log_lines", "log_messages", "newscount", "periodcount", "text_lines", "people", "stu", "documents")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view of the same name."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(data_dir).sql(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (got {len(got)}, want {len(want)})"


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
