"""Re-sent heads of log files, and their views taken out of the count tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from spark_helpers import duck_rows, spark_rows

from clicktally.operators.parse import parse_log
from clicktally.operators.resent import resent_heads
from clicktally.plans.count_table_jobs import (
    BATCH_LOG_TO_COUNT_TABLES_SQL,
    lasting_tables,
    load_log_counts,
    withdraw_resent,
    withdraw_resent_views,
)
from clicktally.plans.log_jobs import log_lines
from clicktally.session import run_folder


def plain_heads(files: dict[str, list[tuple[int, str]]]) -> dict[str, tuple[int, int]]:
    """(line_id, length) per file, by comparing every end with its beginning."""
    found = {}
    for name, lines in files.items():
        runs = [next(group) for _, group in itertools.groupby((x for x in sorted(lines) if x[1]), key=lambda x: x[1])]
        values = [value for _, value in runs]
        for k in range(len(runs) // 2, 0, -1):
            if values[:k] == values[-k:]:
                found[name] = (runs[-k][0], k)
                break
    return found


def test_heads_equal_a_comparison_of_every_end(spark):
    rng = random.Random(5)
    files = {}
    for i in range(150):
        body = [rng.choice(["a", "b", "天", ""][: rng.randint(1, 4)]) for _ in range(rng.randint(1, 14))]
        body += body[: rng.randint(0, len(body))]
        files[f"f{i}"] = [(1000 * i + j, value) for j, value in enumerate(body)]
    rows = [(name, line_id, value) for name, lines in files.items() for line_id, value in lines]
    table = spark.createDataFrame(rows, "file_name STRING, line_id BIGINT, value STRING")
    got = {r["file_name"]: (r["line_id"], r["length"]) for r in resent_heads(table).collect()}
    want = plain_heads(files)
    assert got == want and 20 < len(want) < 150
    assert resent_heads(table.limit(0)).count() == 0


def test_views_of_resent_heads_are_withdrawn_once(spark, sf_small):
    files = defaultdict(list)
    for name, line_id, value in duck_rows(sf_small, "SELECT file_name, line_id, value FROM log_lines"):
        files[name].append((line_id, value))
    heads = plain_heads(files)
    less = Counter()
    for name, (first, _) in heads.items():
        for line_id, value in files[name]:
            fields = value.rstrip(",").split(",")
            if line_id >= first and len(fields) == 6:
                less["newscount", fields[2].replace("[", "").replace("]", "")] += 1
                less["periodcount", fields[0]] += 1
    want = {(t, k): n - less[t, k] for t, k, n in duck_rows(sf_small, BATCH_LOG_TO_COUNT_TABLES_SQL)}
    assert less
    assert {(t, k): n for t, k, n in spark_rows(withdraw_resent_views(spark, sf_small))} == want

    run = run_folder(spark, "resent-test")
    topics, periods = lasting_tables(spark, run, sf_small)
    lines = log_lines(spark, sf_small)
    load_log_counts(parse_log(lines, keep=[]), topics, periods, "batch-load:1", 1, f"{run}/loads", show=False)
    for _ in range(2):
        withdraw_resent(lines, topics, periods, f"{run}/resent")
    assert dict(spark_rows(topics.read())) == {k: n for (t, k), n in want.items() if t == "newscount"}
