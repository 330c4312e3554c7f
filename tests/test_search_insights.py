"""Completions, bursts, last clicks before queue records, and live sessions."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from spark_helpers import assert_same_rows, duck_rows, plan_text, spark_rows

from clicktally.operators.bursts import burst_runs, topic_bursts
from clicktally.operators.completions import topic_completions
from clicktally.operators.last_click import with_last_click
from clicktally.plans import insight_jobs, queue_jobs
from clicktally.plans.log_jobs import VALID_LOG_CTE
from clicktally.session import run_folder
from clicktally.sources.queue import MESSAGE_SCHEMA, replay_stream
from clicktally.streaming.sessions import PAUSE, joined, read_sessions, start_user_sessions

START = datetime(2026, 11, 14, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_completions_equal_their_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(insight_jobs.topic_completions(spark, data_dir))
    assert_same_rows(got, duck_rows(data_dir, insight_jobs.TOPIC_COMPLETIONS_SQL))


def test_completions_are_limited_before_the_shuffle(spark):
    counts = spark.createDataFrame([("ab", 2), ("a", 2), ("", 9), ("天气", 1)], "name STRING, count BIGINT")
    found = topic_completions(counts, 1)
    limits = [line for line in plan_text(found, "simple").splitlines() if "WindowGroupLimit" in line]
    assert len(limits) == 2 and limits[-1].endswith("Partial")
    assert sorted(spark_rows(found)) == [("a", 1, "a", 2), ("ab", 1, "ab", 2), ("天", 1, "天气", 1), ("天气", 1, "天气", 1)]


def _cheapest(own: list[int], lines: list[int], share: float) -> list[tuple[int, int, int]]:
    """Bursts by trying every way through the minutes."""

    def cost(way: tuple[int, ...]) -> tuple[float, int]:
        total = 0.0
        for i, state in enumerate(way):
            q = 5 * share if state else share
            total -= own[i] * math.log(q) + (lines[i] - own[i]) * math.log(1 - q)
            total += math.log(len(way)) if state and (i == 0 or not way[i - 1]) else 0
        return round(total, 9), sum(way)

    way = min(itertools.product((0, 1), repeat=len(own)), key=cost)
    runs, i = [], 0
    for state, group in itertools.groupby(way):
        n = len(list(group))
        if state:
            runs.append((i + 1, i + n, sum(own[i : i + n])))
        i += n
    return runs


def test_bursts_equal_trying_all_ways(spark):
    rng = np.random.default_rng(2)
    several = 0
    for _ in range(60):
        lines = rng.integers(20, 60, 10)
        own = np.minimum(rng.poisson(rng.choice([0, 0.3, 12], 10, p=[0.5, 0.2, 0.3])), lines)
        share = float(rng.uniform(0.02, 0.19))
        at = np.flatnonzero(own)
        before = np.cumsum(lines) - lines
        got = burst_runs((at + 1).tolist(), own[at].tolist(), before[at].tolist(), lines[at].tolist(), share, math.log(10))
        want = _cheapest(own.tolist(), lines.tolist(), share)
        assert got == want
        several += len(want) > 1
    assert several > 5


def test_bursts_of_made_up_views(spark):
    """Made-up views: 'storm' is searched a lot around midnight, 'usual' all the time."""
    rows = [("usual", "2026-11-14", m) for m in range(1430, 1440) for _ in range(20)]
    rows += [("usual", "2026-11-15", m) for m in range(10) for _ in range(20)]
    rows += [(f"t{i}", "2026-11-15", i % 10) for i in range(10)]
    rows += [("storm", "2026-11-14", 1439)] * 8 + [("storm", "2026-11-15", 0)] * 9 + [("storm", "2026-11-15", 7)]
    views = spark.createDataFrame(rows, "name STRING, day STRING, minute INT")
    assert spark_rows(topic_bursts(views)) == [("storm", "2026-11-14", 1439, "2026-11-15", 0, 17)]
    assert topic_bursts(views.limit(0)).count() == 0


def test_bursts_of_the_log_equal_a_walk_over_every_minute(spark, sf_small):
    log = spark_rows(insight_jobs.topic_bursts(spark, sf_small))
    views = duck_rows(
        sf_small,
        VALID_LOG_CTE
        + """ SELECT replace(replace(l.keywords, '[', ''), ']', ''), left(regexp_extract(t.file_name, '[^/]*$'), 10),
              regexp_extract(l.logtime, '^ *([0-9]{1,2}):([0-9]{2}):[0-9]{2}(\\.[0-9]+)? *$', ['h', 'm'])
              FROM log l JOIN log_lines t USING (line_id)""",
    )
    timed = [(n, d, int(dict(t)["h"]) * 60 + int(dict(t)["m"])) for n, d, t in views if dict(t)["h"]]
    lines = Counter((d, m) for _, d, m in timed)
    series = sorted(lines)
    seen = defaultdict(Counter)
    for n, d, m in timed:
        seen[n][d, m] += 1
    want = []
    for name, own in seen.items():
        p = sum(own.values()) / len(timed)
        if p >= 0.2:
            continue
        ways = [(0.0, 0, ()), (math.inf, 0, ())]
        for i, minute in enumerate(series):
            r, d = own[minute], lines[minute]
            calm, burst = (-r * math.log(q) - (d - r) * math.log(1 - q) for q in (p, 5 * p))
            start = (ways[0][0] + math.log(len(series)), *ways[0][1:])
            least = min(ways, key=lambda w: w[:2])
            go_on = min(start, ways[1], key=lambda w: w[:2])
            ways = [(least[0] + calm, *least[1:]), (go_on[0] + burst, go_on[1] + 1, (*go_on[2], i))]
        places = min(ways, key=lambda w: w[:2])[2]
        for _, run in itertools.groupby(enumerate(places), key=lambda x: x[1] - x[0]):
            run = [series[i] for _, i in run]
            want.append((name, *run[0], *run[-1], sum(own[m] for m in run)))
    assert want
    assert_same_rows(log, want)


def test_last_clicks_equal_a_plain_search(spark, sf_small):
    got = spark_rows(insight_jobs.messages_with_last_click(spark, sf_small))
    assert len(got) == queue_jobs.topic_counts_of_records(queue_jobs.messages(spark, sf_small)).agg(F.sum("count")).first()[0]
    assert sum(r[4] is not None for r in got) > 0
    clicks = defaultdict(list)
    sql = VALID_LOG_CTE + """
        SELECT l.uid, left(regexp_extract(t.file_name, '[^/]*$'), 10), trim(l.logtime), line_id,
               replace(replace(l.keywords, '[', ''), ']', ''), l.url
        FROM log l JOIN log_lines t USING (line_id)
        WHERE regexp_full_match(l.logtime, ' *[0-9]{1,2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)? *')"""
    for uid, day, time, line_id, name, url in duck_rows(sf_small, sql):
        h, m, s = time.split(".")[0].split(":")
        at = datetime.fromisoformat(day).replace(tzinfo=None) + timedelta(hours=int(h), minutes=int(m), seconds=int(s))
        clicks[uid].append((at, line_id, name, url))
    times = queue_jobs.messages(spark, sf_small).select("partition", "offset", F.unix_micros("timestamp")).distinct().collect()
    at = {(p, o): datetime(1970, 1, 1) + timedelta(microseconds=t) for p, o, t in times}
    for partition, offset, uid, _, *last in got:
        earlier = [c for c in clicks[uid] if c[0] < at[partition, offset]] if uid not in ("", "-") else []
        time, _, name, url = max(earlier, default=(None,) * 4)
        assert last == [name, url, time]


def test_last_click_lies_before_the_record(spark):
    clicks = spark.createDataFrame(
        [("u", 10, 1, "a", "x"), ("u", 10, 3, "c", "z"), ("u", 10, 2, "b", "y"), ("u", 12, 4, "d", "w"), ("-", 1, 5, "e", "v")],
        "uid STRING, second BIGINT, line_id BIGINT, name STRING, url STRING",
    )
    events = spark.createDataFrame(
        [("u", 10_000_000), ("u", 10_000_001), ("u", 12_000_000), ("u", 12_500_000), ("u", 12_500_000), ("-", 5_000_000)],
        "uid STRING, t BIGINT",
    )
    found = with_last_click(events.select("uid", F.timestamp_micros("t").alias("timestamp"), "t"), clicks)
    got = sorted((r["t"], r["last_name"] or "") for r in found.collect())
    assert got == [(5_000_000, ""), (10_000_000, ""), (10_000_001, "c"), (12_000_000, "c"), (12_500_000, "d"), (12_500_000, "d")]


def _records(spark, clicks: list[tuple[str, float]]):
    """Made-up queue records of clicks at minutes after ``START``."""
    rows = [
        (None, f"10:00:00,{uid},[rain],1,1,u".encode(), "clicklog", 0, i, START + timedelta(minutes=minute), 0)
        for i, (uid, minute) in enumerate(clicks)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_live_sessions_join_late_clicks_and_continue_after_a_restart(spark):
    run = run_folder(spark, "sessions-test")
    batches = [
        [("a", 0), ("a", 50), ("a", 50), ("b", 0), ("-", 0), ("", 1)],  # two sessions of a
        [("a", 25), ("b", 30), ("b", 60.001)],  # joined by a late click; a pause of exactly 30 minutes doesn't end one
        [("c", 60 * 60)],  # far later: the sessions above are closed
        [("a", 60 * 60 + 1), ("c", 60 * 60 + 5)],
    ]
    seen = []
    for i, batch in enumerate(batches):
        _records(spark, batch).coalesce(1).write.parquet(f"{run}/input/part-{i}")
        records = replay_stream(spark, f"{run}/input/part-*", MESSAGE_SCHEMA)
        query = start_user_sessions(records, f"{run}/sessions", f"{run}/checkpoint", trigger={"availableNow": True}, state_partitions=2)
        query.awaitTermination()
        minute = (F.unix_micros("start_time") - int(START.timestamp() * 1_000_000)) / 60_000_000
        seen.append(sorted(read_sessions(spark, f"{run}/sessions").select("uid", minute.cast("int"), "clicks").collect()))
    assert seen[0] == [("a", 0, 1), ("a", 50, 2), ("b", 0, 1)]
    assert seen[1] == [("a", 0, 4), ("b", 0, 2), ("b", 60, 1)]
    assert seen[2] == [*seen[1], ("c", 3600, 1)]
    assert seen[3] == [("a", 0, 4), ("a", 3601, 1), ("b", 0, 2), ("b", 60, 1), ("c", 3600, 2)]
    closed = spark.read.parquet(f"{run}/sessions").where("closed").select("uid", "first").collect()
    assert len(closed) == len(set(closed)) == 3


def test_partial_sessions_join_in_any_order():
    times = [0, 5, PAUSE + 5, 2 * PAUSE + 6, 2 * PAUSE + 7]
    want = [(0, PAUSE + 5, 3), (2 * PAUSE + 6, 2 * PAUSE + 7, 2)]
    for order in itertools.permutations(times):
        known: list = []
        for t in order:
            known = joined([*known, (t, t, 1)])
        assert known == want
