"""Streams end where the batch jobs end, for any split into micro-batches and across restarts.

Input lines are built here: the click-log fixture cases (repeats, brackets,
CJK, the empty topic, short, long and empty lines) sent as several files, one
micro-batch each.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from spark_helpers import spark_rows

from clicktally.operators import counts as count_ops
from clicktally.operators.parse import parse_log
from clicktally.operators.words import word_count
from clicktally.session import run_folder
from clicktally.sinks.count_table import CountTable, merged
from clicktally.sources.queue import MESSAGE_SCHEMA, decode_messages, kafka_options, replay_stream
from clicktally.streaming.archive import queue_event_ids
from clicktally.streaming.counts import await_all, start_delta_counts, start_running_totals
from clicktally.streaming.words import start_word_batches, start_word_totals

LINES = [
    "00:00:01,u1,[rain],1,1,example.com/a",
    "00:00:01,u1,[rain],1,1,example.com/a",
    "00:00:01,u2,rain,2,1,example.com/b",
    "00:00:02,u3,[Rain],1,1,example.com/c",
    "00:00:02,u3,[天气],1,2,example.com/d",
    "00:00:03,u4,[it's [new]],1,1,example.com/e",
    "00:00:03,u5,,1,1,example.com/f",
    "00:00:01,u6,[rain],1,1,example.com/g,,",
    "00:00:04,u7,[rain],1,1,",
    "00:00:04,u8,[rain,snow],1,1,example.com/h",
    "",
]
BATCHES = [LINES[0:4], LINES[4:7], LINES[7:11]]
NOW = {"availableNow": True}


def stage_batches(spark, folder, batches, phase=1):
    offset = 0
    for i, batch in enumerate(batches):
        rows = [(offset + j, v) for j, v in enumerate(batch)]
        offset += len(batch)
        spark.createDataFrame(rows, "line_id BIGINT, value STRING").coalesce(1).write.parquet(
            f"{folder}/phase-{phase}-{i:03d}"
        )


def line_stream(spark, folder):
    return replay_stream(spark, f"{folder}/phase-*", "line_id BIGINT, value STRING").select("value")


def stored(spark):
    return spark.createDataFrame([("rain", 5), ("snow", 3)], "name STRING, count BIGINT")


def new_stores(spark, run):
    topics = CountTable(spark, f"{run}/newscount", "name")
    topics.upsert_add(stored(spark), "seed", 0)
    periods = CountTable(spark, f"{run}/periodcount", "logtime")
    return topics, periods


def batch_result(spark):
    log = parse_log(spark.createDataFrame([(v,) for v in LINES], "value STRING"), keep=[])
    return (
        dict(spark_rows(merged(stored(spark), count_ops.topic_counts(log), "name"))),
        dict(spark_rows(count_ops.period_counts(log))),
    )


def test_delta_stream_equals_batch(spark):
    run = run_folder(spark, "delta-stream-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    topics, periods = new_stores(spark, run)
    await_all([start_delta_counts(line_stream(spark, f"{run}/in"), topics, periods, f"{run}/ckpt", NOW)])
    want_topics, want_periods = batch_result(spark)
    assert dict(spark_rows(topics.read())) == want_topics
    assert dict(spark_rows(periods.read())) == want_periods
    assert want_topics["rain"] == 5 + 4 and want_periods["00:00:01"] == 4


def test_delta_stream_replayed_batch_is_not_added_twice(spark):
    run = run_folder(spark, "delta-replay-test")
    stage_batches(spark, f"{run}/in", BATCHES[:2])
    topics, periods = new_stores(spark, run)

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up crash after the write, before the commit")

    q = start_delta_counts(line_stream(spark, f"{run}/in"), topics, periods, f"{run}/ckpt", NOW, on_batch=crash)
    with pytest.raises(Exception, match="made-up crash"):
        q.awaitTermination()
    stage_batches(spark, f"{run}/in", BATCHES[2:], phase=2)
    await_all([start_delta_counts(line_stream(spark, f"{run}/in"), topics, periods, f"{run}/ckpt", NOW)])
    want_topics, want_periods = batch_result(spark)
    assert dict(spark_rows(topics.read())) == want_topics
    assert dict(spark_rows(periods.read())) == want_periods


def test_running_totals_replace_and_survive_restart(spark):
    run = run_folder(spark, "totals-test")
    stage_batches(spark, f"{run}/in", BATCHES[:2])
    topics, periods = new_stores(spark, run)

    def crash(table, batch_id):
        if table == "periods" and batch_id == 1:
            raise RuntimeError("made-up crash between the two tables")

    queries = start_running_totals(line_stream(spark, f"{run}/in"), topics, periods, f"{run}/ckpt", NOW, on_batch=crash)
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            assert "made-up crash" in str(exc)
    stage_batches(spark, f"{run}/in", BATCHES[2:], phase=2)
    await_all(start_running_totals(line_stream(spark, f"{run}/in"), topics, periods, f"{run}/ckpt", NOW))
    log = parse_log(spark.createDataFrame([(v,) for v in LINES], "value STRING"), keep=[])
    totals = dict(spark_rows(count_ops.topic_counts(log)))
    got = dict(spark_rows(topics.read()))
    assert got == {**{"snow": 3}, **totals}
    assert got["rain"] == 4
    assert dict(spark_rows(periods.read())) == dict(spark_rows(count_ops.period_counts(log)))


def test_queue_records_decode_into_the_delta_stream(spark):
    run = run_folder(spark, "queue-stream-test")
    # Made-up queue records: one in a legacy code page, a NULL value, a retry.
    payloads = [LINES[0].encode(), "00:00:09,u9,[天气],1,1,x".encode("gbk"), None, LINES[0].encode()]
    rows = [(None, v, "clicklog", 0, i, None, 0) for i, v in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{run}/in/phase-1")
    topics, periods = new_stores(spark, run)
    lines = decode_messages(replay_stream(spark, f"{run}/in/phase-*", MESSAGE_SCHEMA))
    await_all([start_delta_counts(lines, topics, periods, f"{run}/ckpt", NOW)])
    got = dict(spark_rows(topics.read()))
    assert got["rain"] == 7 and sum(got.values()) == 5 + 3 + 3
    assert any("�" in k for k in got)


def test_word_streams_equal_batch_word_count(spark):
    run = run_folder(spark, "word-stream-test")
    text = ["a b  a", " a", "", "   ", "x\ty a", "a\r"]
    stage_batches(spark, f"{run}/in", [text[:2], text[2:4], text[4:]])
    want = dict(spark_rows(word_count(spark.createDataFrame([(t,) for t in text], "value STRING"), "space")))
    totals = CountTable(spark, f"{run}/totals", "value")
    await_all([start_word_totals(line_stream(spark, f"{run}/in"), totals, f"{run}/ckpt-totals", NOW, show=0)])
    assert dict(spark_rows(totals.read())) == want
    batches = CountTable(spark, f"{run}/batches", "word")
    await_all([start_word_batches(line_stream(spark, f"{run}/in"), batches, f"{run}/ckpt-batches", NOW)])
    per_batch = batches.batches()
    assert per_batch.select("batch_id").distinct().count() == 3
    summed = dict(spark_rows(per_batch.groupBy("word").agg(F.sum("count"))))
    assert summed == want and want[""] == 3


def test_stream_archive_and_counter_match_batch(spark):
    from clicktally.operators.cells import event_cells
    from clicktally.streaming.archive import start_cell_archive, start_ingest_counter

    run = run_folder(spark, "archive-stream-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    stream = replay_stream(spark, f"{run}/in/phase-*", "line_id BIGINT, value STRING")
    counter = CountTable(spark, f"{run}/counter", "row_key")
    await_all([
        start_cell_archive(stream, f"{run}/cells", f"{run}/ckpt-cells", trigger=NOW),
        start_ingest_counter(stream, counter, f"{run}/ckpt-counter", trigger=NOW),
    ])
    batch_lines = spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, value STRING")
    assert sorted(spark_rows(spark.read.parquet(f"{run}/cells"))) == sorted(spark_rows(event_cells(batch_lines)))
    assert spark_rows(counter.read()) == [("incRow", len(LINES))]


def test_pipeline_feeds_one_table_with_the_matching_merge(spark):
    from clicktally.streaming.counts import start_log_pipeline

    run = run_folder(spark, "pipeline-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    topics, _ = new_stores(spark, run)
    await_all(start_log_pipeline(line_stream(spark, f"{run}/in"), topics, None, f"{run}/ckpt", "deltas", NOW))
    want_topics, _ = batch_result(spark)
    assert dict(spark_rows(topics.read())) == want_topics
    with pytest.raises(ValueError):
        start_log_pipeline(line_stream(spark, f"{run}/in"), topics, None, f"{run}/ckpt2", "sideways", NOW)


def test_console_preview_runs_over_every_batch(spark):
    from clicktally.streaming import start_console_preview

    run = run_folder(spark, "console-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    q = start_console_preview(line_stream(spark, f"{run}/in"), rows=3, trigger=NOW, checkpoint=f"{run}/ckpt")
    await_all([q])
    assert q.lastProgress is not None and q.exception() is None


def test_single_table_streams(spark):
    from clicktally.streaming import stream_period_deltas, stream_period_totals

    run = run_folder(spark, "single-table-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    deltas = CountTable(spark, f"{run}/deltas", "logtime")
    deltas.upsert_add(spark.createDataFrame([("00:00:01", 10)], "logtime STRING, count BIGINT"), "seed", 0)
    totals = CountTable(spark, f"{run}/totals", "logtime")
    totals.upsert_add(spark.createDataFrame([("00:00:01", 10), ("23:59:59", 1)], "logtime STRING, count BIGINT"), "seed", 0)
    await_all([
        stream_period_deltas(line_stream(spark, f"{run}/in"), deltas, f"{run}/ckpt-d", NOW),
        stream_period_totals(line_stream(spark, f"{run}/in"), totals, f"{run}/ckpt-t", NOW, state_partitions=2),
    ])
    _, want = batch_result(spark)
    assert dict(spark_rows(deltas.read())) == {**want, "00:00:01": want["00:00:01"] + 10}
    assert dict(spark_rows(totals.read())) == {**want, "23:59:59": 1}


def test_pipeline_in_totals_mode_replaces(spark):
    from clicktally.streaming import start_log_pipeline

    run = run_folder(spark, "pipeline-totals-test")
    stage_batches(spark, f"{run}/in", BATCHES)
    topics, _ = new_stores(spark, run)
    await_all(start_log_pipeline(line_stream(spark, f"{run}/in"), topics, None, f"{run}/ckpt", "totals", NOW, state_partitions=2))
    log = parse_log(spark.createDataFrame([(v,) for v in LINES], "value STRING"), keep=[])
    assert dict(spark_rows(topics.read())) == {"snow": 3, **dict(spark_rows(count_ops.topic_counts(log)))}


def test_event_ids_differ_between_topics(spark):
    records = spark.createDataFrame(
        [("a", 0, 7, b"x"), ("b", 0, 7, b"x")], "topic STRING, partition INT, offset BIGINT, value BINARY"
    )
    assert queue_event_ids(records).select("line_id").distinct().count() == 2


def test_waiting_raises_when_either_query_dies(spark):
    run = run_folder(spark, "await-test")
    spark.range(3).write.parquet(f"{run}/in")

    def start(name, fail):
        def write(batch, _):
            if fail:
                raise ValueError("sink lost")

        stream = spark.readStream.schema("id BIGINT").parquet(f"{run}/in")
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/{name}").start()

    lasting, dying = start("one", False), start("two", True)
    with pytest.raises(Exception, match="sink lost"):
        await_all([lasting, dying], timeout=60)
    assert not lasting.isActive


def test_queue_options_reach_the_connector():
    assert kafka_options("h:1", "t", **{"kafka.security.protocol": "SSL"})["kafka.security.protocol"] == "SSL"


def test_hourly_ranking_counts_late_records_and_continues_after_a_restart(spark):
    """Made-up views of three topics in two hours; the last file holds a late view of the first hour."""
    from clicktally.streaming.ranking import HOUR_TOPIC, start_hourly_ranking

    run = run_folder(spark, "ranking-test")
    views = [[(0, "b"), (10, "a"), (3600, "a,")], [(3700, "b"), (3601, "[b]"), (7199, "c")], [(3599, "b"), (3650, "")]]
    store = CountTable(spark, f"{run}/views", HOUR_TOPIC)
    seen = []
    for i, part in enumerate(views):
        rows = [(t, f"00:00:00,u,{name.rstrip(',')},1,1,url") for t, name in part] + [(5, "short line")]
        df = spark.createDataFrame(rows, "t BIGINT, value STRING").select(F.timestamp_seconds("t").alias("timestamp"), "value")
        df.coalesce(1).write.parquet(f"{run}/input/part={i}")
        stream = replay_stream(spark, f"{run}/input/part=*", "timestamp TIMESTAMP, value STRING")
        publish = lambda ranking, batch_id: seen.append(ranking.withColumn("hour_start", F.unix_seconds("hour_start")).collect())
        start_hourly_ranking(stream, store, f"{run}/checkpoint", publish, n=2, trigger=NOW).awaitTermination()
    # The second file touches only the second hour, the last one both.
    assert sorted(tuple(r) for r in seen[1]) == [(3600, 1, "b", 2, 1), (3600, 2, "a", 1, 1)]
    assert sorted(tuple(r) for r in seen[-1]) == [(0, 1, "b", 2, 0), (0, 2, "a", 1, 0), (3600, 1, "b", 2, 2), (3600, 2, "", 1, 0)]


def test_retries_count_once_also_after_a_restart(spark):
    """Made-up queue records: one is sent three times, the last time after the restart; another second is another click."""
    from clicktally.streaming.retries import counts_without_retries, start_counts_without_retries

    run = run_folder(spark, "retries-test")
    line, other = LINES[0].encode(), LINES[4].encode()
    parts = [[(b"k", line, 0), (b"k", line, 0), (None, other, 5)], [(b"k", line, 0), (None, line, 0), (b"k", line, 1), (None, other, 5), (None, b"short", 1)]]
    clicks, received = (CountTable(spark, f"{run}/{name}", "name") for name in ("clicks", "received"))
    for i, part in enumerate(parts):
        rows = [(key, value, "clicklog", 0, 10 * i + j, second) for j, (key, value, second) in enumerate(part)]
        df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, second BIGINT")
        df = df.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds(F.lit(1_800_000_000) + F.col("second")).alias("timestamp"), F.lit(0).alias("timestampType"))
        df.coalesce(1).write.parquet(f"{run}/in/part={i}")
        stream = replay_stream(spark, f"{run}/in/part=*", MESSAGE_SCHEMA)
        await_all(start_counts_without_retries(stream, clicks, received, f"{run}/checkpoint", trigger=NOW, state_partitions=2))
    assert sorted(spark_rows(counts_without_retries(clicks, received))) == [("rain", 3, 2), ("天气", 1, 1)]
