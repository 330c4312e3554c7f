"""Archive cells, written text output and the checks that must fail loudly."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from spark_helpers import assert_same_rows, spark_rows

from clicktally.functions.fields import LOG_COLUMNS
from clicktally.operators.cells import cells_to_records, event_cells, event_fields, ingest_count
from clicktally.operators.counts import period_counts, topic_counts
from clicktally.operators.parse import parse_delimited, parse_log, parse_log_positional
from clicktally.operators.quality import consistency_report
from clicktally.operators.words import word_count
from clicktally.plans import archive_jobs, count_table_jobs, log_jobs, text_jobs
from clicktally.session import run_folder
from clicktally.sinks.files import write_pair_text, write_tab_text

LINES = [
    (1, "00:00:01,u1,[rain],1,1,example.com/a"),
    (2, "00:00:01,u1,[rain],1,1,example.com/a"),
    (3, "00:00:04,u7,[rain],1,1,"),
    (4, "00:00:04,u8,[rain,snow],1,1,example.com/h"),
    (5, ""),
    (6, "00:00:03,,x [y],1,1,u\r"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_id BIGINT, value STRING")


def test_cells_keep_values_and_pivot_back(spark):
    cells = event_cells(lines_df(spark))
    rows = spark_rows(cells)
    assert len(rows) == 6 * 3
    assert ("u1,00:00:01,1", "log", "keywords", "[rain]") in rows
    assert (",00:00:03,6", "log", "url", "u\r") in rows
    back = cells_to_records(cells)
    want = parse_log(lines_df(spark)).selectExpr(
        "concat_ws(',', uid, logtime, CAST(line_id AS STRING)) AS row_key",
        "logtime", "uid", "keywords", "resultno", "clickno", "url",
    )
    assert_same_rows(spark_rows(back), spark_rows(want))


def test_fewer_than_two_columns_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        event_cells(lines_df(spark), ["logtime"])
    with pytest.raises(ValueError):
        parse_delimited(lines_df(spark), "logtime,")


def test_ingest_counter_counts_every_line_and_can_be_off(spark):
    assert spark_rows(ingest_count(lines_df(spark))) == [("incRow", "log", "iCol", 6)]
    assert ingest_count(lines_df(spark), column="").count() == 0


def test_archive_is_written_sorted_by_row_key(spark, sf_small):
    cells = archive_jobs.archive_events_to_cells(spark, sf_small)
    paths = sorted(glob.glob(cells.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0] + "/part-*"))
    keys = []
    for p in paths:
        keys.extend(r["row_key"] for r in spark.read.parquet(p).collect())
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_tab_text_is_sorted_across_files_and_pair_text_refuses_existing(spark, sf_mid):
    counts = word_count(spark.read.parquet(f"{sf_mid}/text_lines.parquet"), "nonempty")
    path = f"{run_folder(spark, 'tab-test')}/out"
    write_tab_text(counts, path)
    words = []
    for p in sorted(glob.glob(path.replace("file:", "") + "/part-*")):
        with open(p, encoding="utf-8", newline="\n") as fh:
            words.extend(line.rstrip("\n").split("\t")[0] for line in fh)
    assert len(words) == counts.count() and words == sorted(words, key=lambda w: w.encode("utf-8"))
    write_pair_text(counts, f"{path}-pairs")
    with pytest.raises(Exception):
        write_pair_text(counts, f"{path}-pairs")


def test_positional_parse_fails_on_short_lines_even_when_pruned(spark, sf_small):
    with pytest.raises(Exception, match="fewer than six fields"):
        log_jobs.parse_log_positional_fail(spark, sf_small).select("url").count()
    good = spark.createDataFrame([(1, "a,b,c,d,e,f,g")], "line_id BIGINT, value STRING")
    assert spark_rows(parse_log_positional(good)) == [(1, "a", "b", "c", "d", "e", "f")]


def test_consistency_check_holds_and_fails_loudly(spark, sf_mid):
    row = log_jobs.count_consistency_check(spark, sf_mid).first()
    assert row["topic_total"] == row["period_total"] == row["valid_lines"]
    assert row["cells"] == 6 * row["valid_lines"] and row["lines"] >= row["valid_lines"]
    lines = lines_df(spark).selectExpr("line_id", "CASE WHEN line_id = 1 THEN NULL ELSE value END AS value")
    log = parse_log(lines, keep=["line_id"])
    parts = {"topics": topic_counts(log), "periods": period_counts(log), "cells": event_cells(lines)}
    assert consistency_report(lines, **parts).count() == 1
    for name, key in (("topics", "name"), ("periods", "logtime"), ("cells", "row_key")):
        first = parts[name].orderBy(*parts[name].columns).first()
        same = F.lit(True)
        for column in parts[name].columns:
            same &= F.col(column) == first[column]
        with pytest.raises(Exception, match="does not reconcile"):
            consistency_report(lines, **{**parts, name: parts[name].where(~same)}).collect()


def test_loads_of_two_days_add_up_and_repeat_harmlessly(spark):
    root = run_folder(spark, "two-days")
    for day in (1, 2):
        spark.createDataFrame([(f"0{day}:00:00,u,[rain],1,1,x",)], "value STRING").write.text(f"{root}/day{day}")
    spark.createDataFrame([("rain", 5)], "name STRING, count BIGINT").write.parquet(f"{root}/old/newscount.parquet")
    spark.createDataFrame([], "logtime STRING, count BIGINT").write.parquet(f"{root}/old/periodcount.parquet")
    for day, rain in ((1, 6), (2, 7), (2, 7), (1, 7)):
        tables = count_table_jobs.lasting_tables(spark, f"{root}/tables", f"{root}/old")
        rows = spark_rows(count_table_jobs.batch_log_files_to_count_tables(spark, f"{root}/day{day}", *tables, batch_id=day))
        assert ("newscount", "rain", rain) in rows


def test_a_late_day_is_added_after_a_later_one(spark):
    root = run_folder(spark, "late-day")
    for day in (1, 2):
        spark.createDataFrame([(f"0{day}:00:00,u,[rain],1,1,x",)], "value STRING").write.text(f"{root}/day{day}")
    for day, rain in ((2, 1), (1, 2), (1, 2), (2, 2)):
        tables = count_table_jobs.lasting_tables(spark, f"{root}/tables")
        rows = spark_rows(count_table_jobs.batch_log_files_to_count_tables(spark, f"{root}/day{day}", *tables, batch_id=day))
        assert ("newscount", "rain", rain) in rows
        assert sum(count for target, _, count in rows if target == "periodcount") == rain


def test_overflow_of_narrow_counts_writes_nothing(spark, monkeypatch):
    root = run_folder(spark, "overflow")
    spark.createDataFrame([("rain", 2**31 - 1)], "name STRING, count BIGINT").write.parquet(f"{root}/newscount.parquet")
    spark.createDataFrame([(1, "01:00:00,u,[rain],1,1,x")], "line_id BIGINT, value STRING").write.parquet(
        f"{root}/log_lines.parquet"
    )
    monkeypatch.setattr(count_table_jobs, "run_folder", lambda *_: f"{root}/out")
    with pytest.raises(Exception):
        count_table_jobs.narrow_counts(spark, root)
    assert not os.path.exists(f"{root}/out/newscount/_SUCCESS")
    assert not glob.glob(f"{root}/out/**/part-*", recursive=True)


def test_tab_text_comes_back_in_order_from_several_files(spark):
    root = run_folder(spark, "tab-order")
    lines = spark.range(3000).selectExpr("id AS line_id", "'f' AS file_name", "concat('w', id % 997, ' b', id) AS value")
    lines.write.parquet(f"{root}/text_lines.parquet")
    words = [r[0].split("\t")[0] for r in text_jobs.word_count_to_tab_text(spark, root).collect()]
    assert words == sorted(words) and len(words) == 3997


def test_narrowing_overflow_fails_the_job(spark, sf_small):
    big = spark.createDataFrame([("hot", 2**31)], "name STRING, count BIGINT")
    with pytest.raises(Exception, match="32-bit"):
        count_table_jobs.narrow_table(big, "name", f"{run_folder(spark, 'narrow-test')}/out")


def test_dashboard_of_empty_tables(spark):
    from clicktally.operators.counts import dashboard_snapshot

    empty_t = spark.createDataFrame([], "name STRING, count BIGINT")
    empty_p = spark.createDataFrame([], "logtime STRING, count BIGINT")
    assert spark_rows(dashboard_snapshot(empty_t, empty_p)) == [((), (), 0, (), ())]


def test_batch_load_twice_with_same_id_adds_once(spark, sf_small):
    run = run_folder(spark, "reload-test")
    topics = count_table_jobs.seeded_store(spark, run, sf_small, "newscount", "name")
    periods = count_table_jobs.seeded_store(spark, run, sf_small, "periodcount", "logtime")
    log = parse_log(spark.read.parquet(f"{sf_small}/log_lines.parquet"), keep=[])
    count_table_jobs.load_log_counts(log, topics, periods, "load", 7, f"{run}/s1", show=False)
    first = sorted(spark_rows(topics.read()))
    count_table_jobs.load_log_counts(log, topics, periods, "load", 7, f"{run}/s2", show=False)
    assert sorted(spark_rows(topics.read())) == first


def test_batch_load_reads_text_files(spark, sf_mid):
    from spark_helpers import duck_rows

    lines = spark.read.parquet(f"{sf_mid}/log_lines.parquet")
    path = f"{run_folder(spark, 'log-files-test')}/logs"
    lines.repartition("file_name").sortWithinPartitions("line_no").select("file_name", "value").write.partitionBy(
        "file_name"
    ).option("lineSep", "\n").text(path)
    tables = count_table_jobs.lasting_tables(spark, run_folder(spark, 'load-test'), sf_mid)
    got = spark_rows(count_table_jobs.batch_log_files_to_count_tables(spark, path, *tables))
    assert_same_rows(got, duck_rows(sf_mid, count_table_jobs.BATCH_LOG_TO_COUNT_TABLES_SQL))


def test_preview_shows_leading_rows_of_log_and_counts(spark, sf_small):
    import json

    rows = log_jobs.preview_parsed_log(spark, sf_small, n=5).collect()
    frames = {}
    for r in rows:
        frames.setdefault(r["frame"], []).append(json.loads(r["row"]))
    assert set(frames) == {"parsed_log", "topic_counts", "period_counts"}
    first_ids = [r["line_id"] for r in log_jobs.parse_log_strict(spark, sf_small).orderBy("line_id").limit(5).collect()]
    assert sorted(x["line_id"] for x in frames["parsed_log"]) == first_ids
    top = [tuple(r) for r in log_jobs.entry_top_topics(spark, sf_small).limit(5).collect()]
    assert sorted((x["name"], x["count"]) for x in frames["topic_counts"]) == sorted(top)
    assert len(frames["period_counts"]) == 5


def test_load_that_died_between_tables_can_run_again(spark, sf_small):
    from pyspark.sql import functions as F

    run = run_folder(spark, "half-load-test")
    topics = count_table_jobs.seeded_store(spark, run, sf_small, "newscount", "name")
    periods = count_table_jobs.seeded_store(spark, run, sf_small, "periodcount", "logtime")
    log = parse_log(spark.read.parquet(f"{sf_small}/log_lines.parquet"), keep=[])
    # The first attempt adds the topics, then the period merge fails (made-up failure).
    topics.upsert_add(count_table_jobs.count_ops.topic_counts(log), "load", 3)
    broken = count_table_jobs.count_ops.period_counts(log).select(
        "logtime", F.raise_error(F.lit("made-up failure")).cast("bigint").alias("count")
    )
    with pytest.raises(Exception, match="made-up failure"):
        periods.upsert_add(broken, "load", 3)
    for _ in range(2):
        count_table_jobs.load_log_counts(log, topics, periods, "load", 3, f"{run}/stage", show=False)
    stored = spark.read.parquet(f"{sf_small}/newscount.parquet")
    want = dict(spark_rows(stored.unionByName(count_table_jobs.count_ops.topic_counts(log)).groupBy("name").agg(F.sum("count"))))
    assert dict(spark_rows(topics.read())) == want
    stored_p = spark.read.parquet(f"{sf_small}/periodcount.parquet")
    want_p = dict(spark_rows(stored_p.unionByName(count_table_jobs.count_ops.period_counts(log)).groupBy("logtime").agg(F.sum("count"))))
    assert dict(spark_rows(periods.read())) == want_p


def test_file_ordered_archive_sorts_each_file_without_sampling(spark, sf_small):
    from clicktally.sinks.files import write_cells

    events = event_fields(spark.read.parquet(f"{sf_small}/log_lines.parquet"), LOG_COLUMNS)
    path = f"{run_folder(spark, 'file-order-test')}/cells"
    write_cells(events, path, order="file")
    total = 0
    for p in sorted(glob.glob(path + "/part-*")):
        keys = [(r["row_key"].encode("utf-8"), r["qualifier"]) for r in spark.read.parquet(p).collect()]
        total += len(keys)
        assert keys == sorted(keys)
    assert total == 6 * events.count()
    with pytest.raises(ValueError):
        write_cells(events, path + "-x", order="sideways")


def test_dashboard_payload_is_served_as_one_json_object(spark, sf_small):
    import json

    from clicktally.operators.counts import dashboard_snapshot, payload_json

    payload = dashboard_snapshot(
        spark.read.parquet(f"{sf_small}/newscount.parquet"), spark.read.parquet(f"{sf_small}/periodcount.parquet")
    )
    objects = [json.loads(r["json"]) for r in payload_json(payload).collect()]
    assert len(objects) == 1
    obj = objects[0]
    assert list(obj) == ["name", "newscount", "newssum", "logtime", "periodcount"]
    assert len(obj["name"]) == len(obj["newscount"]) == 10 and len(obj["logtime"]) == len(obj["periodcount"]) == 10
    assert obj["newscount"] == sorted(obj["newscount"], reverse=True)
