"""Count tables: adding, setting, repeated and failed loads, several writers, closed days."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from spark_helpers import spark_rows

from clicktally.session import run_folder, shared_root
from clicktally.sinks import count_table
from clicktally.sinks.count_table import CountTable


def rows(spark, *counts):
    return spark.createDataFrame(list(counts), "name STRING, count BIGINT")


def as_dict(table):
    found = spark_rows(table.read())
    assert len(found) == len({name for name, _ in found})
    return dict(found)


@pytest.fixture
def table(spark):
    """A table that starts from stored counts, one of them negative as an old writer left it."""
    run = run_folder(spark, "count-table-test")
    rows(spark, ("rain", 5), ("snow", 3), ("Rain", -2), ("", 0)).write.parquet(f"{run}/stored")
    return CountTable(spark, f"{run}/table", "name", base=f"{run}/stored")


def test_add_grows_known_keys_inserts_new_keeps_others(spark, table):
    table.upsert_add(rows(spark, ("rain", 2), ("it's new", 1), ("", 4)), "load", 1)
    assert as_dict(table) == {"rain": 7, "snow": 3, "Rain": -2, "": 4, "it's new": 1}


def test_replace_sets_known_keys_and_later_loads_add_to_them(spark, table):
    table.upsert_add(rows(spark, ("rain", 100)), "load", 1)
    table.upsert_replace(rows(spark, ("rain", 2), ("it's new", 1)), "totals", 1)
    assert as_dict(table) == {"rain": 2, "snow": 3, "Rain": -2, "": 0, "it's new": 1}
    table.upsert_add(rows(spark, ("rain", 4)), "load", 2)
    table.upsert_replace(rows(spark, ("it's new", 9)), "totals", 2)
    assert as_dict(table) == {"rain": 6, "snow": 3, "Rain": -2, "": 0, "it's new": 9}


def test_repeated_loads_count_once_in_any_order(spark, table):
    for writer, batch_id in (("load", 2), ("load", 1), ("load", 2), ("other", 1), ("load", 1)):
        table.upsert_add(rows(spark, ("rain", 10 * batch_id)), writer, batch_id)
    assert as_dict(table)["rain"] == 5 + 20 + 10 + 10
    assert sorted(spark_rows(table.batches("load"))) == [("load", 1, "rain", 10), ("load", 2, "rain", 20)]
    assert sorted(spark_rows(table.loads())) == [("load", 1), ("load", 2), ("other", 1)]


def test_a_repeated_total_does_not_undo_a_later_one(spark, table):
    for batch_id in (1, 2, 1):
        table.upsert_replace(rows(spark, ("rain", 10 * batch_id)), "totals", batch_id)
    assert as_dict(table)["rain"] == 20


def test_two_writers_on_one_folder_keep_both_loads(spark, table):
    one, two = (CountTable(spark, table.root, "name", base=table.base) for _ in range(2))
    one.upsert_add(rows(spark, ("rain", 10)), "a", 1)
    two.upsert_add(rows(spark, ("rain", 100)), "b", 1)
    assert as_dict(one) == as_dict(two) == as_dict(table)
    assert as_dict(table)["rain"] == 115


def test_failed_load_leaves_the_table_unchanged_and_can_be_repeated(spark, table):
    before = as_dict(table)
    poison = rows(spark, ("rain", 1)).select("name", F.raise_error(F.lit("writer lost")).cast("bigint").alias("count"))
    with pytest.raises(Exception, match="writer lost"):
        table.upsert_add(poison, "load", 1)
    assert as_dict(table) == before
    table.upsert_add(rows(spark, ("rain", 2**31)), "load", 1)
    assert as_dict(table)["rain"] == 2**31 + 5


def test_a_table_without_loads(spark, table):
    assert CountTable(spark, run_folder(spark, "empty-test"), "logtime").read().count() == 0
    assert as_dict(table) == {"rain": 5, "snow": 3, "Rain": -2, "": 0}


def test_closed_days_are_summed_and_repeated_loads_of_them_still_count_once(spark, table, monkeypatch):
    today = datetime.now(UTC)

    def on_day(days: int):
        class Clock(datetime):
            @classmethod
            def now(cls, tz=None):
                return today + timedelta(days=days)

        monkeypatch.setattr(count_table, "datetime", Clock)

    for day in range(4):
        on_day(day)
        table.upsert_add(rows(spark, ("rain", 1), (f"day {day}", 1)), "load", day)
    table.upsert_replace(rows(spark, ("snow", 50)), "totals", 0)
    want = {"rain": 9, "snow": 50, "Rain": -2, "": 0, **{f"day {day}": 1 for day in range(4)}}
    for until in (0, 0, 2):
        table.close_days((today + timedelta(days=until)).date())
        assert as_dict(table) == want
    assert {r.batch_id for r in table.batches("load").collect()} == {3}
    table.upsert_add(rows(spark, ("rain", 1), ("day 0", 1)), "load", 0)
    assert as_dict(table) == want
    assert table.loads().count() == 5


def test_jobs_write_under_the_configured_shared_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert run_folder(spark, "x").startswith(f"{root}/clicktally/x-")
    assert run_folder(spark, "x") != run_folder(spark, "x")
