"""Laws that hold for any split of a click log into loads."""

from __future__ import annotations

from spark_helpers import spark_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktally.operators import counts as count_ops
from clicktally.operators.cells import event_cells, ingest_count
from clicktally.operators.parse import parse_log
from clicktally.operators.quality import quarantine
from clicktally.session import run_folder
from clicktally.sinks.count_table import CountTable, merged


def test_every_line_lands_once_and_totals_agree(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/log_lines.parquet")
    n = lines.count()
    valid = parse_log(lines).count()
    assert valid + quarantine(lines).count() == n
    topics = count_ops.topic_counts(parse_log(lines, keep=[])).agg(F.sum("count")).first()[0]
    periods = count_ops.period_counts(parse_log(lines, keep=[])).agg(F.sum("count")).first()[0]
    assert topics == periods == valid
    assert event_cells(lines).count() == 6 * valid
    assert ingest_count(lines).first()["count"] == n


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=4))
def test_accumulated_deltas_equal_one_batch_for_any_split(spark, sf_small, cuts):
    lines = spark.read.parquet(f"{sf_small}/log_lines.parquet")
    parts = sorted(set(cuts))
    loads = [lines.where(F.col("line_id") % 4 == p) for p in parts]
    rest = lines.where(~(F.col("line_id") % 4).isin(parts))
    loads.append(rest)
    store = CountTable(spark, run_folder(spark, "split-law"), "name", base=f"{sf_small}/newscount.parquet")
    totals = CountTable(spark, run_folder(spark, "split-law-totals"), "name", base=f"{sf_small}/newscount.parquet")
    seen = None
    for batch_id, load in enumerate(loads):
        log = parse_log(load, keep=["line_id"])
        store.upsert_add(count_ops.topic_counts(log), "loads", batch_id)
        seen = log if seen is None else seen.unionByName(log)
        totals.upsert_replace(count_ops.topic_counts(seen), "totals", batch_id)
    stored = spark.read.parquet(f"{sf_small}/newscount.parquet")
    whole = count_ops.topic_counts(parse_log(lines, keep=[]))
    want_add = dict(spark_rows(stored.unionByName(whole).groupBy("name").agg(F.sum("count"))))
    assert dict(spark_rows(store.read())) == want_add
    want_totals = {**dict(spark_rows(stored)), **dict(spark_rows(whole))}
    assert dict(spark_rows(totals.read())) == want_totals


KEYS = st.sampled_from(["", "rain", "Rain", "it's new", "天气", " rain", "a[b]"])


@settings(max_examples=8, deadline=None)
@given(
    st.dictionaries(KEYS, st.integers(min_value=-(2**31), max_value=2**31)),
    st.lists(st.tuples(KEYS, st.integers(min_value=0, max_value=10**6)), max_size=12),
)
def test_merges_match_a_plain_model(spark, stored, incoming):
    schema = "name STRING, count BIGINT"
    old = spark.createDataFrame(list(stored.items()), schema)
    new = spark.createDataFrame(incoming, schema)
    summed = {}
    for k, c in incoming:
        summed[k] = summed.get(k, 0) + c
    want_add = dict(stored)
    for k, c in summed.items():
        want_add[k] = want_add.get(k, 0) + c
    assert dict(spark_rows(merged(old, new, "name"))) == want_add
    added, replaced = (CountTable(spark, run_folder(spark, "merge-model"), "name") for _ in range(2))
    for table in (added, replaced):
        table.upsert_replace(old, "start", 0)
    added.upsert_add(new, "load", 1)
    replaced.upsert_replace(new, "load", 1)
    assert dict(spark_rows(added.read())) == want_add
    assert dict(spark_rows(replaced.read())) == {**stored, **summed}
