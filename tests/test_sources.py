"""Sources: reader options and the shapes of the streams the jobs consume."""

from __future__ import annotations

from clicktally.sources import kafka_options, read_table, register_table, scan_json, scan_table, socket_source
from clicktally.sources.files import PEOPLE_SCHEMA
from clicktally.session import run_folder


def test_queue_subscription_options():
    opts = kafka_options("b1:9092,b2:9092", "clicklog", "earliest", maxOffsetsPerTrigger=1000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "clicklog" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["failOnDataLoss"] == "true"


def test_socket_stream_is_lines_of_text(spark):
    # Defining the stream opens no connection; only starting a query would.
    df = socket_source(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["value"]


def test_json_lines_with_given_or_inferred_schema(spark, sf_small):
    path = f"{run_folder(spark, 'people-json-test')}/people"
    read_table(spark, sf_small, "people").write.json(path)
    given = scan_json(spark, path, PEOPLE_SCHEMA)
    inferred = scan_json(spark, path)
    assert given.schema.simpleString() == "struct<age:bigint,name:string>"
    assert dict(inferred.dtypes)["age"] == "bigint"
    assert sorted(map(tuple, given.collect()), key=repr) == sorted(
        map(tuple, read_table(spark, sf_small, "people").collect()), key=repr
    )


def test_catalog_table_by_name(spark, sf_small):
    register_table(spark, sf_small, "stu")
    assert scan_table(spark, "stu").count() == read_table(spark, sf_small, "stu").count()
