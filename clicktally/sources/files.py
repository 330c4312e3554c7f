"""Batch sources: text files, JSON Lines, catalog tables and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PEOPLE_SCHEMA = "age BIGINT, name STRING"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, as column ``value``.

    Lines end at LF only: a CR before it stays in the line, exactly as it was written, so that a file and its
    table hold the same lines.
    """
    return spark.read.option("lineSep", "\n").text(path)


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON Lines records; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table or view known to the session catalog."""
    return spark.table(name)


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives in a folder of Parquet tables (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Make a Parquet table of a data folder visible in the catalog under its name."""
    df = read_table(spark, data_dir, name)
    df.createOrReplaceTempView(name)
    return df
