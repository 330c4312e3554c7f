"""Small table queries: people from JSON Lines and rows of a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.functions.fields import format_pair
from clicktally.operators.parse import filter_range, project, sql_over_view
from clicktally.sources.files import PEOPLE_SCHEMA, register_table, scan_json, scan_table


def teenager_names(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """Names of people aged ``lo`` to ``hi`` inclusive, through a named view in SQL."""
    return sql_over_view(filter_range(people, "age", lo, hi), "teenagers", "SELECT name FROM teenagers")


def teenager_names_from_json(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read people JSON Lines (schema given or inferred) and list the names of teenagers."""
    people = scan_json(spark, path, None if infer_schema else PEOPLE_SCHEMA)
    return teenager_names(people)


WAREHOUSE_PAIRS_SQL = "SELECT CAST(id AS VARCHAR) || '@' || coalesce(CAST(name AS VARCHAR), 'null') AS line FROM stu"


def table_pairs(spark: SparkSession, table: str, sep: str = "@") -> DataFrame:
    """Every row of a catalog table as its first two columns joined by ``sep``."""
    pairs = project(scan_table(spark, table), [0, 1], ["first", "second"])
    return pairs.select(format_pair("first", "second", sep).alias("line"))


def warehouse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id@name`` for every row of the ``stu`` table, read from the catalog by name."""
    register_table(spark, data_dir, "stu")
    return table_pairs(spark, "stu")
