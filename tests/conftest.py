"""Shared fixtures: one local Spark session and the data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and ``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from spark_helpers import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clicktally-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clicktally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
