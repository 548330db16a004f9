"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[4]").appName("ledgerlens-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
