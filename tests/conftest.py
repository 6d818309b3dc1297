"""Shared fixtures: one local Spark session, the test-data folders and a
helper that stores small hand-built tables as Parquet."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from depotlens.session import configure
from depotlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{folder}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def table_root(spark):
    """A fresh folder and a writer of named tables with their declared schemas."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    write.root = root
    return write
