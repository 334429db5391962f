"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from saleslake import config
from saleslake.sources.layers import LakeLayout

FEED_TABLES = ("order_rows", "csv_lines", "landing_files", "pipeline_runs", "raw_files")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("saleslake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(config.LAKE_ROOT_CONF, os.path.join(scratch, "lake"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not config.checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    config.apply_settings(session)
    yield session
    session.stop()


@pytest.fixture()
def lake_dir(spark):
    """A fresh lake root for one test."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = spark.conf.get(config.LAKE_ROOT_CONF)
    spark.conf.set(config.LAKE_ROOT_CONF, os.path.join(root, "lake"))
    yield os.path.join(root, "lake")
    spark.conf.set(config.LAKE_ROOT_CONF, old)


def run_lake(lake_dir: str) -> LakeLayout:
    """The lake of the only run under a lake root."""
    (run,) = os.listdir(os.path.join(lake_dir, "runs"))
    return LakeLayout(os.path.join(lake_dir, "runs", run))


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of the given scale."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
