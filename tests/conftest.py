"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "race_sessions",
    "driver_payloads",
    "lap_feed",
    "pit_feed",
    "stint_feed",
    "position_feed",
    "control_messages",
    "weather_feed",
    "car_telemetry",
    "result_pages",
    "circuit_batches",
    "team_batches",
)


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (
        SparkSession.builder.master("local[*]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    sc = s.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tmp_root() -> str:
    return tempfile.mkdtemp(prefix="paddock-test-")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of a scale folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con
