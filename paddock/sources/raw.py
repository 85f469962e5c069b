"""Landed raw tables: one Parquet dataset per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw datasets the jobs read, by name.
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


def table_path(root: str, name: str) -> str:
    """Location of a raw dataset under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one landed dataset. Projections and filters applied later reach the scan."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.format(fmt).load(table_path(root, name))
