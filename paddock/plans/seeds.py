"""Reference-data seeds: circuit and team catalogues maintained by ordered upsert batches.

Batch 0 is the starting catalogue; later batches insert new keys with all their columns and update
only a fixed list of columns of existing keys (a null in the batch overwrites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.operators.upsert import upsert_batches
from paddock.session import work_path

# Circuit columns a later batch may change.
CIRCUIT_UPDATE_COLUMNS = (
    "circuit_full_name",
    "track_length_km",
    "turns",
    "drs_zones",
    "lap_record_time",
    "lap_record_driver",
    "lap_record_year",
)
CIRCUIT_COLUMNS = (
    "circuit_key",
    "circuit_short_name",
    "circuit_full_name",
    "country_name",
    "country_code",
    "city",
    "track_length_km",
    "turns",
    "drs_zones",
    "first_gp_year",
    "lap_record_time",
    "lap_record_driver",
    "lap_record_year",
    "latitude",
    "longitude",
    "track_map_url",
)
# Team columns a later batch may change.
TEAM_UPDATE_COLUMNS = ("full_name", "engine_supplier", "team_principal", "world_championships")
TEAM_COLUMNS = (
    "team_name",
    "full_name",
    "base_city",
    "base_country",
    "engine_supplier",
    "team_principal",
    "founded_year",
    "world_championships",
)


def merged_circuits(circuit_batches: DataFrame) -> DataFrame:
    """The circuit catalogue after applying every batch in batch_id order."""
    b = circuit_batches.select("batch_id", *CIRCUIT_COLUMNS)
    return upsert_batches(b, ["circuit_key"], "batch_id", CIRCUIT_UPDATE_COLUMNS).select(*CIRCUIT_COLUMNS)


def merged_teams(team_batches: DataFrame) -> DataFrame:
    """The team catalogue after applying every batch in batch_id order (exact team_name match)."""
    b = team_batches.select("batch_id", *TEAM_COLUMNS)
    return upsert_batches(b, ["team_name"], "batch_id", TEAM_UPDATE_COLUMNS).select(*TEAM_COLUMNS)


def write_catalogue(df: DataFrame, path: str) -> int:
    """Write a merged catalogue to a new location (never over its own input); returns its rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def merge_circuit_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Store the circuit catalogue after all seed batches in a new location and return it."""
    path = work_path(spark, "circuits")
    write_catalogue(RaceLake(spark, root).circuits, path)
    return spark.read.parquet(path)


def merge_team_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Store the team catalogue after all seed batches in a new location and return it."""
    path = work_path(spark, "teams")
    write_catalogue(RaceLake(spark, root).teams, path)
    return spark.read.parquet(path)


def circuits_as_doubles(circuits: DataFrame) -> DataFrame:
    """Catalogue with decimal length and coordinates as doubles (an exact 0 stays 0)."""
    return circuits.withColumn("track_length_km", F.col("track_length_km").cast("double")).withColumn(
        "latitude", F.col("latitude").cast("double")
    ).withColumn("longitude", F.col("longitude").cast("double"))
