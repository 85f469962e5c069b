"""Silver layer: typed, deduplicated tables, one row per natural key.

Timing feeds keep the latest delivery (highest ``fetch_id``) per key and only sessions that have a
listing; the season ``year`` comes from the session's latest listing. Results-feed tables are typed
from the bronze text with lenient numeric parsing (bad text becomes null, never an error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import clean_date, clean_double, clean_int, clean_long, no_nan, parse_instant
from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.sources.pages import bronze_results_frame, bronze_standings_frame
from paddock.sources.payloads import bronze_drivers_frame

# Fields read from a results-feed Driver object.
DRIVER_JSON_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("driverId", "permanentNumber", "code", "givenName", "familyName", "dateOfBirth", "nationality")
    ]
)
# Fields read from a results-feed Constructor object.
CONSTRUCTOR_JSON_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("constructorId", "name", "nationality")]
)


# Timing feeds are clustered by (session, car): deduplication, the stint range join, the as-of
# position join and per-car aggregates then share one shuffle of each feed.


def _session_years(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_key", "year")


def sessions_table(race_sessions: DataFrame) -> DataFrame:
    """One row per session from its latest listing, with start and end parsed to UTC instants."""
    latest = latest_per_key(race_sessions, ["session_key"], [F.col("fetch_id").desc()])
    return latest.select(
        "session_key",
        "meeting_key",
        "series",
        "year",
        "circuit_key",
        "country_key",
        "session_type",
        "session_name",
        parse_instant("date_start").alias("date_start"),
        parse_instant("date_end").alias("date_end"),
        "circuit_short_name",
        "country_code",
        "country_name",
        "location",
        "gmt_offset",
    )


def drivers_table(driver_payloads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Driver per session (last arrival wins) with defaults for a missing headshot or country code."""
    d = bronze_drivers_frame(driver_payloads).join(_session_years(sessions), "session_key", "left")
    return d.select(
        "session_key",
        "driver_number",
        "meeting_key",
        "year",
        "broadcast_name",
        "full_name",
        "name_acronym",
        "team_name",
        "team_colour",
        "first_name",
        "last_name",
        F.coalesce(F.col("headshot_url"), F.lit("")).alias("headshot_url"),
        F.when(F.col("country_code").isNull() | (F.col("country_code") == ""), F.lit("N/A"))
        .otherwise(F.col("country_code"))
        .alias("country_code"),
    )


def laps_table(lap_feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps, the latest delivery winning per (session, car, lap); laps without times are kept.

    Few laps are delivered twice, so they are gathered by session first. Otherwise each task would sort all
    the laps that it reads from a file, only to drop those few before the shuffle.
    """
    listed = lap_feed.repartition("session_key").join(_session_years(sessions), "session_key", "inner")
    latest = latest_per_key(
        listed, ["session_key", "driver_number", "lap_number"], [F.col("fetch_id").desc()]
    )
    return latest.select(
        "session_key",
        "driver_number",
        "lap_number",
        "year",
        parse_instant("date_start").alias("date_start"),
        no_nan("lap_duration").alias("lap_duration"),
        no_nan("duration_sector_1").alias("duration_sector_1"),
        no_nan("duration_sector_2").alias("duration_sector_2"),
        no_nan("duration_sector_3").alias("duration_sector_3"),
        "i1_speed",
        "i2_speed",
        "st_speed",
        "is_pit_out_lap",
        "segments_sector_1",
        "segments_sector_2",
        "segments_sector_3",
    )


def pit_table(pit_feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pit stops per (session, car, lap) with one duration: pit, else lane, else stop duration."""
    p = pit_feed.join(_session_years(sessions), "session_key", "inner").withColumn("__date", parse_instant("date"))
    latest = latest_per_key(
        p,
        ["session_key", "driver_number", "lap_number"],
        [
            F.col("fetch_id").desc(),
            F.col("__date").desc_nulls_last(),
            F.col("pit_duration").desc_nulls_last(),
            F.col("lane_duration").desc_nulls_last(),
            F.col("stop_duration").desc_nulls_last(),
        ]
    )
    return latest.select(
        "session_key",
        "driver_number",
        "lap_number",
        "year",
        F.col("__date").alias("date"),
        F.coalesce(F.col("pit_duration"), F.col("lane_duration"), F.col("stop_duration")).alias(
            "pit_duration_seconds"
        ),
    )


def stints_table(stint_feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Tyre stints with upper-cased compound and ``stint_laps = lap_end - lap_start``."""
    listed = stint_feed.join(_session_years(sessions), "session_key", "inner")
    latest = latest_per_key(
        listed, ["session_key", "driver_number", "stint_number"], [F.col("fetch_id").desc()]
    )
    return latest.select(
        "session_key",
        "driver_number",
        "stint_number",
        "year",
        "lap_start",
        "lap_end",
        F.upper("compound").alias("compound"),
        "tyre_age_at_start",
        (F.col("lap_end") - F.col("lap_start")).alias("stint_laps"),
    )


def position_table(position_feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Position events per (session, car, instant); unparseable dates are dropped."""
    p = (
        position_feed.join(_session_years(sessions), "session_key", "inner")
        .withColumn("__date", parse_instant("date"))
        .filter(F.col("__date").isNotNull())
    )
    latest = latest_per_key(
        p,
        ["session_key", "driver_number", "__date"],
        [F.col("fetch_id").desc(), F.col("position").desc()]
    )
    return latest.select("session_key", "driver_number", F.col("__date").alias("date"), "year", "position")


def race_control_table(control_messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race-control messages per (session, instant, exact message text), without qualifying phase."""
    m = control_messages.withColumn("__date", parse_instant("date"))
    latest = latest_per_key(
        m,
        ["session_key", "__date", "message"],
        [
            F.col("fetch_id").desc(),
            F.col("category").asc_nulls_last(),
            F.col("flag").asc_nulls_last(),
            F.col("scope").asc_nulls_last(),
            F.col("driver_number").asc_nulls_last(),
            F.col("lap_number").asc_nulls_last(),
            F.col("sector").asc_nulls_last(),
        ],
    )
    return latest.join(_session_years(sessions), "session_key", "inner").select(
        "session_key",
        F.col("__date").alias("date"),
        "message",
        "year",
        "driver_number",
        "lap_number",
        "sector",
        "category",
        "flag",
        "scope",
    )


def results_table(result_pages: DataFrame) -> DataFrame:
    """Typed race results with flattened driver and constructor fields and places gained."""
    b = bronze_results_frame(result_pages)
    b = b.withColumn("d", F.from_json("driver_json", DRIVER_JSON_SCHEMA)).withColumn(
        "c", F.from_json("constructor_json", CONSTRUCTOR_JSON_SCHEMA)
    )
    pos = clean_int("position")
    grid = clean_int("grid")
    return b.select(
        "series",
        "year",
        clean_int("round").alias("round"),
        "driver_id",
        "race_name",
        "circuit_id",
        "circuit_name",
        clean_date("race_date").alias("race_date"),
        clean_int("number").alias("driver_number"),
        pos.alias("position"),
        "position_text",
        clean_double("points").alias("points"),
        grid.alias("grid"),
        clean_int("laps").alias("laps_completed"),
        "status",
        clean_long("time_millis").alias("time_millis"),
        "time_text",
        clean_int("fastest_lap_rank").alias("fastest_lap_rank"),
        clean_int("fastest_lap_number").alias("fastest_lap_number"),
        "fastest_lap_time",
        F.col("d.code").alias("driver_code"),
        F.col("d.givenName").alias("driver_given_name"),
        F.col("d.familyName").alias("driver_family_name"),
        F.col("d.nationality").alias("driver_nationality"),
        F.col("c.constructorId").alias("constructor_id"),
        F.col("c.name").alias("constructor_name"),
        F.col("c.nationality").alias("constructor_nationality"),
        (grid - pos).alias("positions_gained"),
    )


def driver_standings_table(result_pages: DataFrame) -> DataFrame:
    """Driver standings per snapshot round; the team is the first constructor listed."""
    b = bronze_standings_frame(result_pages).filter(F.col("kind") == "driver")
    b = b.withColumn("d", F.from_json("entity_json", DRIVER_JSON_SCHEMA)).withColumn(
        "cs", F.from_json("constructors_json", T.ArrayType(CONSTRUCTOR_JSON_SCHEMA))
    )
    first = F.get(F.col("cs"), 0)
    second = F.get(F.col("cs"), 1)
    return b.select(
        "series",
        "year",
        clean_int("round").alias("round"),
        F.col("entity_id").alias("driver_id"),
        clean_int("position").alias("position"),
        clean_double("points").alias("points"),
        clean_int("wins").alias("wins"),
        F.col("d.code").alias("driver_code"),
        F.col("d.givenName").alias("driver_given_name"),
        F.col("d.familyName").alias("driver_family_name"),
        clean_int("d.permanentNumber").alias("permanent_number"),
        F.col("d.nationality").alias("driver_nationality"),
        clean_date("d.dateOfBirth").alias("date_of_birth"),
        first["constructorId"].alias("constructor_id"),
        first["name"].alias("constructor_name"),
        F.coalesce(second["constructorId"].isNotNull(), F.lit(False)).alias("team_changed"),
        "constructors_json",
    )


def constructor_standings_table(result_pages: DataFrame) -> DataFrame:
    """Constructor standings per snapshot round."""
    b = bronze_standings_frame(result_pages).filter(F.col("kind") == "constructor")
    b = b.withColumn("c", F.from_json("entity_json", CONSTRUCTOR_JSON_SCHEMA))
    return b.select(
        "series",
        "year",
        clean_int("round").alias("round"),
        F.col("entity_id").alias("constructor_id"),
        clean_int("position").alias("position"),
        clean_double("points").alias("points"),
        clean_int("wins").alias("wins"),
        F.col("c.name").alias("constructor_name"),
        F.col("c.nationality").alias("constructor_nationality"),
    )


# Jobs over a lake root ---------------------------------------------------------------------------


def silver_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Typed sessions from their latest listing."""
    return RaceLake(spark, root).sessions


def silver_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Typed drivers per session with display defaults."""
    return RaceLake(spark, root).drivers


def silver_laps(spark: SparkSession, root: str) -> DataFrame:
    """Typed laps, latest delivery per lap."""
    return RaceLake(spark, root).laps


def silver_pit(spark: SparkSession, root: str) -> DataFrame:
    """Typed pit stops with one duration."""
    return RaceLake(spark, root).pit


def silver_stints(spark: SparkSession, root: str) -> DataFrame:
    """Typed tyre stints."""
    return RaceLake(spark, root).stints


def silver_position(spark: SparkSession, root: str) -> DataFrame:
    """Typed position-change events."""
    return RaceLake(spark, root).position


def silver_race_control(spark: SparkSession, root: str) -> DataFrame:
    """Typed race-control messages."""
    return RaceLake(spark, root).race_control


def silver_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed race results."""
    return RaceLake(spark, root).results


def silver_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Typed driver standings per snapshot."""
    return RaceLake(spark, root).driver_standings


def silver_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Typed constructor standings per snapshot."""
    return RaceLake(spark, root).constructor_standings
