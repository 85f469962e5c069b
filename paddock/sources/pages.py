"""Results-feed pages: paged JSON envelopes to flat bronze rows.

Every leaf of the envelope is text. Driver, Constructor and Constructors are kept as their raw JSON
text (declared as strings), so bronze stores them exactly as delivered; silver parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import clean_int
from paddock.operators.dedup import latest_per_key

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


RESULT_SCHEMA = _struct(
    ("number", S),
    ("position", S),
    ("positionText", S),
    ("points", S),
    ("grid", S),
    ("laps", S),
    ("status", S),
    ("Driver", S),
    ("Constructor", S),
    ("Time", _struct(("millis", S), ("time", S))),
    ("FastestLap", _struct(("rank", S), ("lap", S), ("Time", _struct(("time", S))))),
)
RACE_SCHEMA = _struct(
    ("season", S),
    ("round", S),
    ("raceName", S),
    ("date", S),
    ("time", S),
    ("Circuit", _struct(("circuitId", S), ("circuitName", S))),
    ("Results", T.ArrayType(RESULT_SCHEMA)),
)
DRIVER_STANDING_SCHEMA = _struct(
    ("position", S), ("positionText", S), ("points", S), ("wins", S), ("Driver", S), ("Constructors", S)
)
CONSTRUCTOR_STANDING_SCHEMA = _struct(
    ("position", S), ("positionText", S), ("points", S), ("wins", S), ("Constructor", S)
)
STANDINGS_LIST_SCHEMA = _struct(
    ("season", S),
    ("round", S),
    ("DriverStandings", T.ArrayType(DRIVER_STANDING_SCHEMA)),
    ("ConstructorStandings", T.ArrayType(CONSTRUCTOR_STANDING_SCHEMA)),
)
PAGE_SCHEMA = _struct(
    (
        "MRData",
        _struct(
            ("series", S),
            ("limit", S),
            ("offset", S),
            ("total", S),
            ("RaceTable", _struct(("season", S), ("Races", T.ArrayType(RACE_SCHEMA)))),
            (
                "StandingsTable",
                _struct(("season", S), ("round", S), ("StandingsLists", T.ArrayType(STANDINGS_LIST_SCHEMA))),
            ),
        ),
    )
)
# Only the paging fields, for deciding which runs are complete.
PAGING_SCHEMA = _struct(("MRData", _struct(("limit", S), ("offset", S), ("total", S))))


def result_runs(pages: DataFrame) -> DataFrame:
    """One row per results run (series, season, run_id) with its paging summary and completeness.

    A run is complete when its largest offset + limit reaches the envelope total and every offset
    from 0 in steps of limit up to the largest one is present.
    """
    p = pages.filter(F.col("endpoint") == "results").select(
        "series",
        "season",
        "run_id",
        "page_offset",
        "fetched_at",
        F.from_json("body", PAGING_SCHEMA).alias("env"),
    )
    p = p.select(
        "series",
        "season",
        "run_id",
        "page_offset",
        "fetched_at",
        clean_int("env.MRData.limit").alias("lim"),
        clean_int("env.MRData.total").alias("total"),
    )
    runs = p.groupBy("series", "season", "run_id").agg(
        F.max("fetched_at").alias("run_fetched_at"),
        F.max("lim").alias("lim"),
        F.max("total").alias("total"),
        F.max("page_offset").alias("max_offset"),
        F.count("*").alias("pages"),
        F.count_distinct(F.col("page_offset")).alias("distinct_offsets"),
        F.count_if((F.col("page_offset") % F.col("lim")) != 0).alias("odd_offsets"),
        F.min("page_offset").alias("min_offset"),
    )
    complete = (
        (F.col("lim") > 0)
        & (F.col("max_offset") + F.col("lim") >= F.col("total"))
        & (F.col("odd_offsets") == 0)
        & (F.col("min_offset") == 0)
        & (F.col("distinct_offsets") == F.floor(F.col("max_offset") / F.col("lim")) + 1)
    )
    return runs.withColumn("complete", F.coalesce(complete, F.lit(False)))


def chosen_result_runs(pages: DataFrame) -> DataFrame:
    """Per (series, season) the complete run fetched last (ties to the higher run_id)."""
    complete = result_runs(pages).filter("complete")
    return latest_per_key(
        complete, ["series", "season"], [F.col("run_fetched_at").desc(), F.col("run_id").desc()]
    )


def _chosen_result_pages(pages: DataFrame) -> DataFrame:
    runs = chosen_result_runs(pages).select("series", "season", "run_id", "pages", "total")
    return pages.filter(F.col("endpoint") == "results").join(runs, ["series", "season", "run_id"], "inner")


def result_races(pages: DataFrame) -> DataFrame:
    """Races of the chosen runs as delivered; one that is split over two pages comes twice."""
    chosen = _chosen_result_pages(pages).select(
        "series",
        "season",
        "run_id",
        "page_offset",
        "page_id",
        "pages",
        "total",
        F.from_json("body", PAGE_SCHEMA).alias("env"),
    )
    return chosen.select(
        "series", "season", "run_id", "page_offset", "page_id", "pages", "total",
        F.posexplode("env.MRData.RaceTable.Races").alias("race_index", "race"),
    )


def result_entries(pages: DataFrame) -> DataFrame:
    """Race entrant rows of the chosen runs, before deduplication, with their page order."""
    return result_races(pages).select(
        "series", "season", "run_id", "page_offset", "page_id", "pages", "total", "race_index", "race",
        F.posexplode("race.Results").alias("result_index", "res"),
    )


def bronze_results_frame(pages: DataFrame) -> DataFrame:
    """Bronze results: one row per (series, year, round, driver_id) of the chosen complete runs.

    Values stay text; absent scalars are null; driver_json and constructor_json hold the Driver and
    Constructor objects as delivered. A race split over two pages stays one race.
    """
    e = (
        result_entries(pages)
        .withColumn("driver_id", F.get_json_object(F.col("res.Driver"), "$.driverId"))
        .withColumn("year", F.col("season").cast("int"))
        .withColumn("race_round", F.col("race.round"))
    )
    e = latest_per_key(
        e,
        ["series", "year", "race_round", "driver_id"],
        [F.col("page_offset"), F.col("race_index"), F.col("result_index")],
    )
    return e.select(
        "series",
        "year",
        F.col("race.round").alias("round"),
        F.col("race.raceName").alias("race_name"),
        F.col("race.Circuit.circuitId").alias("circuit_id"),
        F.col("race.Circuit.circuitName").alias("circuit_name"),
        F.col("race.date").alias("race_date"),
        F.col("race.time").alias("race_time"),
        "driver_id",
        F.col("res.number").alias("number"),
        F.col("res.position").alias("position"),
        F.col("res.positionText").alias("position_text"),
        F.col("res.points").alias("points"),
        F.col("res.grid").alias("grid"),
        F.col("res.laps").alias("laps"),
        F.col("res.status").alias("status"),
        F.col("res.Time.millis").alias("time_millis"),
        F.col("res.Time.time").alias("time_text"),
        F.col("res.FastestLap.rank").alias("fastest_lap_rank"),
        F.col("res.FastestLap.lap").alias("fastest_lap_number"),
        F.col("res.FastestLap.Time.time").alias("fastest_lap_time"),
        F.col("res.Driver").alias("driver_json"),
        F.col("res.Constructor").alias("constructor_json"),
    )


def paged_race_counts(pages: DataFrame) -> DataFrame:
    """Per race of the chosen runs: entrants over all pages (0 without results), pages of the run, envelope total."""
    return result_races(pages).groupBy("series", F.col("season").cast("int").alias("year"), clean_int("race.round").alias("round")).agg(
        F.max("run_id").alias("run_id"),
        F.sum(F.coalesce(F.array_size("race.Results"), F.lit(0))).alias("entrants"),
        F.max("pages").cast("bigint").alias("pages"),
        F.max("total").cast("bigint").alias("total"),
    )


def bronze_standings_frame(pages: DataFrame) -> DataFrame:
    """Driver and constructor standings rows, the latest fetch winning per snapshot.

    A snapshot is (endpoint, series, season, round of the standings list); its page fetched last
    (ties to the higher page_id) supplies every row. Numbers stay text.
    """
    s = pages.filter(F.col("endpoint").isin("driverStandings", "constructorStandings")).select(
        "endpoint", "series", "season", "page_id", "fetched_at",
        F.explode(F.from_json("body", PAGE_SCHEMA)["MRData"]["StandingsTable"]["StandingsLists"]).alias("sl"),
    ).withColumn("snap_round", F.col("sl.round"))
    s = latest_per_key(
        s, ["endpoint", "series", "season", "snap_round"], [F.col("fetched_at").desc(), F.col("page_id").desc()]
    )
    drivers = s.filter(F.col("endpoint") == "driverStandings").select(
        F.lit("driver").alias("kind"), "series", "season", "snap_round",
        F.explode("sl.DriverStandings").alias("e"),
    ).select(
        "kind", "series", "season", "snap_round",
        F.get_json_object("e.Driver", "$.driverId").alias("entity_id"),
        F.col("e.position").alias("position"),
        F.col("e.positionText").alias("position_text"),
        F.col("e.points").alias("points"),
        F.col("e.wins").alias("wins"),
        F.col("e.Driver").alias("entity_json"),
        F.col("e.Constructors").alias("constructors_json"),
    )
    constructors = s.filter(F.col("endpoint") == "constructorStandings").select(
        F.lit("constructor").alias("kind"), "series", "season", "snap_round",
        F.explode("sl.ConstructorStandings").alias("e"),
    ).select(
        "kind", "series", "season", "snap_round",
        F.get_json_object("e.Constructor", "$.constructorId").alias("entity_id"),
        F.col("e.position").alias("position"),
        F.col("e.positionText").alias("position_text"),
        F.col("e.points").alias("points"),
        F.col("e.wins").alias("wins"),
        F.col("e.Constructor").alias("entity_json"),
        F.lit(None).cast("string").alias("constructors_json"),
    )
    both = drivers.unionByName(constructors)
    return both.select(
        "kind",
        "series",
        F.col("season").cast("int").alias("year"),
        F.col("snap_round").alias("round"),
        "entity_id",
        "position",
        "position_text",
        "points",
        "wins",
        "entity_json",
        "constructors_json",
    )
