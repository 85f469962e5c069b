"""Gold layer: per-race and per-lap marts joined across the timing and results feeds.

The two feeds share no race key. ``race_bridge`` maps each race session of the timing feed to the
results-feed round of the same series and season whose race date is nearest to the session's UTC
start date (within one day); every cross-feed job goes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import concat_name, exact_avg_rounded, round_half_up
from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.operators.joins import asof_join, nearest_match

# The results-feed race date may differ from the session's UTC date by a day (local versus UTC).
BRIDGE_MAX_DAYS = 1


def race_sessions_only(sessions: DataFrame) -> DataFrame:
    """Grand-prix race sessions: type and name both 'Race' (a sprint has type 'Race' too)."""
    return sessions.filter((F.col("session_type") == "Race") & (F.col("session_name") == "Race"))


def race_bridge(sessions: DataFrame, results: DataFrame) -> DataFrame:
    """One row per race session with the matched (series, year, round, race_date), or nulls.

    The one-day band is expanded into exact day probes, so the match is an equi-join on
    (series, year, day) whatever the size of a season.
    """
    races = (
        results.filter(F.col("race_date").isNotNull() & F.col("round").isNotNull())
        .select("series", "year", "round", "race_date")
        .distinct()
        .withColumn("race_day", F.unix_date("race_date"))
    )
    rs = race_sessions_only(sessions).select("session_key", "series", "year", "date_start")
    probes = rs.filter(F.col("date_start").isNotNull())
    matched = nearest_match(
        probes,
        races,
        by=["series", "year"],
        left_value=F.unix_date(F.to_date("date_start")),
        right_value="race_day",
        max_distance=BRIDGE_MAX_DAYS,
        left_key=["session_key"],
        tie_break=[F.col("round")],
    ).select("session_key", "round", "race_date")
    return rs.join(matched, "session_key", "left").select("session_key", "series", "year", "round", "race_date")


def round_sessions(bridge: DataFrame) -> DataFrame:
    """One bridged session per (series, year, round): the lowest session_key when several match."""
    return (
        bridge.filter(F.col("round").isNotNull())
        .groupBy("series", "year", "round")
        .agg(F.min("session_key").alias("session_key"))
    )


def winners(results: DataFrame) -> DataFrame:
    """One winner per race: the position-1 row, the lowest driver_id when there are several."""
    first = results.filter(F.col("position") == 1)
    top = latest_per_key(first, ["series", "year", "round"], [F.col("driver_id").asc()])
    return top.select(
        "series",
        "year",
        "round",
        F.col("driver_id").alias("winner_driver_id"),
        F.col("driver_code").alias("winner_code"),
        concat_name("driver_given_name", "driver_family_name").alias("winner_name"),
        F.col("constructor_name").alias("winner_team"),
        F.col("time_text").alias("winning_time"),
        F.col("laps_completed").alias("total_laps"),
        F.col("driver_number").alias("winner_driver_number"),
    )


def incidents(race_control: DataFrame) -> DataFrame:
    """Per session: safety-car messages (not deployments) and red-flag messages."""
    return race_control.groupBy("session_key").agg(
        F.count_if(F.col("category") == "SafetyCar").alias("safety_car_messages"),
        F.count_if((F.col("category") == "Flag") & (F.col("flag") == "RED")).alias("red_flags"),
    )


def pit_summary(pit: DataFrame) -> DataFrame:
    """Per session and car: stops (null durations included) and mean duration to 2 places."""
    return pit.groupBy("session_key", "driver_number").agg(
        F.count("*").alias("stop_count"),
        exact_avg_rounded("pit_duration_seconds", 2).alias("avg_pit_duration"),
    )


def best_laps(laps: DataFrame) -> DataFrame:
    """Per session and car: least timed lap that is not a pit-out lap (null flag excluded)."""
    ok = laps.filter(F.col("lap_duration").isNotNull() & (F.col("is_pit_out_lap") == F.lit(False)))
    return ok.groupBy("session_key", "driver_number").agg(
        round_half_up(F.min("lap_duration"), 3).alias("best_lap_time")
    )


def stint_totals(stints: DataFrame) -> DataFrame:
    """Per session and car: the highest stint number."""
    return stints.groupBy("session_key", "driver_number").agg(F.max("stint_number").alias("total_stints"))


def race_summary(sessions: DataFrame, results: DataFrame, race_control: DataFrame) -> DataFrame:
    """One row per bridged race session: details, winner and incident counts (0 when none)."""
    bridge = race_bridge(sessions, results).filter(F.col("round").isNotNull())
    details = sessions.select(
        "session_key", "circuit_short_name", "country_name", "country_code", "location", "date_start"
    )
    out = (
        bridge.join(details, "session_key", "inner")
        .join(winners(results), ["series", "year", "round"], "left")
        .join(incidents(race_control), "session_key", "left")
    )
    return out.select(
        "session_key",
        "series",
        "year",
        "round",
        "circuit_short_name",
        "country_name",
        "country_code",
        "location",
        "date_start",
        "winner_driver_id",
        "winner_code",
        "winner_name",
        "winner_team",
        "winning_time",
        "total_laps",
        F.coalesce("safety_car_messages", F.lit(0)).cast("bigint").alias("safety_car_events"),
        F.coalesce("red_flags", F.lit(0)).cast("bigint").alias("red_flag_count"),
    )


def driver_race_result(
    results: DataFrame, sessions: DataFrame, laps: DataFrame, pit: DataFrame, stints: DataFrame
) -> DataFrame:
    """Per race entrant: result columns plus pit, best-lap and stint figures of the bridged session."""
    rounds = round_sessions(race_bridge(sessions, results))
    r = results.join(rounds, ["series", "year", "round"], "left")
    r = (
        r.join(pit_summary(pit), ["session_key", "driver_number"], "left")
        .join(best_laps(laps), ["session_key", "driver_number"], "left")
        .join(stint_totals(stints), ["session_key", "driver_number"], "left")
    )
    bridged = F.col("session_key").isNotNull()
    return r.select(
        "series",
        "year",
        "round",
        "driver_id",
        "driver_number",
        "driver_code",
        "driver_family_name",
        "constructor_id",
        "constructor_name",
        "position",
        "grid",
        "positions_gained",
        "points",
        "status",
        "laps_completed",
        "fastest_lap_rank",
        "fastest_lap_time",
        "time_text",
        F.when(bridged, F.coalesce("stop_count", F.lit(0))).cast("bigint").alias("pit_stop_count"),
        F.when(bridged, F.col("avg_pit_duration")).alias("avg_pit_duration"),
        F.when(bridged, F.col("best_lap_time")).alias("best_lap_time"),
        F.when(bridged, F.col("total_stints")).alias("total_stints"),
    )


def lap_analysis(laps: DataFrame, stints: DataFrame, end_inclusive: bool = False) -> DataFrame:
    """Every lap with the stint it was driven on (range join), compound and tyre age.

    The join is an equi-join on (session, car) with the lap range as a residual condition; a car has
    only a handful of stints. When stints overlap, the highest stint number wins; the window reuses
    the join's partitioning, so no extra shuffle. Laps matching no stint are dropped.
    """
    s = stints.filter(F.col("lap_end").isNotNull()).select(
        "session_key", "driver_number", "stint_number", "lap_start", "lap_end", "compound", "tyre_age_at_start"
    )
    upper = (F.col("lap_number") <= F.col("lap_end")) if end_inclusive else (F.col("lap_number") < F.col("lap_end"))
    j = laps.join(s, ["session_key", "driver_number"], "inner").filter(
        (F.col("lap_number") >= F.col("lap_start")) & upper
    )
    j = latest_per_key(j, ["session_key", "driver_number", "lap_number"], [F.col("stint_number").desc()])
    return j.select(
        "session_key",
        "driver_number",
        "lap_number",
        "year",
        "lap_duration",
        "duration_sector_1",
        "duration_sector_2",
        "duration_sector_3",
        "i1_speed",
        "i2_speed",
        "st_speed",
        "is_pit_out_lap",
        "compound",
        "stint_number",
        (F.col("tyre_age_at_start") + F.col("lap_number") - F.col("lap_start")).alias("tyre_age"),
    )


def pit_strategy(
    stints: DataFrame, pit: DataFrame, pit_lap_offset: int = 0, keep_unmatched: bool = False
) -> DataFrame:
    """Each stint with the stop that started it (stop lap = lap_start + offset); opening stints kept."""
    p = pit.select(
        "session_key",
        "driver_number",
        F.col("lap_number").alias("pit_lap"),
        "pit_duration_seconds",
    )
    s = stints.withColumn("pit_lap", F.col("lap_start") + F.lit(pit_lap_offset))
    j = s.join(p.withColumn("__matched", F.lit(True)), ["session_key", "driver_number", "pit_lap"], "left")
    keep = F.col("__matched").isNotNull() | (F.col("stint_number") == 1)
    if not keep_unmatched:
        j = j.filter(keep)
    matched = F.col("__matched").isNotNull()
    return j.select(
        "session_key",
        "driver_number",
        "stint_number",
        "year",
        "compound",
        "lap_start",
        "lap_end",
        "stint_laps",
        "tyre_age_at_start",
        F.when(matched, F.col("pit_duration_seconds")).alias("pit_duration_seconds"),
        F.when(matched, F.col("pit_lap")).alias("pit_lap"),
    )


def opening_stints_union(stints: DataFrame, pit: DataFrame) -> DataFrame:
    """Pit strategy as matched stints appended to opening stints (typed null duration), then reduced
    to one row per stint with the matched row winning; equals :func:`pit_strategy` with defaults."""
    p = pit.select(
        "session_key", "driver_number", F.col("lap_number").alias("lap_start"), "pit_duration_seconds",
        F.col("lap_number").alias("pit_lap"),
    )
    matched = stints.join(p, ["session_key", "driver_number", "lap_start"], "inner").withColumn("__m", F.lit(1))
    opening = (
        stints.filter(F.col("stint_number") == 1)
        .withColumn("pit_duration_seconds", F.lit(None).cast("double"))
        .withColumn("pit_lap", F.lit(None).cast("int"))
        .withColumn("__m", F.lit(0))
    )
    both = matched.unionByName(opening)
    one = latest_per_key(both, ["session_key", "driver_number", "stint_number"], [F.col("__m").desc()])
    return one.select(
        "session_key", "driver_number", "stint_number", "compound", "lap_start", "lap_end",
        "pit_duration_seconds", "pit_lap",
    )


def position_changes(laps: DataFrame, position: DataFrame) -> DataFrame:
    """Each lap's position at its start: the latest position event at or before the lap's start."""
    l = laps.select("session_key", "driver_number", "lap_number", "year", "date_start")
    p = position.select("session_key", "driver_number", F.col("date").alias("event_date"), "position")
    j = asof_join(l, p, ["session_key", "driver_number"], "date_start", "event_date", ["position"])
    return j.select("session_key", "driver_number", "lap_number", "position", "year")


def head_to_head(results: DataFrame) -> DataFrame:
    """Every pair of team-mates per race with driver1_id < driver2_id and who finished ahead.

    An equi self-join on (series, year, round, constructor); a team enters two or three cars, so
    each group yields at most three pairs.
    """
    def side(n: int) -> DataFrame:
        return results.select(
            "series",
            "year",
            "round",
            "constructor_id",
            *([F.col("constructor_name")] if n == 1 else []),
            F.col("driver_id").alias(f"driver{n}_id"),
            F.coalesce("driver_code", "driver_id").alias(f"driver{n}_code"),
            F.col("position").alias(f"driver{n}_position"),
            F.col("points").alias(f"driver{n}_points"),
            F.col("grid").alias(f"driver{n}_grid"),
        )

    j = side(1).join(side(2), ["series", "year", "round", "constructor_id"], "inner").filter(
        F.col("driver1_id") < F.col("driver2_id")
    )
    p1, p2 = F.col("driver1_position"), F.col("driver2_position")
    winner = (
        F.when(p1.isNull() | p2.isNull() | (p1 == p2), F.lit("TIE"))
        .when(p1 < p2, F.col("driver1_code"))
        .otherwise(F.col("driver2_code"))
    )
    return j.select(
        "series",
        "year",
        "round",
        "constructor_id",
        "driver1_id",
        "driver2_id",
        "constructor_name",
        "driver1_code",
        "driver1_position",
        "driver1_points",
        "driver1_grid",
        "driver2_code",
        "driver2_position",
        "driver2_points",
        "driver2_grid",
        winner.alias("race_winner"),
    )


# Jobs over a lake root ---------------------------------------------------------------------------


def session_round_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Race session to results-feed round, by nearest race date."""
    lake = RaceLake(spark, root)
    return race_bridge(lake.sessions, lake.results)


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """One winner row per race."""
    return winners(RaceLake(spark, root).results).drop("winner_driver_number")


def incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Safety-car and red-flag message counts per session."""
    return incidents(RaceLake(spark, root).race_control)


def pit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stop count and mean stop duration per session and car."""
    return pit_summary(RaceLake(spark, root).pit)


def best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Fastest non-pit-out lap per session and car."""
    return best_laps(RaceLake(spark, root).laps)


def stint_count(spark: SparkSession, root: str) -> DataFrame:
    """Highest stint number per session and car."""
    return stint_totals(RaceLake(spark, root).stints)


def gold_race_summary(spark: SparkSession, root: str) -> DataFrame:
    """Race summaries of bridged races."""
    lake = RaceLake(spark, root)
    return race_summary(lake.sessions, lake.results, lake.race_control)


def gold_driver_race_result(spark: SparkSession, root: str) -> DataFrame:
    """Race results enriched with timing-feed figures."""
    lake = RaceLake(spark, root)
    return driver_race_result(lake.results, lake.sessions, lake.laps, lake.pit, lake.stints)


def gold_lap_analysis(spark: SparkSession, root: str, end_inclusive: bool = False) -> DataFrame:
    """Tyre compound, stint and tyre age of every lap."""
    lake = RaceLake(spark, root)
    return lap_analysis(lake.laps, lake.stints, end_inclusive)


def gold_pit_strategy(
    spark: SparkSession, root: str, pit_lap_offset: int = 0, keep_unmatched: bool = False
) -> DataFrame:
    """Stints with the stop that started them."""
    lake = RaceLake(spark, root)
    return pit_strategy(lake.stints, lake.pit, pit_lap_offset, keep_unmatched)


def union_opening_stints(spark: SparkSession, root: str) -> DataFrame:
    """Pit strategy in its union form."""
    lake = RaceLake(spark, root)
    return opening_stints_union(lake.stints, lake.pit)


def gold_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Position at the start of every lap (as-of join)."""
    lake = RaceLake(spark, root)
    return position_changes(lake.laps, lake.position)


def gold_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Team-mate pairs per race."""
    return head_to_head(RaceLake(spark, root).results)
