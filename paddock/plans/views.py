"""Serving views: the read models behind the race, standings, driver, circuit and team pages.

Each view answers for every series, season and race at once; optional arguments filter the result.
Cross-feed labels (names, acronyms, team colours) come from the timing feed's drivers through the
race bridge, with results-feed values and fixed defaults as fallbacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.functions.columns import blank_to_null, concat_name, exact_avg_rounded
from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.operators.nesting import ordered_list
from paddock.operators.topk import top_k
from paddock.plans import gold
from paddock.plans.seeds import circuits_as_doubles

# Colour shown when no timing-feed colour is known.
DEFAULT_COLOUR = "999999"


def _at_round(df: DataFrame, round_: int | None) -> DataFrame:
    """Rows of each (series, year) at ``round_``, or at the season's highest round when None."""
    if round_ is not None:
        return df.filter(F.col("round") == round_).withColumn("target_round", F.col("round"))
    top = df.groupBy("series", "year").agg(F.max("round").alias("target_round"))
    return df.join(top, ["series", "year"], "inner").filter(F.col("round") == F.col("target_round"))


def _season_drivers(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Timing-feed drivers with the series and season of their session."""
    return drivers.drop("year").join(sessions.select("session_key", "series", "year"), "session_key", "inner")


def colour_by(drivers: DataFrame, sessions: DataFrame, label: str) -> DataFrame:
    """Per (series, year, label value) the team colour of the highest session_key (lower car first)."""
    d = _season_drivers(drivers, sessions).filter(F.col(label).isNotNull())
    best = latest_per_key(
        d, ["series", "year", label], [F.col("session_key").desc(), F.col("driver_number").asc()]
    )
    return best.select("series", "year", F.col(label).alias("__label"), F.col("team_colour").alias("__colour"))


def season_race_rows(sessions: DataFrame, results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race sessions with round (0 when unmatched), winner and the winner's colour in that session."""
    bridge = gold.race_bridge(sessions, results)
    w = gold.winners(results)
    out = (
        bridge.join(sessions.select("session_key", "circuit_short_name", "country_name", "date_start"), "session_key")
        .join(w, ["series", "year", "round"], "left")
        .join(
            drivers.select(
                "session_key",
                F.col("driver_number").alias("winner_driver_number"),
                F.col("team_colour").alias("winner_team_colour"),
            ),
            ["session_key", "winner_driver_number"],
            "left",
        )
    )
    return out.select(
        "session_key",
        "series",
        "year",
        F.coalesce("round", F.lit(0)).alias("round"),
        "circuit_short_name",
        "country_name",
        "date_start",
        "winner_name",
        "winner_code",
        "winner_team_colour",
    )


def season_races(spark: SparkSession, root: str) -> DataFrame:
    """Race sessions of every season with round, winner and winner colour."""
    lake = RaceLake(spark, root)
    return season_race_rows(lake.sessions, lake.results, lake.drivers)


def session_detail(spark: SparkSession, root: str, session_key: int | None = None) -> DataFrame:
    """Detail record of every session, or of one session by key."""
    s = RaceLake(spark, root).sessions
    if session_key is not None:
        s = s.filter(F.col("session_key") == session_key)
    return s.select(
        "session_key",
        "session_type",
        "session_name",
        "date_start",
        "date_end",
        "circuit_short_name",
        "country_name",
        "country_code",
        "location",
        "year",
    )


def available_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons with sessions or standings, newest first (rank_desc 1 is the newest)."""
    lake = RaceLake(spark, root)
    years = (
        lake.sessions.select("year")
        .union(lake.driver_standings.select("year"))
        .union(lake.constructor_standings.select("year"))
        .filter(F.col("year").isNotNull())
        .distinct()
    )
    # The distinct set of seasons is tiny, so one ordered window over it is cheap.
    return years.withColumn("rank_desc", F.row_number().over(Window.orderBy(F.col("year").desc())))


def _chosen(rows: DataFrame, year: int | None, round_: int | None) -> DataFrame:
    """Rows of one year, one round, both or neither."""
    if year is not None:
        rows = rows.filter(F.col("year") == year)
    return rows if round_ is None else rows.filter(F.col("round") == round_)


def race_summaries(lake: RaceLake, year: int | None = None, round: int | None = None) -> DataFrame:
    """Race summaries with a nested winner whose labels fall back timing → results → defaults."""
    summary = _chosen(gold.race_summary(lake.sessions, lake.results, lake.race_control), year, round)
    w = gold.winners(lake.results).select("series", "year", "round", "winner_driver_number")
    d = lake.drivers.select(
        "session_key",
        F.col("driver_number").alias("winner_driver_number"),
        F.col("full_name").alias("t_full_name"),
        F.col("name_acronym").alias("t_acronym"),
        F.col("team_name").alias("t_team"),
        F.col("team_colour").alias("t_colour"),
    )
    j = summary.join(w, ["series", "year", "round"], "left").join(
        d, ["session_key", "winner_driver_number"], "left"
    )
    winner = F.when(
        F.col("winner_driver_id").isNotNull(),
        F.struct(
            F.col("winner_driver_number").alias("driver_number"),
            F.coalesce(blank_to_null("t_full_name"), blank_to_null("winner_name"), F.lit("Unknown")).alias("full_name"),
            F.coalesce(blank_to_null("t_acronym"), blank_to_null("winner_code"), F.lit("UNK")).alias("name_acronym"),
            F.coalesce(blank_to_null("t_team"), blank_to_null("winner_team"), F.lit("Unknown")).alias("team_name"),
            F.coalesce(blank_to_null("t_colour"), F.lit(DEFAULT_COLOUR)).alias("team_colour"),
        ),
    )
    return j.select(
        "series",
        "year",
        "round",
        "session_key",
        F.concat(F.col("country_name"), F.lit(" Grand Prix")).alias("race_name"),
        "date_start",
        "total_laps",
        "winning_time",
        "safety_car_events",
        "red_flag_count",
        winner.alias("winner"),
    )


def race_summary_view(spark: SparkSession, root: str, year: int | None = None, round: int | None = None) -> DataFrame:
    """Summaries of all races, of a season, or of one race."""
    return race_summaries(RaceLake(spark, root), year, round)


def race_results_rows(results: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Classification rows with the bridged session's driver labels and a display order."""
    rounds = gold.round_sessions(gold.race_bridge(sessions, results))
    d = drivers.select(
        "session_key", "driver_number", F.col("full_name").alias("t_full_name"), "name_acronym",
        F.col("team_colour").alias("t_colour"),
    )
    j = results.join(rounds, ["series", "year", "round"], "left").join(d, ["session_key", "driver_number"], "left")
    order = Window.partitionBy("series", "year", "round").orderBy(
        F.col("position").asc_nulls_last(), F.col("driver_id").asc()
    )
    return j.select(
        "series",
        "year",
        "round",
        "driver_id",
        "driver_number",
        F.coalesce("t_full_name", "driver_family_name", "driver_id").alias("driver_name"),
        "name_acronym",
        "constructor_name",
        F.coalesce("t_colour", F.lit(DEFAULT_COLOUR)).alias("team_colour"),
        "position",
        "position_text",
        "grid",
        "points",
        "status",
        "time_text",
        F.row_number().over(order).alias("display_order"),
    )


def race_results_view(spark: SparkSession, root: str, year: int | None = None, round: int | None = None) -> DataFrame:
    """Race classifications with timing-feed labels, null positions last."""
    lake = RaceLake(spark, root)
    return _chosen(race_results_rows(lake.results, lake.sessions, lake.drivers), year, round)


def driver_standings_view(spark: SparkSession, root: str, round: int | None = None) -> DataFrame:
    """Driver standings at a round (default each season's latest) with the last-seen team colour."""
    lake = RaceLake(spark, root)
    st = _at_round(lake.driver_standings, round)
    colours = colour_by(lake.drivers, lake.sessions, "name_acronym")
    j = st.join(
        colours,
        (st["series"] == colours["series"]) & (st["year"] == colours["year"]) & (st["driver_code"] == colours["__label"]),
        "left",
    )
    return j.select(
        st["series"],
        st["year"],
        st["round"],
        "driver_id",
        "position",
        "points",
        "wins",
        "driver_code",
        concat_name("driver_given_name", "driver_family_name").alias("driver_name"),
        "constructor_name",
        F.coalesce("__colour", F.lit(DEFAULT_COLOUR)).alias("team_colour"),
    )


def constructor_standings_rows(standings: DataFrame, drivers: DataFrame, sessions: DataFrame, round_: int | None) -> DataFrame:
    st = _at_round(standings, round_)
    colours = colour_by(drivers, sessions, "team_name")
    j = st.join(
        colours,
        (st["series"] == colours["series"]) & (st["year"] == colours["year"]) & (st["constructor_name"] == colours["__label"]),
        "left",
    )
    return j.select(
        st["series"],
        st["year"],
        st["round"],
        "constructor_id",
        "position",
        "points",
        "wins",
        "constructor_name",
        F.coalesce("__colour", F.lit(DEFAULT_COLOUR)).alias("team_colour"),
    )


def constructor_standings_view(spark: SparkSession, root: str, round: int | None = None) -> DataFrame:
    """Constructor standings at a round (default latest), coloured by exact team-name match."""
    lake = RaceLake(spark, root)
    return constructor_standings_rows(lake.constructor_standings, lake.drivers, lake.sessions, round)


def team_roster(spark: SparkSession, root: str) -> DataFrame:
    """Constructors at each season's latest round with their drivers and optional seed details."""
    lake = RaceLake(spark, root)
    cs = _at_round(lake.constructor_standings, None)
    ds = lake.driver_standings.select(
        "series", "year", F.col("round").alias("target_round"), "constructor_id", "driver_id", "driver_code",
        "position", "points",
    )
    nested = ds.groupBy("series", "year", "target_round", "constructor_id").agg(
        ordered_list(
            [F.col("position").isNull(), F.col("position"), F.col("driver_id")],
            [
                ("driver_id", F.col("driver_id")),
                ("driver_code", F.col("driver_code")),
                ("position", F.col("position")),
                ("points", F.col("points")),
            ],
        ).alias("drivers")
    )
    teams = lake.teams.select(
        F.col("team_name").alias("constructor_name"), "full_name", "base_city", "engine_supplier",
        "team_principal", "world_championships",
    )
    j = cs.join(nested, ["series", "year", "target_round", "constructor_id"], "left").join(
        teams, "constructor_name", "left"
    )
    return j.select(
        "series",
        "year",
        "constructor_id",
        "round",
        "constructor_name",
        "position",
        "points",
        F.coalesce(
            "drivers",
            F.array().cast("array<struct<driver_id:string,driver_code:string,position:int,points:double>>"),
        ).alias("drivers"),
        "full_name",
        "base_city",
        "engine_supplier",
        "team_principal",
        "world_championships",
    )


def roster_rows(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (series, year, car number) the driver record of the season's highest session_key."""
    d = _season_drivers(drivers, sessions)
    best = latest_per_key(d, ["series", "year", "driver_number"], [F.col("session_key").desc()])
    return best.select(
        "series", "year", "driver_number", "session_key", "full_name", "name_acronym", "team_name",
        "team_colour", "headshot_url", "country_code",
    )


def driver_roster(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Driver roster per season and car number."""
    lake = RaceLake(spark, root)
    r = roster_rows(lake.drivers, lake.sessions)
    return r if year is None else r.filter(F.col("year") == year)


def driver_detail(
    spark: SparkSession, root: str, driver_number: int | None = None, series: str | None = None, year: int | None = None
) -> DataFrame:
    """Roster record of a car number in a season; the season defaults to the series' latest.

    Without ``driver_number`` or ``series`` it answers for every car and series at once.
    """
    lake = RaceLake(spark, root)
    r = roster_rows(lake.drivers, lake.sessions)
    if driver_number is not None:
        r = r.filter(F.col("driver_number") == driver_number)
    if series is not None:
        r = r.filter(F.col("series") == series)
    if year is not None:
        r = r.filter(F.col("year") == year)
    else:
        latest = lake.sessions.groupBy("series").agg(F.max("year").alias("year"))
        r = r.join(latest, ["series", "year"], "inner")
    return r.select(
        "series", "year", "driver_number", "session_key", "full_name", "name_acronym", "team_name", "team_colour"
    )


def schedule_rows(sessions: DataFrame, results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every session with round, winner and colour on bridged race sessions, numbered in time order."""
    races = season_race_rows(sessions, results, drivers).select(
        "session_key", "round", "winner_name", "winner_team_colour"
    )
    seq = Window.partitionBy("series", "year").orderBy(F.col("date_start").asc_nulls_first(), F.col("session_key"))
    j = sessions.join(races, "session_key", "left")
    return j.select(
        "session_key",
        "series",
        "year",
        "meeting_key",
        "circuit_key",
        "session_type",
        "session_name",
        "date_start",
        "date_end",
        "round",
        "winner_name",
        "winner_team_colour",
        F.row_number().over(seq).alias("seq"),
        "circuit_short_name",
        "country_name",
        "location",
    )


SCHEDULE_COLUMNS = (
    "session_key", "series", "year", "meeting_key", "circuit_key", "session_type", "session_name",
    "date_start", "date_end", "round", "winner_name", "winner_team_colour", "seq",
)


def schedule_sessions(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Every session of each season in time order."""
    lake = RaceLake(spark, root)
    s = schedule_rows(lake.sessions, lake.results, lake.drivers).select(*SCHEDULE_COLUMNS)
    return s if year is None else s.filter(F.col("year") == year)


# Testing days are not part of a race weekend's calendar.
TESTING_DAY_NAMES = ("Day 1", "Day 2", "Day 3")


def event_sessions(sessions_like: DataFrame) -> DataFrame:
    """Sessions grouped into events: testing days dropped, event key circuit_key (null → 0)."""
    keep = F.col("session_name").isNull() | ~F.col("session_name").isin(*TESTING_DAY_NAMES)
    return sessions_like.filter(keep).withColumn("event_circuit", F.coalesce("circuit_key", F.lit(0)))


def schedule_events(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Season calendar: events by circuit with labels, round, winner and ordered sessions."""
    lake = RaceLake(spark, root)
    s = schedule_rows(lake.sessions, lake.results, lake.drivers)
    if year is not None:
        s = s.filter(F.col("year") == year)
    e = event_sessions(s)
    has_round = F.col("round").isNotNull() & (F.col("round") != 0)
    label_key = F.struct(F.col("date_start").isNull(), F.col("date_start"), F.col("session_key"))
    agg = e.groupBy("series", "year", "event_circuit").agg(
        F.min_by(F.struct("circuit_short_name", "country_name", "location"), label_key).alias("labels"),
        F.min_by(F.struct("round", "winner_name"), F.when(has_round, label_key)).alias("rw"),
        F.min("date_start").alias("first_start"),
        ordered_list(
            [F.col("date_start").isNull(), F.col("date_start"), F.col("session_key")],
            [
                ("session_key", F.col("session_key")),
                ("session_name", F.col("session_name")),
                ("session_type", F.col("session_type")),
                ("date_start", F.col("date_start")),
            ],
        ).alias("sessions"),
    )
    rank = F.row_number().over(
        Window.partitionBy("series", "year").orderBy(F.col("first_start").asc_nulls_first(), F.col("event_circuit"))
    )
    has = F.col("rw").isNotNull()
    return agg.select(
        "series",
        "year",
        F.col("event_circuit").alias("circuit_key"),
        F.col("labels.circuit_short_name").alias("circuit_short_name"),
        F.col("labels.country_name").alias("country_name"),
        F.col("labels.location").alias("location"),
        F.when(has, F.col("rw.round")).otherwise(rank).alias("round"),
        F.when(has, F.col("rw.winner_name")).alias("winner_name"),
        "sessions",
    )


def circuit_list(spark: SparkSession, root: str) -> DataFrame:
    """The merged circuit catalogue ordered by country, then short name."""
    c = circuits_as_doubles(RaceLake(spark, root).circuits)
    # The catalogue is a small fixed reference table, so one ordered window over it is cheap.
    order = Window.orderBy(
        F.col("country_name").asc_nulls_last(), F.col("circuit_short_name").asc_nulls_last(), F.col("circuit_key")
    )
    return c.select(
        "circuit_key",
        "circuit_short_name",
        "circuit_full_name",
        "country_name",
        "city",
        "track_length_km",
        "turns",
        "latitude",
        "longitude",
        F.row_number().over(order).alias("list_order"),
    )


# Races listed on a circuit's page.
CIRCUIT_HISTORY_RACES = 10


def circuit_history(spark: SparkSession, root: str) -> DataFrame:
    """Each circuit with its ten most recent summarised races."""
    lake = RaceLake(spark, root)
    summary = gold.race_summary(lake.sessions, lake.results, lake.race_control).join(
        lake.sessions.select("session_key", "circuit_key"), "session_key"
    )
    order = [F.col("year").desc(), F.col("date_start").desc(), F.col("session_key").desc()]
    recent = top_k(summary, ["circuit_key"], order, CIRCUIT_HISTORY_RACES, "__rank")
    nested = recent.groupBy("circuit_key").agg(
        ordered_list(
            [F.col("__rank")],
            [
                ("series", F.col("series")),
                ("year", F.col("year")),
                ("round", F.col("round")),
                ("date_start", F.col("date_start")),
                ("winner_name", F.col("winner_name")),
                ("winner_team", F.col("winner_team")),
            ],
        ).alias("recent_races")
    )
    empty = "array<struct<series:string,year:int,round:int,date_start:timestamp,winner_name:string,winner_team:string>>"
    return lake.circuits.select("circuit_key", "circuit_short_name").join(nested, "circuit_key", "left").select(
        "circuit_key", "circuit_short_name", F.coalesce("recent_races", F.array().cast(empty)).alias("recent_races")
    )


def _races(spark: SparkSession, root: str, year: int | None, round_: int | None) -> tuple[RaceLake, DataFrame]:
    """The bridged rounds of a year or round (default all) and the lake with only their sessions' timing rows."""
    lake = RaceLake(spark, root)
    rounds = _chosen(gold.round_sessions(gold.race_bridge(lake.sessions, lake.results)), year, round_)
    return (lake if year is None and round_ is None else lake.only_sessions(rounds)), rounds


def race_strategy_view(spark: SparkSession, root: str, year: int | None = None, round: int | None = None) -> DataFrame:
    """Per race and car: ordered tyre stints and the measured pit stops."""
    lake, rounds = _races(spark, root, year, round)
    ps = gold.pit_strategy(lake.stints, lake.pit).drop("year").join(rounds, "session_key", "inner")
    return ps.groupBy("series", "year", "round", "driver_number").agg(
        ordered_list(
            [F.col("stint_number")],
            [
                ("stint_number", F.col("stint_number")),
                ("compound", F.coalesce("compound", F.lit("UNKNOWN"))),
                ("lap_start", F.col("lap_start")),
                ("lap_end", F.coalesce("lap_end", F.lit(0))),
                ("tyre_age_at_start", F.col("tyre_age_at_start")),
            ],
        ).alias("stints"),
        F.filter(
            ordered_list(
                [F.col("stint_number")],
                [("lap", F.col("pit_lap")), ("duration", F.col("pit_duration_seconds"))],
            ),
            lambda x: x["duration"].isNotNull(),
        ).alias("pit_stops"),
    )


def standings_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and season, points at each standings snapshot in round order."""
    ds = RaceLake(spark, root).driver_standings
    return ds.groupBy("series", "year", "driver_id").agg(
        F.min_by(F.struct("driver_code", "constructor_name"), F.col("round")).alias("first"),
        ordered_list([F.col("round")], [("round", F.col("round")), ("points", F.col("points"))]).alias("rounds"),
    ).select(
        "series", "year", "driver_id",
        F.col("first.driver_code").alias("driver_code"),
        F.col("first.constructor_name").alias("constructor_name"),
        "rounds",
    )


def head_to_head_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and team-mate pair: races together, wins, mean finish and points."""
    lake = RaceLake(spark, root)
    h = gold.head_to_head(lake.results)
    p1, p2 = F.col("driver1_position"), F.col("driver2_position")
    # A pit-lane start (grid 0) counts as behind any grid slot.
    g1 = F.when(F.col("driver1_grid") == 0, F.lit(1 << 30)).otherwise(F.col("driver1_grid"))
    g2 = F.when(F.col("driver2_grid") == 0, F.lit(1 << 30)).otherwise(F.col("driver2_grid"))
    agg = h.groupBy("series", "year", "constructor_id", "driver1_id", "driver2_id").agg(
        F.count("*").alias("races"),
        F.count_if(p1 < p2).alias("d1_race_wins"),
        F.count_if(p2 < p1).alias("d2_race_wins"),
        F.count_if(g1 < g2).alias("d1_quali_wins"),
        F.count_if(g2 < g1).alias("d2_quali_wins"),
        F.coalesce(exact_avg_rounded(p1, 1), F.lit(0.0)).alias("d1_avg_position"),
        F.coalesce(exact_avg_rounded(p2, 1), F.lit(0.0)).alias("d2_avg_position"),
        F.sum(F.coalesce("driver1_points", F.lit(0.0))).alias("d1_points"),
        F.sum(F.coalesce("driver2_points", F.lit(0.0))).alias("d2_points"),
        F.max("constructor_name").alias("constructor_name"),
    )
    season_colour = colour_by(lake.drivers, lake.sessions, "team_name")
    j = agg.join(
        season_colour,
        (agg["series"] == season_colour["series"]) & (agg["year"] == season_colour["year"])
        & (agg["constructor_name"] == season_colour["__label"]),
        "left",
    ).drop(season_colour["series"]).drop(season_colour["year"])
    return j.select(
        "series", "year", "constructor_id", "driver1_id", "driver2_id", "races",
        "d1_race_wins", "d2_race_wins", "d1_quali_wins", "d2_quali_wins",
        "d1_avg_position", "d2_avg_position", "d1_points", "d2_points",
        F.coalesce("__colour", F.lit(DEFAULT_COLOUR)).alias("team_colour"),
    )


def race_laps_view(
    spark: SparkSession, root: str, year: int | None = None, round: int | None = None, driver_number: int | None = None
) -> DataFrame:
    """Lap analysis of bridged races with driver acronym and colour, optionally filtered."""
    lake, rounds = _races(spark, root, year, round)
    la = gold.lap_analysis(lake.laps, lake.stints).drop("year").join(rounds, "session_key", "inner")
    d = lake.drivers.select("session_key", "driver_number", "name_acronym", "team_colour")
    j = la.join(d, ["session_key", "driver_number"], "left")
    if driver_number is not None:
        j = j.filter(F.col("driver_number") == driver_number)
    return j.select(
        "series", "year", "round", "driver_number", "lap_number", "name_acronym", "team_colour", "lap_duration",
        F.col("duration_sector_1").alias("sector_1"),
        F.col("duration_sector_2").alias("sector_2"),
        F.col("duration_sector_3").alias("sector_3"),
        "is_pit_out_lap", "compound", "tyre_age",
    )


def race_positions_view(spark: SparkSession, root: str, year: int | None = None, round: int | None = None) -> DataFrame:
    """Per race and car, the ordered list of lap and position."""
    lake, rounds = _races(spark, root, year, round)
    pc = gold.position_changes(lake.laps, lake.position).drop("year").join(rounds, "session_key", "inner")
    return pc.groupBy("series", "year", "round", "driver_number").agg(
        ordered_list(
            [F.col("lap_number")], [("lap_number", F.col("lap_number")), ("position", F.col("position"))]
        ).alias("laps")
    )


def latest_round_snapshot(spark: SparkSession, root: str, round: int | None = None) -> DataFrame:
    """Driver standings rows at each season's highest round, or at a given round."""
    ds = _at_round(RaceLake(spark, root).driver_standings, round)
    return ds.select("series", "year", "driver_id", "target_round", "position", "points")
