"""Race analytics: lap-time statistics, gaps, neutralised periods, championship series and scores.

Per-session and per-car work is partitioned by session (and car); season-level scaling uses an
aggregate joined back rather than a window over a whole season, so a huge season still combines
partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.plans import gold

# Quantiles reported by the approximate lap-time summary.
LAP_QUANTILES = (0.1, 0.5, 0.9)
# Accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _not_pit_out(col: str = "is_pit_out_lap"):
    """True unless the lap is flagged as a pit-out lap (a null flag counts as not pit-out)."""
    return ~F.coalesce(F.col(col), F.lit(False))


def upper_median(laps: DataFrame, include_pit_out: bool = False) -> DataFrame:
    """Per session the upper median lap time, ``sorted[floor(n/2)]`` (1,2,3,4 gives 3).

    ``percentile_disc(0.5)`` over the descending order picks exactly that element; its buffer is a
    value-count map, so it aggregates partially before the shuffle.
    """
    t = laps.filter(F.col("lap_duration").isNotNull())
    if not include_pit_out:
        t = t.filter(_not_pit_out())
    return t.groupBy("session_key").agg(
        F.count("*").alias("laps_counted"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lap_duration DESC)").alias("median_lap_time"),
    )


def gaps(laps: DataFrame) -> DataFrame:
    """Per lap row the gap in seconds to the first car to complete that lap.

    Lap end instants are exact integer microseconds; the leader is the least end on each
    (session, lap), a window over the few cars of one lap.
    """
    end_us = F.unix_micros("date_start") + F.round(F.col("lap_duration") * 1_000_000).cast("bigint")
    w = Window.partitionBy("session_key", "lap_number")
    t = laps.select("session_key", "driver_number", "lap_number", "lap_duration", end_us.alias("__end"))
    return t.select(
        "session_key",
        "driver_number",
        "lap_number",
        ((F.col("__end") - F.min("__end").over(w)) / 1_000_000).alias("gap_to_leader"),
    )


# Default opening and closing patterns of neutralised periods: (kind, opening message or None,
# opening flag or None, closing message). Messages are matched ignoring case and surrounding space.
NEUTRALISED_PATTERNS = (
    ("SC", "SAFETY CAR DEPLOYED", None, "SAFETY CAR IN THIS LAP"),
    ("VSC", "VIRTUAL SAFETY CAR DEPLOYED", None, "VIRTUAL SAFETY CAR ENDING"),
    ("RED", None, "RED", "TRACK CLEAR"),
)


def neutralised(race_control: DataFrame, laps: DataFrame, patterns=NEUTRALISED_PATTERNS) -> DataFrame:
    """Safety-car, virtual safety-car and red-flag periods per session as time and lap ranges.

    Opening and closing messages of each kind form one ordered event stream per (session, kind).
    An opening counts only when no period is open (the previous event is a closing or none); the
    first closing after it ends the period. Periods still open end at the session's last lap.
    """
    msg = F.upper(F.trim(F.col("message")))
    flag = F.upper(F.trim(F.col("flag")))
    events = None
    for kind, open_msg, open_flag, close_msg in patterns:
        is_open = (msg == open_msg.upper()) if open_msg else (flag == open_flag.upper())
        is_close = msg == close_msg.upper()
        e = race_control.filter(F.col("date").isNotNull() & (is_open | is_close)).select(
            "session_key",
            F.lit(kind).alias("kind"),
            "date",
            "lap_number",
            F.when(is_open, F.lit(0)).otherwise(F.lit(1)).alias("ev"),
            "message",
        )
        events = e if events is None else events.unionByName(e)
    w = Window.partitionBy("session_key", "kind").orderBy("date", "ev", "message")
    prev = F.lag("ev").over(w)
    effective = events.withColumn("__prev", prev).filter(
        ((F.col("ev") == 0) & (F.col("__prev").isNull() | (F.col("__prev") == 1)))
        | ((F.col("ev") == 1) & (F.col("__prev") == 0))
    ).drop("__prev")
    paired = effective.select(
        "session_key",
        "kind",
        "ev",
        F.col("date").alias("start_time"),
        F.col("lap_number").alias("start_lap"),
        F.lead("date").over(w).alias("end_time"),
        F.lead("lap_number").over(w).alias("__end_lap"),
        F.lead("ev").over(w).alias("__next"),
    ).filter(F.col("ev") == 0)
    last_lap = laps.groupBy("session_key").agg(F.max("lap_number").alias("__last_lap"))
    out = paired.join(last_lap, "session_key", "left")
    closed = F.col("__next") == 1
    numbered = Window.partitionBy("session_key", "kind").orderBy("start_time")
    return out.select(
        "session_key",
        "kind",
        F.row_number().over(numbered).alias("period_no"),
        "start_time",
        F.when(closed, F.col("end_time")).alias("end_time"),
        "start_lap",
        F.when(closed, F.col("__end_lap")).otherwise(F.col("__last_lap")).alias("end_lap"),
    )


def cumulative(results: DataFrame) -> DataFrame:
    """Running points and wins after every round for drivers and constructors, ranked.

    Rows cover every round of the season from an entity's first appearance (missed rounds carry the
    total forward). rank is 1 + the entities ahead on points, then wins.
    """
    parts = []
    for kind, entity in (("driver", "driver_id"), ("constructor", "constructor_id")):
        r = results.filter(F.col(entity).isNotNull()).select(
            F.lit(kind).alias("kind"), "series", "year", "round", F.col(entity).alias("entity_id"), "points", "position"
        )
        parts.append(r)
    r = parts[0].unionByName(parts[1]).filter(F.col("round").isNotNull())
    per_round = r.groupBy("kind", "series", "year", "round", "entity_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("round_points"),
        F.count_if(F.col("position") == 1).alias("round_wins"),
    )
    rounds = results.filter(F.col("round").isNotNull()).select("series", "year", "round").distinct()
    firsts = per_round.groupBy("kind", "series", "year", "entity_id").agg(F.min("round").alias("first_round"))
    spine = firsts.join(rounds, ["series", "year"], "inner").filter(F.col("round") >= F.col("first_round"))
    filled = spine.join(per_round, ["kind", "series", "year", "round", "entity_id"], "left")
    run = (
        Window.partitionBy("kind", "series", "year", "entity_id")
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = filled.select(
        "kind", "series", "year", "round", "entity_id",
        F.sum(F.coalesce("round_points", F.lit(0.0))).over(run).alias("points"),
        F.sum(F.coalesce("round_wins", F.lit(0))).over(run).cast("bigint").alias("wins"),
    )
    ranked = Window.partitionBy("kind", "series", "year", "round").orderBy(F.col("points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(ranked))


def season_stats(results: DataFrame) -> DataFrame:
    """Per driver and season: starts, wins, podiums, points, mean grid (grid > 0) and mean finish."""
    return results.groupBy("series", "year", "driver_id").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("avg_grid"),
        F.avg("position").alias("avg_finish"),
    )


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Per session the least lap time; ties to the lower lap number, then the lower car number."""
    best = laps.filter(F.col("lap_duration").isNotNull()).groupBy("session_key").agg(
        F.min(F.struct("lap_duration", "lap_number", "driver_number")).alias("b")
    )
    return best.select(
        "session_key",
        F.col("b.driver_number").alias("driver_number"),
        F.col("b.lap_number").alias("lap_number"),
        F.col("b.lap_duration").alias("lap_duration"),
    )


def pace_by_compound(lap_rows: DataFrame) -> DataFrame:
    """Per session and compound: laps, best, mean and the least-squares slope of time on tyre age."""
    t = lap_rows.filter(F.col("lap_duration").isNotNull() & _not_pit_out() & F.col("compound").isNotNull())
    return t.groupBy("session_key", "compound").agg(
        F.count("*").alias("laps"),
        F.min("lap_duration").alias("best_lap"),
        F.avg("lap_duration").alias("mean_lap"),
        F.when(
            F.min("tyre_age") != F.max("tyre_age"), F.regr_slope(F.col("lap_duration"), F.col("tyre_age"))
        ).alias("slope"),
    )


def sector_bests(laps: DataFrame) -> DataFrame:
    """Each car's best time per sector and its gap to the session's best in that sector."""
    sectors = F.array(*[F.struct(F.lit(i).alias("sector"), F.col(f"duration_sector_{i}").alias("t")) for i in (1, 2, 3)])
    long = laps.select("session_key", "driver_number", F.inline(sectors)).filter(F.col("t").isNotNull())
    best = long.groupBy("session_key", "driver_number", "sector").agg(F.min("t").alias("best_time"))
    w = Window.partitionBy("session_key", "sector")
    return best.withColumn("session_best", F.min("best_time").over(w)).withColumn(
        "gap", F.col("best_time") - F.col("session_best")
    )


# Stops this many laps apart (at most) form a pit-stop battle.
BATTLE_MAX_LAPS = 3


def pit_battles(sessions: DataFrame, pit: DataFrame, positions: DataFrame) -> DataFrame:
    """Pit-stop battles between cars adjacent before their stops, classified by who came out ahead.

    Stops 1..3 laps apart are paired by an equi-join on (session, lap) over the few probe laps, so
    no session is ever paired all-against-all.
    """
    races = gold.race_sessions_only(sessions).select("session_key")
    stops = pit.join(races, "session_key", "left_semi").select("session_key", "driver_number", "lap_number")
    offsets = [i for i in range(-BATTLE_MAX_LAPS, BATTLE_MAX_LAPS + 1) if i != 0]
    a = stops.select(
        "session_key",
        F.col("driver_number").alias("car_a"),
        F.col("lap_number").alias("lap_a"),
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("__off"),
    ).withColumn("lap_b", F.col("lap_a") + F.col("__off"))
    b = stops.select("session_key", F.col("driver_number").alias("car_b"), F.col("lap_number").alias("lap_b"))
    pairs = a.join(b, ["session_key", "lap_b"], "inner").filter(F.col("car_a") != F.col("car_b")).drop("__off")
    pairs = pairs.withColumn("before", F.least("lap_a", "lap_b") - 1).withColumn("after", F.greatest("lap_a", "lap_b") + 1)
    # One map of lap to position per car and session answers for the laps before and after alike.
    by_lap = F.map_from_entries(F.collect_list(F.struct("lap_number", "position")))
    places = positions.groupBy("session_key", "driver_number").agg(by_lap.alias("places"))
    j = pairs
    for car in ("a", "b"):
        own = places.select("session_key", F.col("driver_number").alias(f"car_{car}"), F.col("places"))
        j = j.join(own, ["session_key", f"car_{car}"]).select(
            *j.columns, *(F.try_element_at("places", F.col(when)).alias(f"{car}_{when}") for when in ("before", "after")))
    j = j.filter(F.col("a_after").isNotNull() & F.col("b_after").isNotNull())
    # Orientation: car a is the trailing car, one place behind car b before the stops.
    trailing = j.filter(F.col("a_before") == F.col("b_before") + 1)
    ahead = F.col("a_after") < F.col("b_after")
    outcome = (
        F.when(ahead & (F.col("lap_a") < F.col("lap_b")), F.lit("undercut"))
        .when(ahead & (F.col("lap_a") > F.col("lap_b")), F.lit("overcut"))
        .otherwise(F.lit("failed"))
    )
    return trailing.select(
        "session_key",
        F.col("car_a").alias("trailing_driver"),
        F.col("car_b").alias("leading_driver"),
        F.col("lap_a").alias("trailing_stop_lap"),
        F.col("lap_b").alias("leading_stop_lap"),
        outcome.alias("outcome"),
    )


# The five comparison scores: (name, whether a higher raw value is better).
SCORE_METRICS = (
    ("grid", False),
    ("finish", False),
    ("consistency", False),
    ("gained", True),
    ("points", True),
)


def comparison_scores(results: DataFrame) -> DataFrame:
    """Five 0-100 scores per driver and season, min-max scaled within the season (100 is best)."""
    raw = results.groupBy("series", "year", "driver_id").agg(
        F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("grid"),
        F.avg("position").alias("finish"),
        F.stddev_pop("position").alias("consistency"),
        F.avg("positions_gained").alias("gained"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
    )
    bounds = raw.groupBy("series", "year").agg(
        *[F.min(m).alias(f"{m}_min") for m, _ in SCORE_METRICS],
        *[F.max(m).alias(f"{m}_max") for m, _ in SCORE_METRICS],
    )
    j = raw.join(bounds, ["series", "year"], "inner")
    cols = []
    for m, higher in SCORE_METRICS:
        lo, hi, x = F.col(f"{m}_min"), F.col(f"{m}_max"), F.col(m)
        num = (x - lo) if higher else (hi - x)
        cols.append(F.when(x.isNotNull() & (hi != lo), 100 * num / (hi - lo)).alias(f"{m}_score"))
    return j.select("series", "year", "driver_id", *cols)


def stop_ranking(sessions: DataFrame, pit: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pit stops of race-type sessions ranked by duration (equal durations share a rank)."""
    races = sessions.filter(F.col("session_type") == "Race").select("session_key")
    p = pit.filter(F.col("pit_duration_seconds").isNotNull()).join(races, "session_key", "left_semi")
    p = p.join(drivers.select("session_key", "driver_number", "team_name"), ["session_key", "driver_number"], "left")
    w = Window.partitionBy("session_key").orderBy("pit_duration_seconds")
    return p.select(
        "session_key", "driver_number", "lap_number", "pit_duration_seconds", "team_name", F.rank().over(w).alias("rank")
    )


# Laps in the trailing average of the team pace curve.
PACE_WINDOW_LAPS = 5


def team_pace(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per session, team and lap: the team's mean lap time and its trailing five-lap average."""
    t = laps.filter(F.col("lap_duration").isNotNull() & _not_pit_out()).join(
        drivers.select("session_key", "driver_number", "team_name").filter(F.col("team_name").isNotNull()),
        ["session_key", "driver_number"],
        "inner",
    )
    per_lap = t.groupBy("session_key", "team_name", "lap_number").agg(F.avg("lap_duration").alias("mean_lap"))
    w = Window.partitionBy("session_key", "team_name").orderBy("lap_number").rangeBetween(-(PACE_WINDOW_LAPS - 1), 0)
    return per_lap.withColumn("moving_avg", F.avg("mean_lap").over(w))


def career_records(results: DataFrame) -> DataFrame:
    """Career records per driver and series over all seasons."""
    return results.groupBy("series", "driver_id").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.count_distinct("year").alias("seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def reconcile_standings(driver_standings: DataFrame, results: DataFrame) -> DataFrame:
    """Standings rows whose points disagree with points summed from race results."""
    expected = cumulative(results).filter(F.col("kind") == "driver").select(
        "series", "year", "round", F.col("entity_id").alias("driver_id"), F.col("points").alias("expected_points")
    )
    j = driver_standings.select("series", "year", "round", "driver_id", "points").join(
        expected, ["series", "year", "round", "driver_id"], "left"
    )
    differs = F.col("expected_points").isNull() | F.col("points").isNull() | (F.col("points") != F.col("expected_points"))
    return j.filter(differs)


def lap_quantiles(laps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session approximate p10, p50 and p90 lap times from a mergeable quantile sketch."""
    t = laps.filter(F.col("lap_duration").isNotNull() & _not_pit_out())
    q = t.groupBy("session_key").agg(
        F.count("*").alias("n"),
        F.percentile_approx("lap_duration", list(LAP_QUANTILES), accuracy).alias("q"),
    )
    return q.select("session_key", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(LAP_QUANTILES)])


# Jobs over a lake root ---------------------------------------------------------------------------


def median_lap_time(spark: SparkSession, root: str, include_pit_out: bool = False) -> DataFrame:
    """Upper median lap time per session."""
    return upper_median(RaceLake(spark, root).laps, include_pit_out)


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Gap to the first car to complete each lap."""
    return gaps(RaceLake(spark, root).laps)


def neutralised_periods(spark: SparkSession, root: str) -> DataFrame:
    """Safety-car, virtual safety-car and red-flag periods."""
    lake = RaceLake(spark, root)
    return neutralised(lake.race_control, lake.laps)


def cumulative_standings(spark: SparkSession, root: str) -> DataFrame:
    """Running championship standings from race results."""
    return cumulative(RaceLake(spark, root).results)


def driver_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season statistics per driver."""
    return season_stats(RaceLake(spark, root).results)


def race_fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    """Fastest lap per session."""
    return fastest_laps(RaceLake(spark, root).laps)


def compound_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace and degradation per session and compound."""
    lake = RaceLake(spark, root)
    return pace_by_compound(gold.lap_analysis(lake.laps, lake.stints))


def sector_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Best sector times and gaps to the session best."""
    return sector_bests(RaceLake(spark, root).laps)


def undercut_overcut(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop battles classified as undercut, overcut or failed."""
    lake = RaceLake(spark, root)
    return pit_battles(lake.sessions, lake.pit, gold.position_changes(lake.laps, lake.position))


def driver_comparison_scores(spark: SparkSession, root: str) -> DataFrame:
    """Five min-max scaled scores per driver and season."""
    return comparison_scores(RaceLake(spark, root).results)


def comparison_transpose(
    spark: SparkSession, root: str, series: str | None = None, year: int | None = None,
    driver_a: str | None = None, driver_b: str | None = None,
) -> DataFrame:
    """Two drivers' scores as one row per metric.

    Without arguments it compares the two highest-scoring drivers on points of the newest season of
    the first series (a one-row lookup that only chooses the arguments).
    """
    scores = comparison_scores(RaceLake(spark, root).results)
    if series is None or year is None or driver_a is None or driver_b is None:
        season = scores.groupBy("series").agg(F.max("year").alias("year")).orderBy("series").first()
        if season is None:
            series, year = "", 0
        else:
            series, year = season["series"], season["year"]
        top = (
            scores.filter((F.col("series") == series) & (F.col("year") == year))
            .orderBy(F.col("points_score").desc_nulls_last(), "driver_id")
            .limit(2)
            .collect()
        )
        ids = [r["driver_id"] for r in top] + ["", ""]
        driver_a, driver_b = ids[0], ids[1]
    s = scores.filter((F.col("series") == series) & (F.col("year") == year))
    names = spark.createDataFrame([(m,) for m, _ in SCORE_METRICS], "metric string")
    return (
        names.join(_scores_long(s, driver_a, "score_a"), "metric", "left")
        .join(_scores_long(s, driver_b, "score_b"), "metric", "left")
        .select("metric", "score_a", "score_b")
    )


def _scores_long(scores: DataFrame, driver_id: str, name: str) -> DataFrame:
    """One driver's five scores as (metric, score) rows."""
    metrics = F.array(*[F.lit(m) for m, _ in SCORE_METRICS])
    values = F.array(*[F.col(f"{m}_score") for m, _ in SCORE_METRICS])
    return scores.filter(F.col("driver_id") == driver_id).select(
        F.explode(F.map_from_arrays(metrics, values)).alias("metric", name)
    )


def pit_stop_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Race pit stops ranked by duration."""
    lake = RaceLake(spark, root)
    return stop_ranking(lake.sessions, lake.pit, lake.drivers)


def team_pace_curve(spark: SparkSession, root: str) -> DataFrame:
    """Team mean lap time per lap with a trailing average."""
    lake = RaceLake(spark, root)
    return team_pace(lake.laps, lake.drivers)


def historical_records(spark: SparkSession, root: str) -> DataFrame:
    """Career records per driver and series."""
    return career_records(RaceLake(spark, root).results)


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Published standings that disagree with summed race points."""
    lake = RaceLake(spark, root)
    return reconcile_standings(lake.driver_standings, lake.results)


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lap-time quantiles per session."""
    return lap_quantiles(RaceLake(spark, root).laps)
