"""Pipeline jobs: landing feeds into bronze, backfills, layer refreshes, validation, coverage and
serving export.

Landing writes are partition-scoped: a batch replaces only the sessions (timing feeds) or seasons
(results feed) it contains. Jobs that store data take the target location as an argument; the
``(spark, root)`` entry points write under a fresh folder in the shared checkpoint location.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import parse_instant
from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.plans import gold
from paddock.session import work_path
from paddock.sources.pages import bronze_results_frame, bronze_standings_frame, paged_race_counts
from paddock.sources.payloads import bronze_drivers_frame, payload_counts, read_timing_payloads_frame, stabilise_driver_elements
from paddock.sources.sinks import clear_partition, overwrite_table, point_table, read_stored, register_table, replace_partitions

# Session types whose timing rows are landed by default (a sprint has type 'Race').
DEFAULT_SESSION_TYPES = ("Race", "Qualifying", "Sprint")
# Timing feeds by bronze name.
TIMING_FEEDS = {
    "laps": "lap_feed",
    "pit": "pit_feed",
    "stints": "stint_feed",
    "position": "position_feed",
    "race_control": "control_messages",
}


def latest_listing(race_sessions: DataFrame) -> DataFrame:
    """session_key, year and session_type from each session's latest listing."""
    return latest_per_key(race_sessions, ["session_key"], [F.col("fetch_id").desc()]).select(
        "session_key", "year", "session_type"
    )


def kept_rows(feed: DataFrame, race_sessions: DataFrame, types: Sequence[str] = DEFAULT_SESSION_TYPES) -> DataFrame:
    """Feed rows (repeats kept) of sessions whose latest listing has a chosen type, stamped with year."""
    kept = latest_listing(race_sessions).filter(F.col("session_type").isin(list(types))).select("session_key", "year")
    return feed.join(kept, "session_key", "inner")


def land_timing_feeds(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    race_sessions: DataFrame,
    target: str,
    types: Sequence[str] = DEFAULT_SESSION_TYPES,
    partition_cols: Sequence[str] = ("year", "session_key"),
) -> DataFrame:
    """Land each timing feed into ``target/<feed>`` partitioned by (year, session_key).

    Only the sessions present in the batch are replaced; an empty batch writes nothing; a missing
    table is created; every row keeps its fetch_id (arrival order). Returns rows landed per feed
    and session, counted from the stored partitions of the batch's sessions. With ``partition_cols`` of
    just the year, whole seasons are replaced, which suits loads of everything: they make far fewer files.
    """
    counts = None
    for name, feed in feeds.items():
        rows = kept_rows(feed, race_sessions, types)
        path = f"{target.rstrip('/')}/{name}"
        if not replace_partitions(rows, path, partition_cols):
            continue
        stored = read_stored(spark, path, rows)
        touched = rows.select("session_key").distinct()
        c = stored.join(touched, "session_key", "left_semi").groupBy("session_key", "year").agg(
            F.count("*").alias("rows_landed")
        ).select(F.lit(name).alias("feed"), "session_key", "year", "rows_landed")
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        schema = "feed string, session_key bigint, year int, rows_landed bigint"
        return spark.createDataFrame([], schema)
    return counts


def ingest_timing_feeds(spark: SparkSession, root: str, types: Sequence[str] = DEFAULT_SESSION_TYPES) -> DataFrame:
    """Land the five timing feeds as bronze tables and report rows landed per feed and session."""
    lake = RaceLake(spark, root)
    feeds = {name: lake.raw(raw) for name, raw in TIMING_FEEDS.items()}
    return land_timing_feeds(spark, feeds, lake.race_sessions, work_path(spark, "bronze-timing"), types)


def land_sessions(spark: SparkSession, race_sessions: DataFrame, path: str) -> DataFrame:
    """Land session listings unchanged into a bronze table partitioned by season; only the seasons
    in the batch are replaced. Returns the stored rows."""
    replace_partitions(race_sessions, path, ["year"])
    return read_stored(spark, path, race_sessions)


def bronze_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All session listings landed unchanged into a bronze table partitioned by season."""
    lake = RaceLake(spark, root)
    return land_sessions(spark, lake.race_sessions, work_path(spark, "bronze-sessions"))


def scan_layer(spark: SparkSession, base: str, layer: str, name: str, years: Sequence[int] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Load a stored layer table (``base/<layer>/<name>``); a season filter prunes partitions."""
    df = spark.read.format(fmt).load(f"{base.rstrip('/')}/{layer}/{name}")
    return df if years is None else df.filter(F.col("year").isin(list(years)))


def target_session_rows(spark: SparkSession, root: str, types: Sequence[str] = DEFAULT_SESSION_TYPES) -> DataFrame:
    """Lap rows of sessions whose latest listing has a chosen session type."""
    lake = RaceLake(spark, root)
    kept = latest_listing(lake.race_sessions).filter(F.col("session_type").isin(list(types)))
    return lake.lap_feed.join(kept, "session_key", "left_semi").select(
        "fetch_id", "session_key", "driver_number", "lap_number", "date_start", "lap_duration"
    )


def replace_laps(batch: DataFrame, race_sessions: DataFrame, path: str) -> DataFrame:
    """Replace the sessions of a batch of lap rows in a stored table; return the batch as it was stored."""
    years = latest_listing(race_sessions).select("session_key", "year")
    rows = batch.join(years, "session_key", "inner")
    replace_partitions(rows, path, ["year", "session_key"])
    return rows


def store_lap_batch(spark: SparkSession, batch: DataFrame, race_sessions: DataFrame, path: str) -> DataFrame:
    """Store a batch of lap rows so that only its sessions are replaced; return rows per session."""
    rows = replace_laps(batch, race_sessions, path)
    stored = read_stored(spark, path, rows)
    return stored.groupBy("session_key", "year").agg(F.count("*").alias("rows_stored"))


def write_replace_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store the lap feed twice into a new table (the second load replaces the same sessions) and
    report the rows stored per session."""
    lake = RaceLake(spark, root)
    path = work_path(spark, "bronze-laps")
    replace_laps(lake.lap_feed, lake.race_sessions, path)
    return store_lap_batch(spark, lake.lap_feed, lake.race_sessions, path)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw stint row per key, the latest delivery winning."""
    s = RaceLake(spark, root).stint_feed
    return latest_per_key(s, ["session_key", "driver_number", "stint_number"], [F.col("fetch_id").desc()]).select(
        "session_key", "driver_number", "stint_number", "fetch_id", "meeting_key", "lap_start", "lap_end",
        "compound", "tyre_age_at_start",
    )


# Driver payloads ---------------------------------------------------------------------------------


def land_driver_payloads(spark: SparkSession, payloads: DataFrame, path: str) -> dict:
    """Write bronze drivers partitioned by session; return the counts of parsed and rejected payloads and
    store them under ``path``-report."""
    rows = bronze_drivers_frame(payloads)
    replace_partitions(rows, path, ["session_key"])
    overwrite_table(payload_counts(payloads), f"{path}-report")
    counts = spark.read.parquet(f"{path}-report").first()
    return {"parsed_payloads": int(counts["parsed_payloads"]), "rejected_payloads": int(counts["rejected_payloads"])}


def ingest_driver_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse drivers payloads into bronze driver rows (last arrival wins), stored by session."""
    lake = RaceLake(spark, root)
    path = work_path(spark, "bronze-drivers")
    land_driver_payloads(spark, lake.driver_payloads, path)
    return read_stored(spark, path, bronze_drivers_frame(lake.driver_payloads))


def read_timing_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every JSON-array payload body."""
    return read_timing_payloads_frame(RaceLake(spark, root).driver_payloads)


def stabilise_schema(spark: SparkSession, root: str) -> DataFrame:
    """Payload elements projected onto the declared driver schema."""
    return stabilise_driver_elements(read_timing_payloads_frame(RaceLake(spark, root).driver_payloads))


# Results feed ------------------------------------------------------------------------------------


def read_paged_results(spark: SparkSession, root: str) -> DataFrame:
    """Races of the latest complete results run per season with entrant and page counts."""
    return paged_race_counts(RaceLake(spark, root).result_pages)


def result_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Bronze results, driver standings and constructor standings of the results feed."""
    standings = bronze_standings_frame(pages)
    return {
        "results": bronze_results_frame(pages),
        "driver_standings": standings.filter(F.col("kind") == "driver"),
        "constructor_standings": standings.filter(F.col("kind") == "constructor"),
    }


def land_result_pages(
    spark: SparkSession, pages: DataFrame, target: str,
    tables: Sequence[str] = ("results", "driver_standings", "constructor_standings"),
) -> dict[str, DataFrame]:
    """Write the chosen bronze tables partitioned by (series, year), replacing only the seasons in the
    batch. Returns the stored frames; seasons without a complete run have no results rows."""
    frames = result_tables(pages)
    out = {}
    for name in tables:
        df = frames[name]
        path = f"{target.rstrip('/')}/{name}"
        replace_partitions(df, path, ["series", "year"])
        out[name] = read_stored(spark, path, df)
    return out


def ingest_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Bronze results of the latest complete run per season, stored by series and season."""
    pages = RaceLake(spark, root).result_pages
    return land_result_pages(spark, pages, work_path(spark, "bronze-results"), ["results"])["results"]


def ingest_standings_pages(spark: SparkSession, root: str) -> DataFrame:
    """Bronze driver and constructor standings, latest fetch per snapshot, stored by season."""
    pages = RaceLake(spark, root).result_pages
    stored = land_result_pages(spark, pages, work_path(spark, "bronze-standings"), ["driver_standings", "constructor_standings"])
    return stored["driver_standings"].unionByName(stored["constructor_standings"])


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    first_season: int,
    last_season: int,
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Reload results and standings bronze tables for an inclusive season range.

    Seasons in range with new rows have their partitions replaced; seasons in range without a
    complete run are emptied; all other seasons are left untouched. Returns rows per table and
    season written, which are stored under ``target/backfill_report`` too.
    """
    in_range = F.col("year").between(first_season, last_season)
    if series is not None:
        in_range = in_range & F.col("series").isin(list(series))
    reports = []
    for name, df in result_tables(pages).items():
        path = f"{target.rstrip('/')}/{name}"
        batch = df.filter(in_range)
        replace_partitions(batch, path, ["series", "year"])
        table = f"bronze_{name}_{hashlib.sha256(path.encode()).hexdigest()}"
        like = df
        register_table(spark, table, path, like, ["series", "year"])
        stored_seasons = spark.table(table).filter(in_range).select("series", "year").distinct()
        loaded = batch.select("series", "year").distinct()
        for row in stored_seasons.join(loaded, ["series", "year"], "left_anti").collect():
            clear_partition(spark, table, like, {"series": row["series"], "year": row["year"]})
        spark.sql(f"REFRESH TABLE {table}")
        reports.append(batch.groupBy("series", "year").agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(name)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    report = f"{target.rstrip('/')}/backfill_report"
    overwrite_table(out.select("table_name", "series", "year", "rows"), report)
    return spark.read.parquet(report)


def backfill_seasons(
    spark: SparkSession,
    root: str,
    first_season: int | None = None,
    last_season: int | None = None,
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Load every season, then reload an inclusive range (default: the newest season) and return
    the stored bronze results rows."""
    pages = RaceLake(spark, root).result_pages
    target = work_path(spark, "bronze-backfill")
    land_result_pages(spark, pages, target)
    if first_season is None or last_season is None:
        newest = pages.select(F.max(F.col("season").cast("int"))).first()[0]
        first_season = newest if first_season is None else first_season
        last_season = newest if last_season is None else last_season
    if first_season is not None:
        backfill(spark, pages, target, first_season, last_season, series)
    stored = read_stored(spark, f"{target}/results", bronze_results_frame(pages))
    return stored.select("series", "year", "round", "driver_id", "position_text", "points")


# Layer refresh -----------------------------------------------------------------------------------

SILVER_TABLES = (
    "sessions", "drivers", "laps", "pit", "stints", "position", "race_control",
    "results", "driver_standings", "constructor_standings",
)
# Gold tables and the silver tables each one reads.
GOLD_INPUTS = {
    "race_summary": ("sessions", "results", "race_control"),
    "driver_race_result": ("results", "sessions", "laps", "pit", "stints"),
    "lap_analysis": ("laps", "stints"),
    "pit_strategy": ("stints", "pit"),
    "position_changes": ("laps", "position"),
    "head_to_head": ("results",),
    "driver_standings": ("driver_standings",),
    "constructor_standings": ("constructor_standings",),
}
# Partitioning of stored layer tables: by season only, to keep files large.
LAYER_PARTITIONS = ("year",)


def gold_frame(name: str, t: dict[str, DataFrame]) -> DataFrame:
    """A gold table from the silver tables it needs."""
    if name == "race_summary":
        return gold.race_summary(t["sessions"], t["results"], t["race_control"])
    if name == "driver_race_result":
        return gold.driver_race_result(t["results"], t["sessions"], t["laps"], t["pit"], t["stints"])
    if name == "lap_analysis":
        return gold.lap_analysis(t["laps"], t["stints"])
    if name == "pit_strategy":
        return gold.pit_strategy(t["stints"], t["pit"])
    if name == "position_changes":
        return gold.position_changes(t["laps"], t["position"])
    if name == "head_to_head":
        return gold.head_to_head(t["results"])
    return t[name]


# Silver tables that take their season from the session listings.
NEED_SESSIONS = ("drivers", "laps", "pit", "stints", "position", "race_control")


class RefreshFailed(RuntimeError):
    """Raised after a refresh when at least one table failed; ``report`` says how each table fared."""

    def __init__(self, errors: dict[str, str], report: DataFrame) -> None:
        super().__init__("tables failed: " + "; ".join(f"{table}: {text}" for table, text in errors.items()))
        self.errors, self.report = errors, report


def refresh(spark: SparkSession, lake: RaceLake, target: str, raise_on_failure: bool = True) -> DataFrame:
    """Rebuild every silver table from the raw feeds, then every gold table from the stored silver
    tables; report status and rows per table and carry on past failures.

    A table whose input failed is skipped. The report is stored under ``target/report`` and returned;
    when a table failed and ``raise_on_failure`` is set, the job raises afterwards with the report
    attached, so one broken table never hides the state of the others.
    """
    report: list[tuple] = []
    errors: dict[str, str] = {}
    stored: dict[str, DataFrame] = {}
    for name in SILVER_TABLES:
        if name in NEED_SESSIONS and "sessions" not in stored:
            report.append(("silver", name, "skipped", None))
            continue
        path = f"{target.rstrip('/')}/silver/{name}"
        try:
            df = getattr(lake, name)
            rows = overwrite_table(df, path, LAYER_PARTITIONS)
            stored[name] = read_stored(spark, path, df)
            report.append(("silver", name, "ok", rows))
        except Exception as error:
            errors[f"silver.{name}"] = str(error).split("\n")[0]
            report.append(("silver", name, "failed", None))
    for name, inputs in GOLD_INPUTS.items():
        if any(i not in stored for i in inputs):
            report.append(("gold", name, "skipped", None))
            continue
        path = f"{target.rstrip('/')}/gold/{name}"
        try:
            df = gold_frame(name, stored)
            rows = overwrite_table(df, path, LAYER_PARTITIONS)
            report.append(("gold", name, "ok", rows))
        except Exception as error:
            errors[f"gold.{name}"] = str(error).split("\n")[0]
            report.append(("gold", name, "failed", None))
    out = spark.createDataFrame(report, "layer string, table_name string, status string, rows_written bigint")
    overwrite_table(out, f"{target.rstrip('/')}/report")
    if raise_on_failure and errors:
        raise RefreshFailed(errors, out)
    return out


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and gold under a new folder and report status and rows per table."""
    return refresh(spark, RaceLake(spark, root), work_path(spark, "layers"))


def register_layers(spark: SparkSession, lake: RaceLake, target: str) -> DataFrame:
    """Store all bronze, silver and gold tables under ``target`` and register each as ``layer_name``.

    Returns the rows of each table, counted through its name. Another run with a new target moves the
    names to the new tables.
    """
    bronze = f"{target.rstrip('/')}/bronze"
    feeds = {name: lake.raw(raw) for name, raw in TIMING_FEEDS.items()}
    land_sessions(spark, lake.race_sessions, f"{bronze}/sessions")
    land_driver_payloads(spark, lake.driver_payloads, f"{bronze}/drivers")
    land_timing_feeds(spark, feeds, lake.race_sessions, bronze, partition_cols=LAYER_PARTITIONS)
    land_result_pages(spark, lake.result_pages, bronze)
    refresh(spark, lake, target)

    silver = {name: getattr(lake, name) for name in SILVER_TABLES}
    tables = [("bronze", "sessions", lake.race_sessions, ["year"]), ("bronze", "drivers", bronze_drivers_frame(lake.driver_payloads), ["session_key"])]
    tables += [("bronze", name, kept_rows(feed, lake.race_sessions), LAYER_PARTITIONS) for name, feed in feeds.items()]
    tables += [("bronze", name, df, ["series", "year"]) for name, df in result_tables(lake.result_pages).items()]
    tables += [("silver", name, df, LAYER_PARTITIONS) for name, df in silver.items()]
    tables += [("gold", name, gold_frame(name, silver), LAYER_PARTITIONS) for name in GOLD_INPUTS]
    counts = []
    for layer, name, like, partitions in tables:
        table = f"{layer}_{name}"
        point_table(spark, table, f"{target.rstrip('/')}/{layer}/{name}", like, partitions)
        counts.append((table, layer, spark.table(table).count()))
    return spark.createDataFrame(counts, "table_name string, layer string, row_count bigint")


def register_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store every layer table in a new folder and make it readable by name, such as ``silver_laps``."""
    return register_layers(spark, RaceLake(spark, root), work_path(spark, "layer-tables"))


# Coverage and validation -------------------------------------------------------------------------


def coverage(lake: RaceLake) -> DataFrame:
    """Per silver table: first and last year, distinct years and rows."""
    parts = []
    for name in SILVER_TABLES:
        df = getattr(lake, name)
        parts.append(
            df.agg(
                F.min("year").alias("first_year"),
                F.max("year").alias("last_year"),
                F.count_distinct("year").alias("years"),
                F.count("*").alias("rows"),
            ).select(F.lit(name).alias("table_name"), "first_year", "last_year", "years", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Year range and row count of every silver table."""
    return coverage(RaceLake(spark, root))


def _bad_duration(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce((F.col(c) < 0) | F.isnan(F.col(c)), F.lit(False))
    return cond


def _bad_timestamp(col: str):
    return F.col(col).isNotNull() & parse_instant(col).isNull()


def _below_one(col: str):
    return F.coalesce(F.col(col) < 1, F.lit(False))


def feed_rules(lake: RaceLake) -> dict[str, tuple[DataFrame, dict]]:
    """Per feed: its raw rows and the named rule predicates that apply to it."""
    return {
        "laps": (lake.lap_feed, {
            "bad_timestamp": _bad_timestamp("date_start"),
            "bad_number": _below_one("lap_number"),
            "bad_duration": _bad_duration("lap_duration", "duration_sector_1", "duration_sector_2", "duration_sector_3"),
        }),
        "pit": (lake.pit_feed, {
            "bad_timestamp": _bad_timestamp("date"),
            "bad_number": _below_one("lap_number"),
            "bad_duration": _bad_duration("pit_duration", "lane_duration", "stop_duration"),
        }),
        "stints": (lake.stint_feed, {
            "bad_number": _below_one("stint_number"),
            "reversed_stint": F.coalesce(F.col("lap_end") < F.col("lap_start"), F.lit(False)),
        }),
        "position": (lake.position_feed, {
            "bad_timestamp": _bad_timestamp("date"),
            "bad_number": _below_one("position"),
        }),
        "race_control": (lake.control_messages, {
            "bad_timestamp": _bad_timestamp("date"),
            "bad_number": _below_one("lap_number"),
        }),
    }


def _flagged(lake: RaceLake, feed: DataFrame, rules: dict) -> tuple[DataFrame, list[str]]:
    listed = lake.race_sessions.select("session_key").distinct().withColumn("__listed", F.lit(True))
    f = feed.join(listed, "session_key", "left")
    names = ["unlisted_session", *rules]
    preds = {"unlisted_session": F.col("__listed").isNull(), **rules}
    return f.withColumn("failed_rules", F.filter(
        F.array(*[F.when(preds[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )).drop("__listed"), names


def validation_counts(lake: RaceLake) -> DataFrame:
    """Rows failing each rule per feed (0 included); a row failing several rules counts under each."""
    parts = []
    for feed_name, (feed, rules) in feed_rules(lake).items():
        flagged, names = _flagged(lake, feed, rules)
        agg = flagged.agg(*[F.count_if(F.array_contains("failed_rules", n)).alias(n) for n in names])
        stack = F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed_rows")) for n in names]))
        parts.append(agg.select(F.lit(feed_name).alias("feed"), stack))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(lake: RaceLake, target: str) -> dict[str, int]:
    """Write failing rows with their rule names to ``target/quarantine/<feed>`` and passing rows to
    ``target/passed/<feed>`` unchanged. Returns quarantined rows per feed."""
    out = {}
    for feed_name, (feed, rules) in feed_rules(lake).items():
        flagged, _ = _flagged(lake, feed, rules)
        bad = flagged.filter(F.size("failed_rules") > 0)
        good = flagged.filter(F.size("failed_rules") == 0).select(*feed.columns)
        out[feed_name] = overwrite_table(bad, f"{target.rstrip('/')}/quarantine/{feed_name}")
        overwrite_table(good, f"{target.rstrip('/')}/passed/{feed_name}")
    return out


def validate_timing_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Store failing rows in quarantine tables and passing rows beside them; return the failures per rule."""
    lake = RaceLake(spark, root)
    quarantine(lake, work_path(spark, "validated"))
    return validation_counts(lake)


# Serving export ----------------------------------------------------------------------------------

# Serving tables: (target, gold or silver source, conflict key, exported columns).
SERVING_TABLES = (
    ("sessions", "sessions", ("session_key",), (
        "session_key", "meeting_key", "series", "year", "circuit_key", "session_type", "session_name",
        "date_start", "date_end", "circuit_short_name", "country_code", "country_name", "location", "gmt_offset")),
    ("drivers", "drivers", ("session_key", "driver_number"), (
        "session_key", "driver_number", "meeting_key", "year", "broadcast_name", "full_name", "name_acronym",
        "team_name", "team_colour", "first_name", "last_name", "headshot_url", "country_code")),
    ("race_summary", "race_summary", ("series", "year", "round"), (
        "series", "year", "round", "session_key", "circuit_short_name", "country_name", "country_code", "location",
        "date_start", "winner_driver_id", "winner_code", "winner_name", "winner_team", "winning_time",
        "total_laps", "safety_car_events", "red_flag_count")),
    ("driver_race_result", "driver_race_result", ("series", "year", "round", "driver_id"), (
        "series", "year", "round", "driver_id", "driver_number", "driver_code", "driver_family_name",
        "constructor_id", "constructor_name", "position", "grid", "positions_gained", "points", "status",
        "laps_completed", "fastest_lap_rank", "fastest_lap_time", "time_text", "pit_stop_count",
        "avg_pit_duration", "best_lap_time", "total_stints")),
    ("pit_strategy", "pit_strategy", ("session_key", "driver_number", "stint_number"), (
        "session_key", "driver_number", "stint_number", "year", "compound", "lap_start", "lap_end", "stint_laps",
        "tyre_age_at_start", "pit_duration_seconds", "pit_lap")),
    ("driver_standings", "driver_standings", ("series", "year", "round", "driver_id"), (
        "series", "year", "round", "driver_id", "position", "points", "wins", "driver_code",
        "driver_given_name", "driver_family_name", "constructor_id", "constructor_name", "team_changed")),
    ("constructor_standings", "constructor_standings", ("series", "year", "round", "constructor_id"), (
        "series", "year", "round", "constructor_id", "position", "points", "wins", "constructor_name",
        "constructor_nationality")),
    ("head_to_head", "head_to_head", ("series", "year", "round", "constructor_id", "driver1_id", "driver2_id"), (
        "series", "year", "round", "constructor_id", "driver1_id", "driver2_id", "constructor_name",
        "driver1_code", "driver1_position", "driver1_points", "driver1_grid", "driver2_code",
        "driver2_position", "driver2_points", "driver2_grid", "race_winner")),
)


def serving_sources(lake: RaceLake) -> dict[str, DataFrame]:
    """The gold or silver frame behind each serving table."""
    t = {name: getattr(lake, name) for name in SILVER_TABLES}
    return {
        "sessions": t["sessions"],
        "drivers": t["drivers"],
        "race_summary": gold_frame("race_summary", t),
        "driver_race_result": gold_frame("driver_race_result", t),
        "pit_strategy": gold_frame("pit_strategy", t),
        "driver_standings": t["driver_standings"],
        "constructor_standings": t["constructor_standings"],
        "head_to_head": gold_frame("head_to_head", t),
    }


def serving_projections(src: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, tuple]]:
    """Each serving table's projected frame and conflict key."""
    return {target: (src[source].select(*cols), key) for target, source, key, cols in SERVING_TABLES}


def key_check(lake: RaceLake) -> DataFrame:
    """Rows, distinct conflict keys (null parts count as values) and rows with a null key part."""
    parts = []
    for target, (df, key) in serving_projections(serving_sources(lake)).items():
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        parts.append(df.agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct(*key)).alias("distinct_keys"),
            F.count_if(any_null).alias("null_keys"),
        ).select(F.lit(target).alias("target_table"), "rows", "distinct_keys", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serving_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Key health of every serving projection before export."""
    return key_check(RaceLake(spark, root))


def export(spark: SparkSession, lake: RaceLake, url: str, properties: dict | None = None) -> DataFrame:
    """Full refresh of every serving table in a relational database, one transaction per table."""
    return export_tables(spark, serving_sources(lake), url, properties)


def export_tables(spark: SparkSession, sources: dict[str, DataFrame], url: str, properties: dict | None = None) -> DataFrame:
    """Refresh the serving tables from the frames behind them; returns the rows written to each."""
    from paddock.sources.sinks import jdbc_refresh

    rows = []
    for target, (df, key) in serving_projections(sources).items():
        n = jdbc_refresh(df, url, target.upper(), list(key), properties=properties)
        rows.append((target, n if n is not None else 0))
    return spark.createDataFrame(rows, "target_table string, rows_written bigint")


def embedded_database_url(spark: SparkSession) -> str:
    """An in-memory embedded database URL private to this process (local sessions only).

    On a cluster each executor would open its own in-memory copy, so a real database URL is
    required there.
    """
    import uuid

    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("export_serving_tables needs a JDBC url on a cluster")
    return f"jdbc:derby:memory:paddock_{uuid.uuid4().hex[:10]};create=true"


def export_serving_tables(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Refresh the eight serving tables in a database (default: an embedded in-process one)."""
    return export(spark, RaceLake(spark, root), url or embedded_database_url(spark))


