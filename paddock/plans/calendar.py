"""Season calendar: event spans, months, progress, next and latest races, local times, countdowns.

Instants that mean "now" are always arguments (``as_of``), never the wall clock. Without one, a job
uses the latest instant observed in the timing feed (one scalar lookup), so results depend only on
the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.operators.nesting import ordered_list
from paddock.plans.views import event_sessions, season_race_rows

# Default viewer time zone for localised session times.
DEFAULT_ZONE = "Asia/Seoul"


def data_now(lake: RaceLake) -> dt.datetime | None:
    """The latest lap start seen in the timing feed: "now" as far as the data knows."""
    return lake.laps.agg(F.max("date_start")).first()[0]


def _as_of(lake: RaceLake, as_of) -> F.Column:
    value = as_of if as_of is not None else data_now(lake)
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def event_spans(sessions: DataFrame, as_of: F.Column) -> DataFrame:
    """Per event: earliest and latest session start and whether the weekend has begun."""
    e = event_sessions(sessions)
    spans = e.groupBy("series", "year", F.col("event_circuit").alias("circuit_key")).agg(
        F.min("date_start").alias("first_start"), F.max("date_start").alias("last_start")
    )
    return spans.withColumn("started", F.when(F.col("first_start").isNotNull(), as_of >= F.col("first_start")))


def event_race_starts(sessions: DataFrame) -> DataFrame:
    """Per event the start of its first race-type session (sprints count); events with none drop."""
    e = event_sessions(sessions).filter(F.col("session_type") == "Race")
    return e.groupBy("series", "year", F.col("event_circuit").alias("circuit_key")).agg(
        F.min("date_start").alias("race_start")
    ).filter(F.col("race_start").isNotNull())


def month_counts(sessions: DataFrame) -> DataFrame:
    """Events per (series, year, UTC month of the first race-type session) with their circuits."""
    r = event_race_starts(sessions).withColumn("month", F.to_date(F.date_trunc("month", "race_start")))
    return r.groupBy("series", "year", "month").agg(
        F.count("*").alias("events"),
        ordered_list([F.col("race_start"), F.col("circuit_key")], [("circuit_key", F.col("circuit_key"))]).alias("__c"),
    ).select("series", "year", "month", "events", F.transform("__c", lambda x: x["circuit_key"]).alias("circuit_keys"))


def progress(season_races: DataFrame) -> DataFrame:
    """Per season: total, completed (a winner is known) and upcoming races."""
    done = F.col("winner_name").isNotNull() & (F.col("winner_name") != "")
    return season_races.groupBy("series", "year").agg(
        F.count("*").alias("total_races"), F.count_if(done).alias("completed")
    ).withColumn("upcoming", F.col("total_races") - F.col("completed"))


def by_country(circuits: DataFrame) -> DataFrame:
    """Circuits grouped by country (missing → 'Other') with names in code-point order."""
    country = F.when(F.col("country_name").isNull() | (F.col("country_name") == ""), F.lit("Other")).otherwise(
        F.col("country_name")
    )
    return circuits.groupBy(country.alias("country_name")).agg(
        F.count("*").alias("circuits"), F.array_sort(F.collect_list("circuit_short_name")).alias("names")
    )


def latest_completed(season_races: DataFrame) -> DataFrame:
    """Per series: in its newest season, the highest-round race with a winner."""
    newest = season_races.groupBy("series").agg(F.max("year").alias("year"))
    r = season_races.join(newest, ["series", "year"], "inner").filter(F.col("winner_name").isNotNull())
    top = latest_per_key(r, ["series"], [F.col("round").desc(), F.col("session_key").desc()])
    return top.select("series", "year", "round", "session_key", "winner_name", "date_start")


def upcoming(sessions: DataFrame, as_of: F.Column) -> DataFrame:
    """Per series the first event whose first race-type session starts strictly after ``as_of``."""
    starts = event_race_starts(sessions).filter(F.col("race_start") > as_of)
    first = latest_per_key(starts, ["series"], [F.col("race_start").asc(), F.col("circuit_key").asc()])
    labels = event_sessions(sessions).withColumn(
        "__order", F.struct(F.col("date_start").isNull(), F.col("date_start"), F.col("session_key"))
    ).groupBy("series", "year", F.col("event_circuit").alias("circuit_key")).agg(
        F.min_by(F.struct("circuit_short_name", "country_name"), F.col("__order")).alias("l")
    )
    return first.join(labels, ["series", "year", "circuit_key"], "left").select(
        "series", "year", "circuit_key", "race_start",
        F.col("l.circuit_short_name").alias("circuit_short_name"),
        F.col("l.country_name").alias("country_name"),
    )


def local_times(sessions: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each session start as clock time, weekday and calendar date in a viewer's zone."""
    local = F.from_utc_timestamp("date_start", zone)
    return sessions.filter(F.col("date_start").isNotNull()).select(
        "session_key",
        F.date_format(local, "HH:mm").alias("local_time"),
        F.date_format(local, "EEE").alias("weekday"),
        F.to_date(local).alias("local_date"),
    )


def countdown(sessions: DataFrame, as_of: F.Column) -> DataFrame:
    """Days, hours, minutes and seconds until each session starts; null once it has started."""
    d = F.floor((F.unix_micros("date_start") - F.unix_micros(as_of)) / 1_000_000).cast("bigint")
    live = F.col("date_start").isNotNull() & (as_of < F.col("date_start"))
    return sessions.select(
        "session_key",
        F.when(live, F.floor(d / 86400)).cast("bigint").alias("days"),
        F.when(live, F.floor((d % 86400) / 3600)).cast("int").alias("hours"),
        F.when(live, F.floor((d % 3600) / 60)).cast("int").alias("minutes"),
        F.when(live, d % 60).cast("int").alias("seconds"),
    )


# Jobs over a lake root ---------------------------------------------------------------------------


def weekend_span(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Event spans and whether each weekend has begun at ``as_of``."""
    lake = RaceLake(spark, root)
    return event_spans(lake.sessions, _as_of(lake, as_of))


def events_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Events per calendar month of their first race-type session."""
    return month_counts(RaceLake(spark, root).sessions)


def season_progress(spark: SparkSession, root: str) -> DataFrame:
    """Total, completed and upcoming races per season."""
    lake = RaceLake(spark, root)
    return progress(season_race_rows(lake.sessions, lake.results, lake.drivers))


def circuits_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Merged circuit catalogue grouped by country."""
    return by_country(RaceLake(spark, root).circuits)


def latest_completed_race(spark: SparkSession, root: str) -> DataFrame:
    """The latest race with a winner in each series' newest season."""
    lake = RaceLake(spark, root)
    return latest_completed(season_race_rows(lake.sessions, lake.results, lake.drivers))


def next_race(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The next event per series after ``as_of``."""
    lake = RaceLake(spark, root)
    return upcoming(lake.sessions, _as_of(lake, as_of))


def localise_session_times(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Session starts in a viewer's time zone."""
    return local_times(RaceLake(spark, root).sessions, zone)


def time_until_start(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Countdown to each session start from ``as_of``."""
    lake = RaceLake(spark, root)
    return countdown(lake.sessions, _as_of(lake, as_of))
