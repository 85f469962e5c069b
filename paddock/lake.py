"""Access to one lake of landed feed data and the silver tables derived from it.

``RaceLake`` hands out lazily built DataFrames. Nothing is cached or collected: each job composes the
frames it needs into one plan and Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock.session import configure
from paddock.sources.raw import read_raw


#: Feeds with rows for the cars of a session.
TIMING_FEEDS = ("lap_feed", "pit_feed", "stint_feed", "position_feed", "control_messages")
#: All feeds whose rows each belong to one session.
SESSION_FEEDS = (*TIMING_FEEDS, "weather_feed", "car_telemetry", "driver_payloads")


class RaceLake:
    """Raw and silver tables of a lake rooted at ``root`` (one Parquet dataset per raw table).

    Instants are computed in UTC, so the session time zone is pinned to UTC (with adaptive
    execution on) when a lake is opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def only_sessions(self, sessions: DataFrame) -> RaceLake:
        """The same lake with its session feeds cut to some sessions, ahead of all other work on them."""
        part = RaceLake(self.spark, self.root)
        for feed in SESSION_FEEDS:
            setattr(part, feed, getattr(self, feed).join(sessions.select("session_key"), "session_key", "left_semi"))
        return part

    # Raw tables -------------------------------------------------------------------------------
    @cached_property
    def race_sessions(self) -> DataFrame:
        return self.raw("race_sessions")

    @cached_property
    def driver_payloads(self) -> DataFrame:
        return self.raw("driver_payloads")

    @cached_property
    def lap_feed(self) -> DataFrame:
        return self.raw("lap_feed")

    @cached_property
    def pit_feed(self) -> DataFrame:
        return self.raw("pit_feed")

    @cached_property
    def stint_feed(self) -> DataFrame:
        return self.raw("stint_feed")

    @cached_property
    def position_feed(self) -> DataFrame:
        return self.raw("position_feed")

    @cached_property
    def control_messages(self) -> DataFrame:
        return self.raw("control_messages")

    @cached_property
    def weather_feed(self) -> DataFrame:
        return self.raw("weather_feed")

    @cached_property
    def car_telemetry(self) -> DataFrame:
        return self.raw("car_telemetry")

    @cached_property
    def result_pages(self) -> DataFrame:
        return self.raw("result_pages")

    @cached_property
    def circuit_batches(self) -> DataFrame:
        return self.raw("circuit_batches")

    @cached_property
    def team_batches(self) -> DataFrame:
        return self.raw("team_batches")

    # Silver tables ----------------------------------------------------------------------------
    @cached_property
    def sessions(self) -> DataFrame:
        from paddock.plans import silver

        return silver.sessions_table(self.race_sessions)

    @cached_property
    def drivers(self) -> DataFrame:
        from paddock.plans import silver

        return silver.drivers_table(self.driver_payloads, self.sessions)

    @cached_property
    def laps(self) -> DataFrame:
        from paddock.plans import silver

        return silver.laps_table(self.lap_feed, self.sessions)

    @cached_property
    def pit(self) -> DataFrame:
        from paddock.plans import silver

        return silver.pit_table(self.pit_feed, self.sessions)

    @cached_property
    def stints(self) -> DataFrame:
        from paddock.plans import silver

        return silver.stints_table(self.stint_feed, self.sessions)

    @cached_property
    def position(self) -> DataFrame:
        from paddock.plans import silver

        return silver.position_table(self.position_feed, self.sessions)

    @cached_property
    def race_control(self) -> DataFrame:
        from paddock.plans import silver

        return silver.race_control_table(self.control_messages, self.sessions)

    @cached_property
    def results(self) -> DataFrame:
        from paddock.plans import silver

        return silver.results_table(self.result_pages)

    @cached_property
    def driver_standings(self) -> DataFrame:
        from paddock.plans import silver

        return silver.driver_standings_table(self.result_pages)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        from paddock.plans import silver

        return silver.constructor_standings_table(self.result_pages)

    # Seeds ------------------------------------------------------------------------------------
    @cached_property
    def circuits(self) -> DataFrame:
        from paddock.plans import seeds

        return seeds.merged_circuits(self.circuit_batches)

    @cached_property
    def teams(self) -> DataFrame:
        from paddock.plans import seeds

        return seeds.merged_teams(self.team_batches)
