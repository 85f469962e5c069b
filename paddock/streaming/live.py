"""Live boards maintained by Structured Streaming.

Each micro-batch is cut to one aggregate per event (a lap, or a position at an instant) and written to its own
folder, replaced when the batch is run again. Aggregates only ever grow towards the latest delivery, so a board
is one more aggregation over all that was written, whatever order or however often events arrived. The streams
themselves keep nothing but their place in the landed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import no_nan, parse_instant
from paddock.lake import RaceLake
from paddock.session import work_path
from paddock.streaming.landing import delivery_stream, land_deliveries

KEY = ["session_key", "driver_number"]


def latest_laps(laps: DataFrame) -> DataFrame:
    """Per session, car and lap the greatest ``lap``: its latest delivery, with time and pit-out flag."""
    return laps.groupBy(*KEY, "lap_number").agg(F.max("lap").alias("lap"))


def lap_deliveries(feed: DataFrame) -> DataFrame:
    """Raw lap rows as (session, car, lap number, ``lap``)."""
    return feed.select(
        *KEY, "lap_number", F.struct("fetch_id", no_nan("lap_duration").alias("lap_duration"), "is_pit_out_lap").alias("lap")
    )


def lap_board(laps: DataFrame) -> DataFrame:
    """Per session and car: laps completed, the time of the last one and the best that is no pit-out lap."""
    clean = F.when(~F.col("lap.is_pit_out_lap"), F.col("lap.lap_duration"))
    return latest_laps(laps).groupBy(*KEY).agg(
        F.max("lap_number").alias("laps_completed"),
        F.max_by("lap.lap_duration", "lap_number").alias("last_lap_time"),
        F.min(clean).alias("best_lap_time"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Per session, car, instant and position the highest fetch_id that brought the event."""
    return events.groupBy(*KEY, "event", "position").agg(F.max("fetch_id").alias("fetch_id"))


def position_events(feed: DataFrame) -> DataFrame:
    """Raw position rows with a readable date, as (session, car, ``event`` instant, position, fetch_id)."""
    events = feed.select(*KEY, parse_instant("date").alias("event"), "position", "fetch_id")
    return events.filter(F.col("event").isNotNull())


def position_board(events: DataFrame) -> DataFrame:
    """Per session and car the position of its latest event; at one instant the highest fetch_id, then the
    greater position, counts. ``events`` is the number of distinct events."""
    newest = F.struct("event", "fetch_id", "position")
    return latest_events(events).groupBy(*KEY).agg(F.max(newest).alias("newest"), F.count("*").alias("events")).select(
        *KEY, "newest.position", F.col("newest.event").alias("last_event"), "events"
    )


def follow(events: DataFrame, aggregate: Callable[[DataFrame], DataFrame], base: str) -> DataFrame:
    """Aggregate everything landed so far batch by batch, resuming from the checkpoint under ``base``, and
    read back all aggregates written there."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        aggregate(rows).write.mode("overwrite").parquet(f"{base}/updates/batch={batch_id}")

    query = (
        events.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return events.sparkSession.read.schema(aggregate(events).schema).parquet(f"{base}/updates")


def track_positions(spark: SparkSession, landing: str, schema: T.StructType, base: str, files_per_batch: int = 32) -> DataFrame:
    """Current positions after every delivery landed under ``landing``."""
    stream = delivery_stream(spark, schema, landing, files_per_batch)
    return position_board(follow(position_events(stream), latest_events, base))


def track_laps(spark: SparkSession, landing: str, schema: T.StructType, base: str, files_per_batch: int = 32) -> DataFrame:
    """The lap board after every delivery landed under ``landing``; corrections replace earlier laps."""
    stream = delivery_stream(spark, schema, landing, files_per_batch)
    return lap_board(follow(lap_deliveries(stream), latest_laps, base))


def live_position_tracker(spark: SparkSession, root: str) -> DataFrame:
    """Land the position feed as deliveries, stream it through the tracker and return the board."""
    feed = RaceLake(spark, root).position_feed
    base = work_path(spark, "live-positions")
    land_deliveries(feed, f"{base}/landing")
    return track_positions(spark, f"{base}/landing", feed.schema, base)


def live_lap_board(spark: SparkSession, root: str) -> DataFrame:
    """Land the lap feed as deliveries, stream it through the lap board and return the board."""
    feed = RaceLake(spark, root).lap_feed.select(*KEY, "lap_number", "fetch_id", "lap_duration", "is_pit_out_lap")
    base = work_path(spark, "live-laps")
    land_deliveries(feed, f"{base}/landing")
    return track_laps(spark, f"{base}/landing", feed.schema, base)
