"""A live board for every race, fed by all timing feeds and published once when the race is over.

All feeds become events of one form. For each open race the tracker keeps the latest event of each lap,
stop, stint and position; when a batch brings the chequered flag, the race's final board is written and its
events are dropped. Each batch writes to folders under its own number, which are written over if it is run
again, and reads only what earlier batches left. A restart therefore loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import no_nan, parse_instant
from paddock.lake import TIMING_FEEDS, RaceLake
from paddock.session import path_exists, work_path

CAR = ["session_key", "driver_number"]
EVENT = [*CAR, "kind", "item"]
# What an event says: ``number`` is a lap's time or a position, ``mark`` a pit-out lap, ``word`` a compound.
SAYS = ["fetch_id", "number", "mark", "word"]
EVENT_SCHEMA = "session_key long, driver_number int, kind string, item long, fetch_id long, number double, mark boolean, word string"
CLOSED_SCHEMA = "session_key long, closing long, batch int"
FINAL_SCHEMA = "session_key long, driver_number int, position int, laps_completed int, best_lap_time double, pit_stops long, compound string"


def race_events(feed: str, rows: DataFrame) -> DataFrame:
    """Rows of one timing feed as events. ``item`` tells the laps, stints or instants of a car apart."""
    def events(kind: str, item: Column, number: Column | None = None, mark: Column | None = None, word: Column | None = None) -> DataFrame:
        said = {"number": (number, "double"), "mark": (mark, "boolean"), "word": (word, "string")}
        return rows.select("session_key", F.col("driver_number").cast("int").alias("driver_number"), F.lit(kind).alias("kind"), item.cast("long").alias("item"),
                           "fetch_id", *((F.lit(None) if c is None else c).cast(t).alias(n) for n, (c, t) in said.items()))

    match feed:
        case "lap_feed":
            return events("lap", F.col("lap_number"), no_nan("lap_duration"), F.col("is_pit_out_lap"))
        case "position_feed":
            return events("position", F.unix_micros(parse_instant("date")), F.col("position")).where("item is not null")
        case "pit_feed":
            return events("stop", F.col("lap_number"))
        case "stint_feed":
            return events("stint", F.col("stint_number"), word=F.upper("compound"))
        case "control_messages":
            return events("flag", F.lit(None), word=F.col("flag")).where("word = 'CHEQUERED'")
    raise ValueError(f"not a timing feed: {feed}")


def latest_events(events: DataFrame) -> DataFrame:
    """One event for each item: the latest delivery's."""
    return events.groupBy(*EVENT).agg(F.max(F.struct(*SAYS)).alias("said")).select(*EVENT, "said.*")


def board(events: DataFrame) -> DataFrame:
    """The board of each race: one row per car that has set a lap or a position."""
    is_a = lambda kind: F.col("kind") == kind
    item_of = lambda kind: F.when(is_a(kind), F.col("item"))
    return latest_events(events).groupBy(*CAR).agg(
        F.max_by("number", item_of("position")).cast("int").alias("position"),
        F.coalesce(F.max(item_of("lap")), F.lit(0)).cast("int").alias("laps_completed"),
        F.min(F.when(is_a("lap") & ~F.col("mark"), F.col("number"))).alias("best_lap_time"),
        F.count(item_of("stop")).alias("pit_stops"),
        F.max_by("word", item_of("stint")).alias("compound"),
        F.count_if(F.col("kind").isin("lap", "position")).alias("seen"),
    ).where("seen > 0").drop("seen")


class RaceTracker:
    """Boards of open races, final boards and late rows under ``base``.

    Deliveries must reach the tracker in the order of their ``fetch_id``, and each of them in one batch.
    """

    def __init__(self, spark: SparkSession, base: str, races: DataFrame):
        self.spark = spark
        self.base = base.rstrip("/")
        self.races = races.select("session_key").distinct()

    def _read(self, folder: str, schema: str) -> DataFrame:
        path = f"{self.base}/{folder}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def final_boards(self) -> DataFrame:
        """The boards of all races that have ended."""
        return self._read("final", FINAL_SCHEMA).drop("batch")

    def late_rows(self) -> DataFrame:
        """Events that came after their race had closed."""
        return self._read("late", EVENT_SCHEMA).drop("batch")

    def open_boards(self, batch: int) -> DataFrame:
        """The boards of races still running after a batch."""
        return board(self._read(f"open/slot={batch % 2}", EVENT_SCHEMA))

    def take(self, events: DataFrame, batch: int) -> None:
        """Bring all boards up to date with one batch of events."""
        events = events.join(self.races, "session_key", "left_semi").persist()
        # A race is closed once its board is published, by an earlier batch than this one.
        closed = self._read("closed", CLOSED_SCHEMA).where(F.col("batch") < batch)
        flags = events.where("kind = 'flag'").join(closed, "session_key", "left_anti")
        closing = flags.groupBy("session_key").agg(F.min("fetch_id").alias("closing"))
        self._write(closing, "closed", batch)
        closings = self._read("closed", CLOSED_SCHEMA).where(F.col("batch") <= batch)
        told = events.where("kind <> 'flag'").join(closings.select("session_key", "closing"), "session_key", "left")
        is_late = F.coalesce(F.col("fetch_id") > F.col("closing"), F.lit(False))
        self._write(told.where(is_late).drop("closing"), "late", batch)
        before = self._read(f"open/slot={(batch - 1) % 2}", EVENT_SCHEMA) if batch else self.spark.createDataFrame([], EVENT_SCHEMA)
        known = latest_events(before.unionByName(told.where(~is_late).drop("closing")))
        ended = closings.where(F.col("batch") == batch).select("session_key")
        self._write(board(known.join(ended, "session_key", "left_semi")), "final", batch)
        known.join(ended, "session_key", "left_anti").write.mode("overwrite").parquet(f"{self.base}/open/slot={batch % 2}")
        events.unpersist()

    def _write(self, rows: DataFrame, folder: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.base}/{folder}/batch={batch}")

    def follow(self, events: DataFrame) -> None:
        """Take in everything that has landed since the last run, from the checkpoint on."""
        query = events.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.base}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()


def event_stream(spark: SparkSession, lake: RaceLake, landing: str) -> DataFrame:
    """The landed deliveries of all timing feeds as one stream of events."""
    streams = (race_events(feed, spark.readStream.schema(getattr(lake, feed).schema).parquet(f"{landing}/{feed}")) for feed in TIMING_FEEDS)
    return reduce(DataFrame.unionByName, streams)


def delivery_steps(lake: RaceLake, steps: int) -> Iterator[Column]:
    """Conditions that part all deliveries into ``steps`` runs of about equal numbers, in order."""
    ids = reduce(DataFrame.union, (getattr(lake, feed).select("fetch_id") for feed in TIMING_FEEDS)).distinct()
    shares = F.percentile_approx("fetch_id", [i / steps for i in range(1, steps)])
    bounds = sorted(set(ids.agg(shares).first()[0] or []))
    for low, high in zip([None, *bounds], [*bounds, None]):
        yield (F.lit(True) if low is None else F.col("fetch_id") > low) & (F.lit(True) if high is None else F.col("fetch_id") <= high)


def live_race_tracker(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    """Land all feeds in a few steps, follow the races after each, and return the final boards.

    Every step resumes from the checkpoint that the one before has left.
    """
    lake = RaceLake(spark, root)
    base = work_path(spark, "live-races")
    for step in delivery_steps(lake, steps):
        for feed in TIMING_FEEDS:
            getattr(lake, feed).where(step).write.mode("append").parquet(f"{base}/landing/{feed}")
        tracker = RaceTracker(spark, base, lake.sessions.where("session_type = 'Race'"))
        tracker.follow(event_stream(spark, lake, f"{base}/landing"))
    return tracker.final_boards()
