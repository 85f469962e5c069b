"""Checkpointed incremental refresh of silver laps.

New deliveries are consumed in ``fetch_id`` order, a few deliveries per batch. Each batch merges its rows
into the sessions it touches, replaces those sessions' partitions alone, then records the committed
``fetch_id`` in a progress log. A batch that was written but not committed is redone after a restart;
since the latest delivery of a lap wins, that changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.lake import RaceLake
from paddock.operators.dedup import latest_per_key
from paddock.plans import silver
from paddock.session import path_exists, work_path
from paddock.sources.sinks import read_stored, replace_partitions

LAP_KEY = ["session_key", "driver_number", "lap_number"]
PROGRESS_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


class IncrementalLaps:
    """Latest raw lap row per key, maintained batch by batch under ``base``."""

    def __init__(self, spark: SparkSession, base: str, feed_schema: T.StructType):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = feed_schema

    def progress(self) -> int | None:
        """The highest committed fetch_id; None before the first commit."""
        path = f"{self.base}/progress"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(PROGRESS_SCHEMA).json(path).agg(F.max("fetch_id")).first()[0]

    def state(self) -> DataFrame:
        """The stored laps, one raw row per key."""
        empty = self.spark.createDataFrame([], self.schema)
        path = f"{self.base}/laps"
        return read_stored(self.spark, path, empty) if path_exists(self.spark, path) else empty

    def stored_sessions(self, batch: DataFrame) -> DataFrame:
        """The stored laps of the sessions in a batch. Only their partitions are read: their keys, one for each
        session, are sent to every task."""
        return self.state().join(F.broadcast(batch.select("session_key").distinct()), "session_key", "left_semi")

    def step(self, feed: DataFrame, deliveries_per_batch: int) -> bool:
        """Apply the next batch of deliveries; return False when nothing new is left."""
        done = self.progress()
        new = feed if done is None else feed.filter(F.col("fetch_id") > done)
        ids = [r[0] for r in new.select("fetch_id").distinct().orderBy("fetch_id").limit(deliveries_per_batch).collect()]
        if not ids:
            return False
        upper = ids[-1]
        batch = new.filter(F.col("fetch_id") <= upper)
        merged = latest_per_key(self.stored_sessions(batch).unionByName(batch), LAP_KEY, [F.col("fetch_id").desc()])
        # Written elsewhere first: a table can't be read and replaced in one step.
        staged = f"{self.base}/staged/upto={upper}"
        merged.write.mode("overwrite").parquet(staged)
        replace_partitions(read_stored(self.spark, staged, merged), f"{self.base}/laps", ["session_key"])
        self.spark.createDataFrame([(int(upper),)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(f"{self.base}/progress")
        return True

    def run(self, feed: DataFrame, deliveries_per_batch: int = 5, max_batches: int | None = None) -> int:
        """Apply batches until the feed is consumed or ``max_batches`` ran (a deliberate stop)."""
        n = 0
        while (max_batches is None or n < max_batches) and self.step(feed, deliveries_per_batch):
            n += 1
        return n

    def table(self, race_sessions: DataFrame) -> DataFrame:
        """The maintained laps restricted to listed sessions, as silver laps columns."""
        return silver.laps_table(self.state(), silver.sessions_table(race_sessions))


# Batches the registered run splits the feed into; it stops after half of them and restarts.
DEMO_BATCHES = 4


def resume_refresh_after_stop(spark: SparkSession, root: str, deliveries_per_batch: int | None = None) -> DataFrame:
    """Consume the lap feed incrementally, stop after two batches, restart from the recorded
    progress and return the maintained silver laps."""
    lake = RaceLake(spark, root)
    feed = lake.lap_feed
    if deliveries_per_batch is None:
        deliveries = feed.select(F.count_distinct("fetch_id")).first()[0] or 1
        deliveries_per_batch = max(1, -(-deliveries // DEMO_BATCHES))
    base = work_path(spark, "incremental-laps")
    IncrementalLaps(spark, base, feed.schema).run(feed, deliveries_per_batch, max_batches=2)
    job = IncrementalLaps(spark, base, feed.schema)
    job.run(feed, deliveries_per_batch)
    laps = job.table(lake.race_sessions)
    return laps.join(job.state().select(*LAP_KEY, "fetch_id"), LAP_KEY, "inner").select(*LAP_KEY, "lap_duration", "fetch_id")
