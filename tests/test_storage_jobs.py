"""Jobs that store data: partition-scoped landing, backfill, refresh, export and incremental runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.plans import pipeline
from paddock.sources import sinks
from paddock.sources.sinks import read_stored
from paddock.streaming import live
from paddock.functions.columns import parse_instant
from paddock.operators.dedup import latest_per_key
from paddock.streaming.incremental import IncrementalLaps
from paddock.streaming.landing import land_deliveries
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"paddock-{name}-")


def test_lap_batches_replace_only_their_sessions(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    path = os.path.join(fresh("laps"), "laps")
    sessions = [r.session_key for r in lake.lap_feed.select("session_key").distinct().orderBy("session_key").collect()]
    first, rest = sessions[:1], sessions[1:]
    feed = lake.lap_feed
    pipeline.store_lap_batch(spark, feed, lake.race_sessions, path)
    before = {r.session_key: r.rows_stored for r in pipeline.store_lap_batch(spark, feed.limit(0), lake.race_sessions, path).collect()}
    # A batch with only the first session's rows of one delivery replaces that session alone.
    one = feed.filter(F.col("session_key").isin(first)).filter(F.col("lap_number") == 1)
    after = {r.session_key: r.rows_stored for r in pipeline.store_lap_batch(spark, one, lake.race_sessions, path).collect()}
    again = {r.session_key: r.rows_stored for r in pipeline.store_lap_batch(spark, one, lake.race_sessions, path).collect()}
    assert after == again
    assert after[first[0]] == one.count()
    assert all(after[s] == before[s] for s in rest if s in before)


def test_backfill_leaves_other_seasons_untouched(spark):
    lake = RaceLake(spark, data_dir("sf0.1"))
    pages = lake.result_pages
    target = fresh("backfill")
    stored = pipeline.land_result_pages(spark, pages, target)["results"]
    seasons = sorted({r.year for r in stored.select("year").distinct().collect()})
    assert len(seasons) >= 2
    before = spark_rows(stored.filter(F.col("year") != seasons[-1]))
    pipeline.backfill(spark, pages, target, seasons[-1], seasons[-1])
    pipeline.backfill(spark, pages, target, seasons[-1], seasons[-1])
    after = read_stored(spark, f"{target}/results", stored)
    assert_same(spark_rows(after.filter(F.col("year") != seasons[-1])), before)
    fresh_rows = pipeline.bronze_results_frame(pages).filter(F.col("year") == seasons[-1])
    assert_same(spark_rows(after.filter(F.col("year") == seasons[-1])), spark_rows(fresh_rows))


def test_refresh_reports_every_table_with_its_rows(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    report = {(r.layer, r.table_name): (r.status, r.rows_written) for r in pipeline.refresh(spark, lake, fresh("layers")).collect()}
    assert len(report) == 18
    assert all(status == "ok" for status, _ in report.values())
    assert report[("silver", "laps")][1] == lake.laps.count()
    assert report[("gold", "lap_analysis")][1] == pipeline.gold_frame("lap_analysis", {"laps": lake.laps, "stints": lake.stints}).count()


def test_export_refreshes_in_one_transaction_and_skips_empty_input(spark):
    from paddock.sources.sinks import jdbc_refresh

    url = pipeline.embedded_database_url(spark)
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    assert jdbc_refresh(df, url, "T_KEYS", ["k"], [F.col("v").desc()]) == 2
    assert jdbc_refresh(df.limit(0), url, "T_KEYS", ["k"]) is None
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "T_KEYS").load()
    assert sorted((r.k, r.v) for r in stored.collect()) == [(1, "b"), (2, "c")]


def test_incremental_laps_resume_equals_one_run(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    feed = lake.lap_feed
    base = fresh("incremental")
    stopped = IncrementalLaps(spark, base, feed.schema)
    assert stopped.run(feed, deliveries_per_batch=2, max_batches=1) == 1
    resumed = IncrementalLaps(spark, base, feed.schema)
    resumed.run(feed, deliveries_per_batch=2)
    assert resumed.run(feed, deliveries_per_batch=2) == 0
    assert_same(spark_rows(resumed.table(lake.race_sessions)), spark_rows(lake.laps))


def test_position_tracker_restart_equals_batch_answer(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    feed = lake.position_feed
    ids = sorted(r.fetch_id for r in feed.select("fetch_id").distinct().collect())
    base = fresh("positions")
    landing = os.path.join(base, "landing")
    land_deliveries(feed.filter(F.col("fetch_id") <= ids[len(ids) // 2]), landing)
    live.track_positions(spark, landing, feed.schema, base, files_per_batch=4)
    land_deliveries(feed.filter(F.col("fetch_id") > ids[len(ids) // 2]), landing)
    board = live.track_positions(spark, landing, feed.schema, base, files_per_batch=4)
    events = feed.withColumn("t", parse_instant("date")).filter(F.col("t").isNotNull())
    expected = latest_per_key(
        events, ["session_key", "driver_number"],
        [F.col("t").desc(), F.col("fetch_id").desc(), F.col("position").desc()],
    ).select("session_key", "driver_number", "position", F.col("t").alias("last_event"))
    counts = events.select("session_key", "driver_number", "t", "position").distinct().groupBy(
        "session_key", "driver_number").agg(F.count("*").alias("events"))
    assert_same(spark_rows(board), spark_rows(expected.join(counts, ["session_key", "driver_number"])))


def test_lap_board_applies_corrections(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    feed = lake.lap_feed.select("session_key", "driver_number", "lap_number", "fetch_id", "lap_duration", "is_pit_out_lap")
    base = fresh("laps-board")
    land_deliveries(feed, os.path.join(base, "landing"))
    board = live.track_laps(spark, os.path.join(base, "landing"), feed.schema, base, files_per_batch=3)
    laps = latest_per_key(lake.lap_feed, ["session_key", "driver_number", "lap_number"], [F.col("fetch_id").desc()])
    last = latest_per_key(laps, ["session_key", "driver_number"], [F.col("lap_number").desc()]).select(
        "session_key", "driver_number", F.col("lap_number").alias("laps_completed"), F.col("lap_duration").alias("last_lap_time"))
    best = laps.filter(F.col("is_pit_out_lap") == F.lit(False)).groupBy("session_key", "driver_number").agg(
        F.min("lap_duration").alias("best_lap_time"))
    expected = last.join(best, ["session_key", "driver_number"], "left")
    assert_same(spark_rows(board), spark_rows(expected))


def test_bronze_sessions_round_trip(spark):
    lake = RaceLake(spark, data_dir("odd"))
    stored = pipeline.land_sessions(spark, lake.race_sessions, os.path.join(fresh("sessions"), "sessions"))
    assert_same(spark_rows(stored), spark_rows(lake.race_sessions))


def test_overwrite_drops_partitions_of_the_previous_version(spark, tmp_root):
    path = f"{tmp_root}/versions"
    sinks.overwrite_table(spark.sql("select 1 a, 2024 year union all select 2, 2025"), path, ["year"])
    assert sinks.overwrite_table(spark.sql("select 3 a, 2025 year"), path, ["year"]) == 1
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2025)]


def test_empty_batch_creates_a_missing_table_and_leaves_a_stored_one(spark, tmp_root):
    path, rows = f"{tmp_root}/batches", spark.sql("select 1 a, 2025 year")
    assert not sinks.replace_partitions(rows.limit(0), path, ["year"])
    assert sinks.read_stored(spark, path, rows).count() == 0
    assert sinks.replace_partitions(rows, path, ["year"])
    assert not sinks.replace_partitions(rows.limit(0), path, ["year"])
    assert sinks.read_stored(spark, path, rows).count() == 1


def test_refresh_skips_what_a_failed_table_feeds_and_keeps_its_report(spark, tmp_root):
    class Broken(RaceLake):
        @property
        def sessions(self):
            raise ValueError("no listings")

    with pytest.raises(pipeline.RefreshFailed) as failed:
        pipeline.refresh(spark, Broken(spark, data_dir("sf0.001")), f"{tmp_root}/broken")
    status = {(r["layer"], r["table_name"]): r["status"] for r in spark.read.parquet(f"{tmp_root}/broken/report").collect()}
    assert failed.value.errors == {"silver.sessions": "no listings"}
    assert status["silver", "laps"] == status["gold", "lap_analysis"] == "skipped" and status["silver", "results"] == "ok"


def test_refresh_rewrites_only_touched_sessions_and_survives_a_stop_before_the_commit(spark):
    def laps(*rows):
        return spark.createDataFrame(rows, "session_key long, driver_number int, lap_number int, fetch_id long, lap_duration double")

    def files(session: int) -> list[str]:
        return sorted(os.listdir(f"{base}/laps/session_key={session}"))

    first = laps((1, 7, 1, 1, 90.0), (2, 7, 1, 1, 91.0))
    both = first.union(laps((2, 7, 1, 2, 80.0), (2, 7, 2, 2, 81.0)))
    base = fresh("touched")
    job = IncrementalLaps(spark, base, first.schema)
    job.run(first)
    before = files(1), files(2)
    job.run(both)
    assert files(1) == before[0] and files(2) != before[1]
    expected = [(1, 7, 1, 1, 90.0), (2, 7, 1, 2, 80.0), (2, 7, 2, 2, 81.0)]
    assert sorted(map(tuple, job.state().collect())) == expected
    job.progress = lambda: 1  # as after a stop between the write and its commit
    assert job.step(both, 5)
    assert sorted(map(tuple, job.state().collect())) == expected


def test_lap_board_restarts_with_a_correction(spark):
    def landed(*rows):
        feed = spark.createDataFrame(rows, "session_key long, driver_number int, lap_number int, fetch_id long, lap_duration double, is_pit_out_lap boolean")
        land_deliveries(feed, f"{base}/landing")
        return sorted(map(tuple, live.track_laps(spark, f"{base}/landing", feed.schema, base).collect()))

    base = fresh("board")
    assert landed((1, 7, 1, 1, 95.0, True), (1, 7, 2, 1, 80.0, False)) == [(1, 7, 2, 80.0, 80.0)]
    assert landed((1, 7, 2, 2, 85.0, False), (1, 7, 3, 2, None, False)) == [(1, 7, 3, None, 85.0)]


def test_landing_without_a_complete_run_gives_no_results(spark):
    pages = RaceLake(spark, data_dir("sf0.001")).result_pages.filter("endpoint <> 'results'")
    stored = pipeline.land_result_pages(spark, pages, fresh("no-run"))
    assert stored["results"].count() == 0
    assert stored["driver_standings"].count() > 0


def test_payload_counts_and_backfill_report_are_stored(spark):
    lake, target = RaceLake(spark, data_dir("sf0.001")), fresh("reports")
    counts = pipeline.land_driver_payloads(spark, lake.driver_payloads, f"{target}/drivers")
    assert sum(counts.values()) == lake.driver_payloads.count()
    assert spark.read.parquet(f"{target}/drivers-report").first().asDict() == counts
    report = pipeline.backfill(spark, lake.result_pages, target, 2025, 2025)
    assert {r.table_name for r in report.collect()} == {"results", "driver_standings", "constructor_standings"}
    assert_same(spark_rows(spark.read.parquet(f"{target}/backfill_report")), spark_rows(report))


def test_a_long_backlog_of_deliveries_lands_in_few_files_and_keeps_no_stream_state(spark):
    rows = [(1, 7, n, n, 80.0 + n, False) for n in range(1, 301)]
    feed = spark.createDataFrame(rows, "session_key long, driver_number int, lap_number int, fetch_id long, lap_duration double, is_pit_out_lap boolean")
    base = fresh("backlog")
    land_deliveries(feed, f"{base}/landing")
    landed = [os.path.join(folder, f) for folder, _, files in os.walk(f"{base}/landing") for f in files if f.endswith(".parquet")]
    assert len(landed) <= 8
    assert list(map(tuple, live.track_laps(spark, f"{base}/landing", feed.schema, base).collect())) == [(1, 7, 300, 380.0, 81.0)]
    assert not os.path.exists(f"{base}/checkpoint/state")


def test_position_tracker_follows_a_long_backlog_in_one_batch(spark):
    rows = [(n, 1, 7, f"2025-03-16T04:{n // 60:02}:{n % 60:02}+00:00", n % 20 + 1) for n in range(300)]
    feed = spark.createDataFrame(rows, "fetch_id long, session_key long, driver_number int, date string, position int")
    base = fresh("positions-backlog")
    land_deliveries(feed, f"{base}/landing")
    board = live.track_positions(spark, f"{base}/landing", feed.schema, base)
    assert [(r.position, r.events) for r in board.collect()] == [(20, 300)]
    assert os.listdir(f"{base}/updates") == ["batch=0"]


def test_a_first_load_of_laps_is_not_read_back(spark, monkeypatch):
    reads = []
    monkeypatch.setattr(pipeline, "read_stored", lambda *a: reads.append(a[1]) or read_stored(*a))
    stored = pipeline.write_replace_partitions(spark, data_dir("sf0.001"))
    assert len(reads) == 1
    lake = RaceLake(spark, data_dir("sf0.001"))
    listed = lake.lap_feed.join(lake.race_sessions.select("session_key").distinct(), "session_key")
    assert sum(r.rows_stored for r in stored.collect()) == listed.count()


def test_a_batch_is_computed_once_and_its_folders_are_listed_in_few_tasks(spark, tmp_root):
    RaceLake(spark, data_dir("sf0.001"))
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(500).withColumn("session_key", F.col("id") % 100).mapInArrow(count, "id long, session_key long")
    assert sinks.replace_partitions(rows, f"{tmp_root}/once", ["session_key"])
    assert seen.value == 500
    spark.sparkContext.setJobGroup("listing", "")
    stored = sinks.read_stored(spark, f"{tmp_root}/once", rows)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages) <= 64
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stored.count() == 500


def test_large_batches_keep_one_file_for_each_session(spark, tmp_root):
    RaceLake(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    rows = spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("value"), (F.col("id") % 40).alias("session_key"))
    try:
        # Far less than a task's share of the batch, but more than one session has.
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
        assert sinks.replace_partitions(rows, f"{tmp_root}/large", ["session_key"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for _, _, names in os.walk(f"{tmp_root}/large") for f in names if f.endswith(".parquet")]
    assert len(files) == 40


def test_a_delivery_reads_only_the_stored_laps_of_its_sessions(spark):
    rows = [(session, 7, 1, session, 90.0) for session in range(1, 7)]
    feed = spark.createDataFrame(rows, "session_key long, driver_number int, lap_number int, fetch_id long, lap_duration double")
    base = fresh("pruned")
    landed = f"{base}/feed"
    feed.write.parquet(landed)
    job = IncrementalLaps(spark, base, feed.schema)
    job.run(spark.read.parquet(landed))
    stored = job.stored_sessions(spark.read.parquet(landed).filter("fetch_id > 5"))
    assert [r.session_key for r in stored.collect()] == [6]
    assert "dynamicpruning" in stored._jdf.queryExecution().executedPlan().toString()
