"""Race reviews and tables registered by name."""

from __future__ import annotations

import pytest

from paddock.lake import RaceLake
from paddock.plans import pipeline
from paddock.session import work_path
from tests.conftest import data_dir


def test_layer_tables_are_read_by_name_and_follow_new_data(spark):
    lake = RaceLake(spark, data_dir("sf0.001"))
    first = {r.table_name: r.row_count for r in pipeline.register_layers(spark, lake, work_path(spark, "test-layers")).collect()}
    assert len(first) == 28 and first["silver_laps"] == lake.laps.count() and first["bronze_sessions"] == lake.race_sessions.count()
    fewer = RaceLake(spark, data_dir("sf0.001"))
    fewer.lap_feed = lake.lap_feed.limit(0)
    fewer.raw = lambda name: fewer.lap_feed if name == "lap_feed" else lake.raw(name)
    second = {r.table_name: r.row_count for r in pipeline.register_layers(spark, fewer, work_path(spark, "test-layers")).collect()}
    assert second["silver_laps"] == second["bronze_laps"] == 0 and second["silver_pit"] == first["silver_pit"]
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("taken_name")
    with pytest.raises(ValueError):
        pipeline.point_table(spark, "taken_name", "/nowhere", lake.laps)


def test_layer_tables_have_a_partition_for_each_season_not_for_each_session(spark):
    lake, target = RaceLake(spark, data_dir("sf0.001")), work_path(spark, "test-seasons")
    pipeline.register_layers(spark, lake, target)
    seasons = {r.year for r in lake.race_sessions.select("year").distinct().collect()}
    for table in pipeline.TIMING_FEEDS:
        stored = spark.sql(f"SHOW PARTITIONS bronze_{table}").collect()
        assert {r.partition for r in stored} <= {f"year={year}" for year in seasons}
        kept = pipeline.kept_rows(lake.raw(pipeline.TIMING_FEEDS[table]), lake.race_sessions)
        assert spark.table(f"bronze_{table}").count() == kept.count()
