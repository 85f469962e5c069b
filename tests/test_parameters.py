"""Job arguments against brute-force forms built directly from the silver tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.plans import analytics, calendar, gold, views
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

ROOT = data_dir("sf0.01")


def test_inclusive_stint_end_matches_every_lap_of_a_stint(spark):
    lake = RaceLake(spark, ROOT)
    inclusive = gold.gold_lap_analysis(spark, ROOT, end_inclusive=True)
    s = lake.stints.filter(F.col("lap_end").isNotNull())
    pairs = lake.laps.join(s, ["session_key", "driver_number"]).filter(
        (F.col("lap_number") >= F.col("lap_start")) & (F.col("lap_number") <= F.col("lap_end"))
    )
    assert inclusive.count() == pairs.select("session_key", "driver_number", "lap_number").distinct().count()
    assert inclusive.count() >= gold.gold_lap_analysis(spark, ROOT).count()


def test_pit_offset_and_unmatched_stints(spark):
    lake = RaceLake(spark, ROOT)
    everything = gold.gold_pit_strategy(spark, ROOT, keep_unmatched=True)
    assert everything.count() == lake.stints.count()
    shifted = gold.gold_pit_strategy(spark, ROOT, pit_lap_offset=-1)
    matched = shifted.filter(F.col("pit_lap").isNotNull())
    assert matched.filter(F.col("pit_lap") != F.col("lap_start") - 1).count() == 0
    expected = lake.stints.alias("s").join(
        lake.pit.alias("p"),
        (F.col("s.session_key") == F.col("p.session_key")) & (F.col("s.driver_number") == F.col("p.driver_number"))
        & (F.col("p.lap_number") == F.col("s.lap_start") - 1),
    )
    assert matched.count() == expected.count()


def test_median_with_pit_out_laps(spark):
    lake = RaceLake(spark, ROOT)
    with_pit = {r.session_key: r.laps_counted for r in analytics.median_lap_time(spark, ROOT, include_pit_out=True).collect()}
    timed = {r.session_key: r["count"] for r in lake.laps.filter(F.col("lap_duration").isNotNull()).groupBy("session_key").count().collect()}
    assert with_pit == timed


def test_standings_at_a_chosen_round(spark):
    lake = RaceLake(spark, ROOT)
    rounds = sorted({r["round"] for r in lake.driver_standings.select("round").distinct().collect()})
    chosen = rounds[0]
    view = views.driver_standings_view(spark, ROOT, round=chosen)
    assert {r["round"] for r in view.collect()} == {chosen}
    assert view.count() == lake.driver_standings.filter(F.col("round") == chosen).count()
    snap = views.latest_round_snapshot(spark, ROOT, round=chosen)
    assert {r.target_round for r in snap.collect()} == {chosen}
    assert views.latest_round_snapshot(spark, ROOT, round=10_000).count() == 0


def test_local_times_in_another_zone(spark):
    lake = RaceLake(spark, ROOT)
    utc = {r.session_key: r for r in calendar.localise_session_times(spark, ROOT, zone="UTC").collect()}
    starts = {r.session_key: r.date_start for r in lake.sessions.filter(F.col("date_start").isNotNull()).collect()}
    assert set(utc) == set(starts)
    for key, start in starts.items():
        assert utc[key].local_time == start.strftime("%H:%M")
        assert utc[key].weekday == start.strftime("%a")
        assert utc[key].local_date == start.date()


def test_countdown_from_a_given_instant(spark):
    lake = RaceLake(spark, ROOT)
    as_of = dt.datetime(2025, 1, 1)
    rows = {r.session_key: r for r in calendar.time_until_start(spark, ROOT, as_of=as_of).collect()}
    for s in lake.sessions.collect():
        r = rows[s.session_key]
        if s.date_start is None or s.date_start <= as_of:
            assert r.days is None
        else:
            d = int((s.date_start - as_of).total_seconds())
            assert (r.days, r.hours, r.minutes, r.seconds) == (d // 86400, d % 86400 // 3600, d % 3600 // 60, d % 60)


def test_next_race_after_a_given_instant(spark):
    nxt = calendar.next_race(spark, ROOT, as_of=dt.datetime(2000, 1, 1)).collect()
    first = calendar.events_by_month(spark, ROOT).orderBy("month").first()
    assert nxt and first is not None
    assert nxt[0].race_start.month == first.month.month


def test_session_detail_for_one_key(spark):
    lake = RaceLake(spark, ROOT)
    key = lake.sessions.orderBy("session_key").first().session_key
    one = views.session_detail(spark, ROOT, session_key=key)
    assert [r.session_key for r in one.collect()] == [key]
    assert views.session_detail(spark, ROOT, session_key=-1).count() == 0


def test_union_form_equals_single_join_form(spark):
    a = gold.union_opening_stints(spark, ROOT)
    b = gold.gold_pit_strategy(spark, ROOT).select(*a.columns)
    assert_same(spark_rows(a), spark_rows(b))
