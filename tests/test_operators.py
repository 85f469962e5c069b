"""Operators against brute-force forms on small hand-built rows (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.operators import asof_join, latest_per_key, nearest_match, upsert, upsert_batches
from tests.compare import assert_same, spark_rows

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def ts(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def test_asof_join_equals_join_all_earlier_then_latest(spark):
    laps = spark.createDataFrame(
        [
            (1, 7, 1, ts(0)),      # event exactly at the lap start counts
            (1, 7, 2, ts(90)),
            (1, 7, 3, ts(180)),
            (1, 7, 4, None),       # no start instant: dropped
            (1, 8, 1, ts(-5)),     # before any event of car 8: dropped
            (2, 7, 1, ts(10)),     # another session: events do not leak across sessions
        ],
        "session_key long, driver_number int, lap_number int, date_start timestamp",
    )
    events = spark.createDataFrame(
        [
            (1, 7, ts(0), 5),
            (1, 7, ts(100), 3),
            (1, 7, ts(150), 2),
            (1, 8, ts(0), 9),
            (1, 7, None, 1),       # no instant: ignored
        ],
        "session_key long, driver_number int, date timestamp, position int",
    )
    fast = asof_join(laps, events, ["session_key", "driver_number"], "date_start", "date", ["position"])
    brute = (
        laps.alias("l")
        .join(events.alias("e"), ["session_key", "driver_number"])
        .filter(F.col("e.date") <= F.col("l.date_start"))
    )
    brute = latest_per_key(brute, ["session_key", "driver_number", "lap_number"], [F.col("e.date").desc()]).select(
        "session_key", "driver_number", "lap_number", "date_start", "position"
    )
    assert_same(spark_rows(fast), spark_rows(brute))
    assert sorted(r.position for r in fast.collect()) == [2, 5, 5]


def test_latest_per_key_ignores_input_order(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")]
    df = spark.createDataFrame(rows, "k int, fetch_id int, v string")
    rev = spark.createDataFrame(list(reversed(rows)), "k int, fetch_id int, v string").repartition(3)
    a = latest_per_key(df, ["k"], [F.col("fetch_id").desc()])
    b = latest_per_key(rev, ["k"], [F.col("fetch_id").desc()])
    assert_same(spark_rows(a), spark_rows(b))
    assert sorted((r.k, r.v) for r in a.collect()) == [(1, "c"), (2, "x")]


def test_upsert_batches_equals_folding_batches_in_order(spark):
    schema = "batch_id int, k int, name string, size int, note string"
    batches = [
        [(0, 1, "one", 10, "n1"), (0, 2, "two", 20, "n2")],
        [(1, 2, "TWO", None, "changed"), (1, 3, "three", 30, "n3")],   # a null overwrites
        [(2, 1, "ONE", 11, "again"), (2, 3, None, 31, "x")],
    ]
    all_rows = spark.createDataFrame([r for b in batches for r in b], schema)
    closed = upsert_batches(all_rows, ["k"], "batch_id", ["size", "note"])
    cols = ["k", "name", "size", "note"]
    table = spark.createDataFrame(batches[0], schema).select(*cols)
    for b in batches[1:]:
        table = upsert(table, spark.createDataFrame(b, schema).select(*cols), ["k"], ["size", "note"])
    assert_same(spark_rows(closed.select(*cols)), spark_rows(table))
    got = {r.k: (r.name, r.size, r.note) for r in closed.collect()}
    assert got == {1: ("one", 11, "again"), 2: ("two", None, "changed"), 3: ("three", 31, "x")}


def test_nearest_match_prefers_nearest_then_tie_break(spark):
    left = spark.createDataFrame([(1, "s", 100), (2, "s", 200), (3, "s", 300)], "id int, grp string, day int")
    right = spark.createDataFrame(
        [("s", 1, 101), ("s", 2, 99), ("s", 3, 200), ("s", 4, 202), ("t", 5, 300)],
        "grp string, round int, race_day int",
    )
    m = nearest_match(left, right, ["grp"], F.col("day"), "race_day", 1, ["id"], [F.col("round")])
    got = {r.id: r["round"] for r in m.collect()}
    assert got == {1: 1, 2: 3}


def test_sort_nulls_last_both_directions(spark):
    from paddock.operators import sort_nulls_last

    df = spark.createDataFrame([(1, 3), (2, None), (3, 1), (4, 2)], "id int, v int")
    assert [r.id for r in sort_nulls_last(df, "v").collect()] == [3, 4, 1, 2]
    assert [r.id for r in sort_nulls_last(df, "v", ascending=False).collect()] == [1, 4, 3, 2]
