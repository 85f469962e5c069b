"""Hand-worked cases of the studies across races, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.plans import  views
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

T0 = dt.datetime(2025, 3, 1, 14, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


SAMPLES = "fetch_id long, session_key long, driver_number int, date timestamp, speed int, throttle int, brake int"
LAPS = "session_key long, driver_number int, lap_number int, date_start timestamp, lap_duration double, is_pit_out_lap boolean"


@pytest.mark.parametrize("view", [views.race_results_view, views.race_summary_view, views.race_strategy_view,
                                  views.race_positions_view, views.race_laps_view])
def test_one_race_gives_the_rows_it_has_among_all(spark, view):
    every = view(spark, data_dir("odd"))
    one = every.filter("year = 2025 and round = 2")
    assert one.count()
    assert_same(spark_rows(view(spark, data_dir("odd"), year=2025, round=2)), spark_rows(one))
