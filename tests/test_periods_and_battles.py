"""Hand-worked race-control and pit-battle cases on made-up rows."""

from __future__ import annotations

import datetime as dt

from paddock.plans.analytics import neutralised, pit_battles

T0 = dt.datetime(2025, 3, 1, 14, 0)
RC_SCHEMA = "session_key long, date timestamp, message string, lap_number int, flag string"
LAP_SCHEMA = "session_key long, driver_number int, lap_number int"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_neutralised_periods_state_machine(spark):
    # Made-up race-control messages for one session.
    rc = spark.createDataFrame(
        [
            (1, at(0), "SAFETY CAR IN THIS LAP", 1, None),        # closing with nothing open: ignored
            (1, at(5), " safety car deployed ", 3, None),         # opens SC (case and spaces ignored)
            (1, at(6), "SAFETY CAR DEPLOYED", 3, None),           # already open: ignored
            (1, at(9), "SAFETY CAR IN THIS LAP", 5, None),        # closes SC 1
            (1, at(20), "VIRTUAL SAFETY CAR DEPLOYED", 12, None), # VSC never closed
            (1, at(30), "RED FLAG", 15, "RED"),                   # opens RED by flag
            (1, at(40), "TRACK CLEAR", 16, "CLEAR"),              # closes RED
            (1, at(50), "SAFETY CAR DEPLOYED", 20, None),         # SC 2 never closed
        ],
        RC_SCHEMA,
    )
    laps = spark.createDataFrame([(1, 7, n) for n in range(1, 31)], LAP_SCHEMA)
    got = sorted(
        (r.kind, r.period_no, r.start_time, r.end_time, r.start_lap, r.end_lap) for r in neutralised(rc, laps).collect()
    )
    assert got == [
        ("RED", 1, at(30), at(40), 15, 16),
        ("SC", 1, at(5), at(9), 3, 5),
        ("SC", 2, at(50), None, 20, 30),
        ("VSC", 1, at(20), None, 12, 30),
    ]


def test_pit_battles_classification(spark):
    sessions = spark.createDataFrame([(1, "Race", "Race")], "session_key long, session_type string, session_name string")
    # Made-up stops: car 2 (behind car 1 before) stops first and comes out ahead: undercut.
    # Car 4 (behind car 3) stops second and comes out ahead: overcut. Car 6 stays behind car 5: failed.
    pit = spark.createDataFrame(
        [(1, 2, 10), (1, 1, 12), (1, 3, 20), (1, 4, 22), (1, 6, 30), (1, 5, 31)],
        "session_key long, driver_number int, lap_number int",
    )
    pos = [
        (1, 1, 9, 1), (1, 2, 9, 2), (1, 1, 13, 2), (1, 2, 13, 1),
        (1, 3, 19, 3), (1, 4, 19, 4), (1, 3, 23, 4), (1, 4, 23, 3),
        (1, 5, 29, 5), (1, 6, 29, 6), (1, 5, 32, 5), (1, 6, 32, 6),
    ]
    positions = spark.createDataFrame(pos, "session_key long, driver_number int, lap_number int, position int")
    got = sorted(tuple(r) for r in pit_battles(sessions, pit, positions).collect())
    assert got == [(1, 2, 1, 10, 12, "undercut"), (1, 4, 3, 22, 20, "overcut"), (1, 6, 5, 30, 31, "failed")]
