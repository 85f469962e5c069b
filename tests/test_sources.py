"""Payload and page parsing on made-up bodies (failed fetches, empty arrays, split and partial runs)."""

from __future__ import annotations

import datetime as dt
import json

from paddock.sources.pages import bronze_results_frame, bronze_standings_frame, paged_race_counts, result_runs
from paddock.sources.payloads import bronze_drivers_frame, payload_elements, read_timing_payloads_frame, stabilise_driver_elements

T = dt.datetime(2025, 7, 1, 10, 0)
PAYLOAD_SCHEMA = "payload_id long, session_key long, fetched_at timestamp, http_status int, body string"


def driver(num, colour, **extra):
    # Made-up driver element for the test.
    d = {"meeting_key": 1, "session_key": 9, "driver_number": num, "full_name": f"Test DRIVER{num}",
         "name_acronym": f"D{num:02d}", "team_name": "Test Team ", "team_colour": colour}
    d.update(extra)
    return d


def test_payload_parsing_keeps_only_array_bodies_and_last_arrival(spark):
    rows = [
        (1, 9, T, 200, json.dumps([driver(1, "AAAAAA"), driver(2, "BBBBBB", country_code=None)])),
        (2, 9, T + dt.timedelta(hours=1), 429, '{"detail": "Too many requests"}'),
        (3, 9, T + dt.timedelta(hours=2), 502, "<html>bad gateway</html>"),
        (4, 9, T + dt.timedelta(hours=3), 200, "[]"),
        (5, 9, T + dt.timedelta(hours=4), 200, json.dumps([driver(1, "CCCCCC", driver_number_extra=3)])),
        (6, 9, T + dt.timedelta(hours=5), 200, "not json"),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    elements = read_timing_payloads_frame(payloads)
    assert sorted((r.payload_id, r.element_index) for r in elements.collect()) == [(1, 0), (1, 1), (5, 0)]
    typed = stabilise_driver_elements(elements).collect()
    assert all(r.session_key == 9 for r in typed)
    assert {r.headshot_url for r in typed} == {None}
    latest = {r.driver_number: (r.team_colour, r.payload_id, r.team_name) for r in bronze_drivers_frame(payloads).collect()}
    assert latest == {1: ("CCCCCC", 5, "Test Team "), 2: ("BBBBBB", 1, "Test Team ")}


def page(series, season, offset, total, races, limit=2):
    return json.dumps({"MRData": {"series": series, "limit": str(limit), "offset": str(offset), "total": str(total),
                                  "RaceTable": {"season": season, "Races": races}}})


def result(driver_id, pos):
    # Made-up classification entry for the test.
    return {"number": "1", "position": pos, "positionText": pos, "points": "10", "grid": "3", "laps": "50",
            "status": "Finished", "Driver": {"driverId": driver_id, "code": driver_id[:3].upper()},
            "Constructor": {"constructorId": "team", "name": "Team"}}


def race(rnd, results):
    return {"season": "2024", "round": rnd, "raceName": "Test Grand Prix", "date": "2024-05-05",
            "Circuit": {"circuitId": "c", "circuitName": "C"}, "Results": results}


PAGE_SCHEMA = "page_id long, series string, endpoint string, season string, run_id long, page_offset int, fetched_at timestamp, body string"


def test_results_use_latest_complete_run_and_merge_split_races(spark):
    rows = [
        # Run 1: complete, two pages, round 1 split across them.
        (1, "s", "results", "2024", 1, 0, T, page("s", "2024", 0, 3, [race("1", [result("aa_x", "1"), result("bb_y", "2")])])),
        (2, "s", "results", "2024", 1, 2, T, page("s", "2024", 2, 3, [race("1", [result("cc_z", "3")])])),
        # Run 2: later but missing its second page, so incomplete.
        (3, "s", "results", "2024", 2, 0, T + dt.timedelta(days=1), page("s", "2024", 0, 3, [race("1", [result("dd_w", "1"), result("aa_x", "2")])])),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    runs = {r.run_id: r.complete for r in result_runs(pages).collect()}
    assert runs == {1: True, 2: False}
    got = sorted((r["round"], r.driver_id, r.position) for r in bronze_results_frame(pages).collect())
    assert got == [("1", "aa_x", "1"), ("1", "bb_y", "2"), ("1", "cc_z", "3")]


def test_standings_take_latest_fetch_per_snapshot(spark):
    def standings(points):
        return json.dumps({"MRData": {"limit": "100", "offset": "0", "total": "1", "StandingsTable": {
            "season": "2024", "round": "3", "StandingsLists": [{"season": "2024", "round": "3", "DriverStandings": [
                {"position": "1", "positionText": "1", "points": points, "wins": "1",
                 "Driver": {"driverId": "aa_x"}, "Constructors": [{"constructorId": "t1"}, {"constructorId": "t2"}]}]}]}}})

    rows = [
        (1, "s", "driverStandings", "2024", 1, 0, T, standings("10")),
        (2, "s", "driverStandings", "2024", 2, 0, T + dt.timedelta(hours=1), standings("12")),
    ]
    got = bronze_standings_frame(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    assert [(r.kind, r.entity_id, r.points, r["round"]) for r in got] == [("driver", "aa_x", "12", "3")]
    assert json.loads(got[0].constructors_json)[1]["constructorId"] == "t2"


def test_payload_elements_keep_their_json_form(spark):
    # Made-up bodies: white space around the array, every kind of element, and text that is no array.
    bodies = ['\n\t[{"b": 1, "a": "x"}, "text", null, 2, [1, "y"], true] \n', "[1] junk", "{}", "[]", "", None]
    payloads = spark.createDataFrame([(i, 1, 200, "", b) for i, b in enumerate(bodies)],
                                     "payload_id int, session_key long, http_status int, fetched_at string, body string")
    got = [r.element_json for r in payload_elements(payloads).orderBy("payload_id", "element_index").collect()]
    assert got == ['{"b":1,"a":"x"}', '"text"', "null", "2", '[1,"y"]', "true"]


def test_race_without_results_has_no_entrants(spark):
    # A made-up run of one page with two races, one of them without results yet.
    body = ('{"MRData":{"limit":"30","offset":"0","total":"1","RaceTable":{"Races":['
            '{"round":"1","Results":[{"position":"1"}]},{"round":"2","Results":[]}]}}}')
    pages = spark.createDataFrame([("results", "a", "2025", 1, 0, 1, "2025-01-01T00:00:00Z", body)],
                                  "endpoint string, series string, season string, run_id long, page_offset int, page_id long, fetched_at string, body string")
    assert sorted((r.round, r.entrants) for r in paged_race_counts(pages).collect()) == [(1, 1), (2, 0)]
