"""Jobs that no plain SQL can state, against brute force over the same tables or over rows made up for the test."""

from __future__ import annotations

import itertools
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import concat_name
from paddock.lake import RaceLake
from paddock.plans import gold, listings, mentions, name_links, pace, ratings, records
from paddock.streaming import races
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def words(text):
    return mentions.WORD.findall((text or "").lower())


# Names in articles ------------------------------------------------------------------------------

RESULTS = ("series string, year int, round int, race_name string, race_date date, driver_id string, driver_given_name string, driver_family_name string")


def results(spark):
    """Made-up races: two drivers share a name, one name begins with another, and a race changes its date."""
    rows = [("a", 2024, 3, "Lake Prix", "2024-05-05", "ann_lee", "Ann", "Lee"), ("a", 2024, 3, "Lake Prix", "2024-05-05", "ann_lee_2", "Ann", "Lee"),
            ("a", 2025, 1, "Lake Prix", "2025-03-01", "ann_lee_roy", "Ann Lee", "Roy"), ("b", 2024, 9, "Grand Lake Prix", "2024-06-01", "zoe", None, "Zoë"),
            ("b", 2024, 8, "Grand Lake Prix", "2024-06-01", "blank", None, None)]
    return spark.createDataFrame([(s, y, r, n, d, i, g, f) for s, y, r, n, d, i, g, f in rows], RESULTS.replace("date date", "date string")).withColumn(
        "race_date", F.to_date("race_date"))


@pytest.mark.parametrize("names_at_once", [1, 1000])
def test_the_longest_name_wins_and_races_are_the_latest(spark, monkeypatch, names_at_once):
    monkeypatch.setattr(mentions, "NAMES_AT_ONCE", names_at_once)
    texts = [(1, "Ann Lee Roy beat ANN-LEE at the Grand Lake Prix; ann lee", "2024-12-01"), (2, "Lake Prix, lake prix! zoe ZOË", "2025-03-01"),
             (3, "Lake Prix", "2024-05-04"), (4, None, "2025-01-01"), (5, "Lake Prix, Ann Lee", None)]
    articles = spark.createDataFrame(texts, "doc_id long, text string, published string").withColumn("published", F.to_date("published"))
    found = {tuple(r) for r in mentions.link_articles(articles, results(spark)).collect()}
    assert found == {
        (1, "driver", "a", "ann_lee_roy", 1), (1, "driver", "a", "ann_lee", 2), (1, "driver", "a", "ann_lee_2", 2), (1, "race", "b", "2024-9", 1),
        (2, "race", "a", "2025-1", 2), (2, "driver", "b", "zoe", 1), (5, "driver", "a", "ann_lee", 1), (5, "driver", "a", "ann_lee_2", 1)}
    links = mentions.link_articles(articles, results(spark))
    assert "MapInArrow" not in links._jdf.queryExecution().executedPlan().toString()  # texts are read through once, not for each kind
    assert mentions.link_articles(articles.limit(0), results(spark)).isEmpty()
    assert mentions.link_articles(articles, results(spark).limit(0)).isEmpty()


# Search -----------------------------------------------------------------------------------------


def test_searches_rank_ties_by_the_newest_race(spark):
    rows = [("a", 2020 + i, 1, ["spring", "prix"] + (["rain"] * i)) for i in range(4)] + [("b", 2023, 1, ["spring", "prix", "rain", "rain", "rain"])]
    index = records.search_index(spark.createDataFrame(rows, "series string, year int, round int, words array<string>"))
    texts = spark.createDataFrame([("Rain, rain!",), ("Rain, rain!",), ("spring",), ("snow",), ("",)], "search string")
    found = [tuple(r)[:4] for r in records.search(index, texts, most=2).orderBy("search", "rank").collect()]
    assert found == [("Rain, rain!", 1, "a", 2023), ("Rain, rain!", 2, "b", 2023), ("spring", 1, "a", 2020), ("spring", 2, "a", 2021)]


# Names of two feeds -----------------------------------------------------------------------------


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def linked(timing, known, least):
    pairs = sorted((distance(t, n) / max(len(t), len(n)), i, t) for t in timing for i, n in known.items())
    links, used = {}, set()
    for unlike, i, t in pairs:
        if unlike <= 1 - least + 1e-9 and t not in links and i not in used:
            links[t] = i
            used.add(i)
    return {t: links.get(t) for t in timing}


@pytest.mark.parametrize("least", [0.6, 0.8, 1.0])
def test_names_are_linked_one_to_one_from_the_most_similar_down(spark, least):
    rng = random.Random(5)
    # Made-up names, some of which are misspelled in the other feed.
    timing = {"".join(rng.choices("abcde ", k=rng.randint(1, 14))).strip() or "x" for _ in range(60)}
    known = {}
    for i, name in enumerate(sorted(timing)):
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "zz", "c"])
        known[f"id{i:02}"] = "".join(letters) or "y"
    left = spark.createDataFrame([("s", 2025, "driver", n) for n in timing], "series string, year int, kind string, name string")
    right = spark.createDataFrame([("s", 2025, "driver", i, n) for i, n in known.items()], "series string, year int, kind string, results_id string, name string")
    found = {r["timing_name"]: r["results_id"] for r in name_links.link_names(left, right, least).collect()}
    assert found == linked(timing, known, least)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_names_equal_brute_force(spark, scale):
    lake = RaceLake(spark, data_dir(scale))
    timing, known = defaultdict(set), defaultdict(dict)
    season = {r["session_key"]: (r["series"], r["year"]) for r in lake.sessions.collect()}
    for r in lake.drivers.collect():
        for kind, name in (("driver", r["full_name"]), ("team", r["team_name"])):
            if r["session_key"] in season and name_links.plain_name(name):
                timing[*season[r["session_key"]], kind].add(name_links.plain_name(name))
    rows = lake.results.withColumn("name", concat_name("driver_given_name", "driver_family_name")).collect()
    for r in sorted(rows, key=lambda r: (-(r["round"] or -1), r["driver_id"])):
        for kind, key, name in (("driver", r["driver_id"], r["name"]), ("team", r["constructor_id"], r["constructor_name"])):
            if key is not None and name is not None:
                known[r["series"], r["year"], kind].setdefault(key, name_links.plain_name(name))
    expected = {(*group, t): i for group, names in timing.items() for t, i in linked(names, known[group], 0.8).items()}
    found = {tuple(r)[:4]: r["results_id"] for r in name_links.feed_name_links(spark, data_dir(scale)).collect()}
    assert found == expected and any(found.values())


def test_names_are_cleaned():
    assert name_links.plain_name(" \tJosé  ÁNGEL\nŁyta ") == "jose angel łyta" and name_links.plain_name(None) is None


# Listings ---------------------------------------------------------------------------------------


def test_versions_that_have_ended_stay_as_they_were(spark):
    # Made-up deliveries: a session moves, moves back, and is left out once.
    rows = [(1, 7, "x", "d1"), (2, 7, "x", "d2"), (3, 7, "x", "d2"), (5, 7, None, "d1"), (1, 8, "y", "d1"), (4, 8, "y", "d1")]
    listing = spark.createDataFrame(rows, "fetch_id long, session_key long, session_name string, date_start string")
    history = listings.ListingHistory(spark, tempfile.mkdtemp(prefix="paddock-listings-"))
    key = ["session_key", "version", "valid_from", "valid_to", "changed"]
    for upto in (2, 2, 3, 5):
        history.add(listing.where(F.col("fetch_id") <= upto))
    found = sorted(map(tuple, history.versions().select(key).collect()))
    assert found == [(7, 1, 1, 2, []), (7, 2, 2, 5, ["date_start"]), (7, 3, 5, None, ["date_start", "session_name"]), (8, 1, 1, None, [])]
    assert sorted(map(tuple, listings.listing_versions(listing).select(key).collect())) == found
    for at in range(1, 6):
        then = {r["session_key"]: (r["session_name"], r["date_start"]) for r in history.versions(at).collect()}
        newest = {s: (name, start) for f, s, name, start in sorted(rows, key=lambda r: r[0]) if f <= at}
        assert then == newest


# Pace -------------------------------------------------------------------------------------------


def test_phases_are_the_cheapest_split():
    rng = np.random.default_rng(4)
    for laps in range(1, 13):
        for penalty in (0.0, 0.5, 20.0):
            times = np.round(rng.normal(90, 1, laps), rng.integers(0, 4))
            options = []
            for parts in range(0, laps // 3):
                for cuts in itertools.combinations(range(3, laps - 2), parts):
                    ends = [*cuts, laps]
                    runs = [times[a:b] for a, b in zip([0, *cuts], ends)]
                    if parts == 0 or min(map(len, runs)) >= 3:
                        options.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * len(runs), 9), len(runs), ends))
            assert pace.phase_ends(times, penalty) == (min(options)[2] if options else [laps])


def test_stints_of_equal_length_are_split_together():
    times = np.round(np.random.default_rng(5).normal(90, 1, (50, 14)), 1)
    assert pace.alike_phase_ends(times, 0.5) == [pace.phase_ends(own, 0.5) for own in times]


@pytest.mark.parametrize("scale", SCALES)
def test_pace_quantiles_are_near_their_ranks(spark, scale):
    lake = RaceLake(spark, data_dir(scale))
    paces, best, season = defaultdict(list), {}, {r["session_key"]: (r["series"], r["year"]) for r in gold.race_sessions_only(lake.sessions).collect()}
    laps = [r for r in lake.laps.collect() if r["session_key"] in season and (r["lap_duration"] or 0) > 0 and r["is_pit_out_lap"] is not True]
    for r in laps:
        best[r["session_key"]] = min(best.get(r["session_key"], math.inf), r["lap_duration"])
    for r in laps:
        paces[*season[r["session_key"]], r["driver_number"]].append(100 * r["lap_duration"] / best[r["session_key"]])
    found = {tuple(r)[:3]: r for r in pace.lap_time_distribution(spark, data_dir(scale)).collect()}
    assert set(found) == set(paces)
    for car, own in paces.items():
        own, r = np.sort(own), found[car]
        assert r["laps"] == len(own)
        for name, q in pace.QUANTILES.items():
            low, high = np.searchsorted(own, r[name] - 1e-9) + 1, np.searchsorted(own, r[name] + 1e-9, side="right")
            assert high >= low and low - 0.01 * len(own) - 1 <= q * len(own) <= high + 0.01 * len(own) + 1


def test_only_sessions_delivered_again_get_new_summaries(spark):
    path = tempfile.mkdtemp(prefix="paddock-pace-")
    sessions = spark.createDataFrame([(1, "s", 2024), (2, "s", 2024), (3, "s", 2025)], "session_key long, series string, year int")
    laps = lambda rows: spark.createDataFrame([(*r, 0, False) for r in rows], "session_key long, driver_number int, lap_duration double, year int, is_pit_out_lap boolean")
    pace.store_summaries(spark, pace.pace_summaries(laps([(1, 4, 80.0), (1, 4, 88.0), (2, 4, 50.0), (3, 4, 70.0)]), sessions), path)
    pace.store_summaries(spark, pace.pace_summaries(laps([(1, 4, 80.0), (1, 4, 84.0), (1, 4, 80.0)]), sessions), path)
    assert [(r["year"], r["laps"], r["p95"]) for r in pace.season_pace(spark, path, [2024]).collect()] == [(2024, 4, 105.0)]


# Ratings ----------------------------------------------------------------------------------------


def test_ratings_are_the_maximum_and_keep_their_laws(spark):
    rng = random.Random(2)
    rows = [("a", *rng.sample("pqrstu", 2), rng.randint(1, 30)) for _ in range(12)] + [("a", "x", "y", 9), ("a", "y", "x", 2), ("b", "x", "y", 1)]
    schema = "series string, winner string, loser string, duels long"
    found = {(r["series"], r["driver_id"]): r for r in ratings.rate_drivers(spark.createDataFrame(rows, schema)).collect()}
    rating = {k: math.log(r["strength"]) for k, r in found.items()}
    for (series, driver), own in rating.items():  # at the maximum no rating has a slope left
        slope = -own
        for s, w, l, n in rows:
            if s == series and driver in (w, l):
                slope += n * (1 if driver == w else -1) / (1 + math.exp(rating[s, w] - rating[s, l]))
        assert abs(slope) < 1e-4
    assert math.isclose(found["a", "x"]["strength"] * found["a", "y"]["strength"], 1, rel_tol=1e-6) and rating["a", "x"] > 0
    assert (found["a", "x"]["duels"], found["a", "x"]["wins"]) == (11, 9)
    swapped = spark.createDataFrame([(s, l, w, n) for s, w, l, n in rows], schema)
    assert all(math.isclose(r["strength"] * found[r["series"], r["driver_id"]]["strength"], 1, rel_tol=1e-6) for r in ratings.rate_drivers(swapped).collect())


# Corners ----------------------------------------------------------------------------------------


# Live races -------------------------------------------------------------------------------------


def test_a_race_is_published_once_and_keeps_no_state(spark):
    base = tempfile.mkdtemp(prefix="paddock-races-")
    tracker = races.RaceTracker(spark, base, spark.createDataFrame([(1,), (2,)], "session_key long"))
    lap = lambda session, fetch, n, time: (session, 4, "lap", n, fetch, time, False, None)
    flag = lambda session, fetch: (session, None, "flag", None, fetch, None, None, "CHEQUERED")
    # Made-up deliveries: race 1 ends with the third one and is delivered again later; session 9 is no race.
    batches = [[lap(1, 1, 1, 90.0), lap(2, 1, 1, 80.0), lap(9, 1, 1, 1.0)], [lap(1, 3, 2, 88.0), flag(1, 3), lap(1, 4, 1, 10.0), flag(1, 4)], [lap(1, 5, 3, 11.0), flag(1, 5), lap(2, 5, 1, 79.0)]]
    for number in (0, 1, 1, 2, 2):  # a batch may be run again after a failure
        tracker.take(spark.createDataFrame(batches[number], races.EVENT_SCHEMA), number)
    assert [tuple(r) for r in tracker.final_boards().collect()] == [(1, 4, None, 2, 88.0, 0, None)]
    assert sorted((r["session_key"], r["fetch_id"]) for r in tracker.late_rows().collect()) == [(1, 4), (1, 5)]
    assert [tuple(r) for r in tracker.open_boards(2).collect()] == [(2, 4, None, 1, 79.0, 0, None)]
