"""Leaderboards, statistics, history and integrity checks on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rookery.operators.appearances import appearances
from rookery.plans import integrity as ig
from rookery.plans import leaderboards as lb
from rookery.plans import stats as st
from rookery.schemas import GAMES, PLAYERS, RANKINGS, REGISTRATIONS, TOURNAMENTS

AS_OF = "2025-05-01"
DAY = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def players(spark):
    # Made-up players: 2 and 3 tie, 5 has no rating, 6 no country, 7 an empty one.
    return spark.createDataFrame([
        (1, "Ada", "GM", "FRA", 2600, 2500, None, 1990, "F"), (2, "Bo", None, "FRA", 2400, None, 2300, 2008, "M"),
        (3, "Cy", None, "GER", 2400, 2450, 2300, 2006, "M"), (4, "Di", "IM", "GER", 2300, 2450, None, None, "F"),
        (5, "Ed", None, "GER", None, None, None, 2005, None), (6, "Flo", "GM", None, 2500, None, 2700, 1951, "M"),
        (7, "Gil", None, "", 2000, 2000, 2000, 1955, "F")], PLAYERS)


@pytest.fixture(scope="module")
def rankings(spark):
    # Player 1 has two lines in the newest month, player 3 a gap and a year's end, player 9 is in no list of players.
    rows = [(1, 2500, 30, 1, 2025), (1, 2600, 10, 3, 2025), (1, 2590, 12, 3, 2025), (2, 2400, 20, 2, 2025), (2, None, 40, 3, 2025),
            (3, 2300, 50, 12, 2024), (3, 2350, 40, 1, 2025), (3, 2400, 35, 3, 2025), (9, 2700, 1, 3, 2025)]
    return spark.createDataFrame([(i, rating, None, None, rank, month, year) for i, rating, rank, month, year in rows], RANKINGS)


@pytest.fixture(scope="module")
def games(spark):
    # Made-up games: one without an opponent, one against oneself, one unfinished, one with an unknown player.
    rows = [(1, 7, 0, 1, 2, "1-0"), (2, 7, 1, 2, 3, "1/2-1/2"), (3, 7, 40, 3, 1, "0-1"), (4, 7, 2, 2, None, "1-0"), (5, 8, -3, 4, 4, "1-0"),
            (6, 8, 0, 1, 9, "*"), (7, 9, 0, 1, 2, None), (8, 7, 3, 2, 1, "0-1")]
    return spark.createDataFrame([(i, t, DAY + dt.timedelta(d), w, b, r, "Blitz", None, None, None) for i, t, d, w, b, r in rows], GAMES)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_leaderboards(players):
    assert tuples(lb.top_players(players, 4)) == [(1, "Ada", 2600), (6, "Flo", 2500), (2, "Bo", 2400), (3, "Cy", 2400)]
    assert tuples(lb.top_women(players)) == [(1, "Ada", 2600), (4, "Di", 2300), (7, "Gil", 2000)]
    assert tuples(lb.top_men(players, 2)) == [(6, "Flo", 2500), (2, "Bo", 2400)]
    assert [r[:2] for r in tuples(lb.top_juniors(players, AS_OF))] == [(2, "Bo"), (3, "Cy")]  # 17 and 19; 20 is too old
    assert tuples(lb.top_rapid(players, 3)) == [(1, "Ada", 2500), (3, "Cy", 2450), (4, "Di", 2450)]
    best = {(None, 6), ("", 7), ("FRA", 1), ("GER", 3)}
    assert {(r.country, r.player_id) for r in lb.country_top(players).collect()} == best
    assert [r.player_id for r in lb.top_country_leaders(players, 3).collect()] == [1, 6, 3]


def test_statistics(players, games):
    assert sorted(tuples(st.title_counts(players)), key=str) == sorted([(None, 4), ("GM", 2), ("IM", 1)], key=str)
    (age,), = tuples(st.average_age(players, AS_OF))
    assert age == pytest.approx((35 + 17 + 19 + 20 + 74 + 70) / 6)
    assert dict(tuples(st.country_average(players))) == {"FRA": 2500.0, "GER": 2350.0}
    assert tuples(st.strong_countries(players, 2350)) == [("FRA", 2500.0), ("GER", 2350.0)]
    # Of seven players one has no rating and counts as the lowest.
    assert {r.name: r.percentile for r in st.rating_percentile(players, 4).collect()} == {"Ada": 1.0, "Flo": pytest.approx(5 / 6), "Bo": 0.5, "Cy": 0.5}
    assert tuples(st.age_buckets(players, AS_OF)) == [(10, 2), (20, 1), (30, 1), (70, 2)]
    assert dict(tuples(st.result_distribution(games))) == {"1-0": 3, "0-1": 2, "1/2-1/2": 1, "*": 1, None: 1}


def test_integrity_checks(spark, players, rankings, games):
    tournaments = spark.createDataFrame([(7, "Open", None, None, DAY, DAY + dt.timedelta(30)), (8, "Cup", None, None, DAY, None)], TOURNAMENTS)
    registrations = spark.createDataFrame([(7, 1, DAY, 1, 0, True), (7, 1, None, 2, 0, True), (7, 9, DAY, 3, 0, True),
                                           (99, 2, DAY, 4, 0, True)], REGISTRATIONS)
    assert {r.game_id for r in ig.invalid_results(games).collect()} == {6, 7}
    assert {(r.game_id, r.days_outside) for r in ig.games_outside_dates(games, tournaments).collect()} == {(3, 10), (5, 3)}
    counts = {(r.table_name, r.rule): r.nb for r in ig.key_violations(players, rankings, tournaments, registrations, games).collect()}
    assert counts == {("rankings", "duplicate_key"): 1, ("registrations", "duplicate_key"): 1, ("registrations", "unknown_tournament"): 1,
                      ("registrations", "unknown_player"): 1, ("games", "unknown_tournament"): 1, ("games", "unknown_player"): 1,
                      ("games", "self_pairing"): 1}
