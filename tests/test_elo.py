"""Monthly rating lists against a plain game-by-game computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from rookery.plans import elo
from rookery.schemas import GAMES, PLAYERS

CONTROLS = {"classique": 4, "rapide": 5, "blitz": 6}


def _expected(games, players):
    listed = {p[0]: p for p in players}
    ratings, rows, months = {}, {}, defaultdict(list)
    for _, _, day, white, black, result, control, *_ in games:
        control = (control or "").strip().lower()
        points = {"1-0": 1, "0-1": 0, "1/2-1/2": 0.5}.get(result)
        if control in CONTROLS and points is not None and None not in (white, black) and white != black:
            months[day.year, day.month].append((control, white, black, points))
    for month in sorted(months):
        gains, counts = defaultdict(float), defaultdict(int)
        rating = lambda c, p: ratings.get((c, p), (listed[p][CONTROLS[c]] if p in listed else None) or 1500)
        for control, white, black, points in months[month]:
            for own, other, score in ((white, black, points), (black, white, 1 - points)):
                gains[control, own] += score - 1 / (1 + 10 ** ((rating(control, other) - rating(control, own)) / 400))
                counts[control, own] += 1
        changed = {key: (rating(*key), rating(*key) + 20 * gain) for key, gain in gains.items()}
        for key, (old, new) in changed.items():
            rows[(*key, *month)] = (counts[key], old, new)
            ratings[key] = new
    return rows, ratings


def test_months_build_on_each_other(spark, scratch):
    players = [(1, "A", None, "X", 2100, 2000, None, 1990, "F"), (2, "B", None, "X", None, 1900, 1800, None, "M"),
               (3, "C", "GM", "", 2500, None, None, 2010, "M")]
    day = dt.date
    games = [(i, 1, *g, None, None, None) for i, g in enumerate([
        (day(2024, 12, 31), 1, 2, "1-0", "Classique"), (day(2024, 12, 1), 1, 2, "1-0", " classique "),
        (day(2024, 12, 5), 3, 1, "1/2-1/2", "Classique"), (day(2025, 2, 1), 2, 1, "0-1", "Classique"),
        (day(2025, 2, 2), 9, 1, "1-0", "Blitz"), (day(2025, 2, 2), 2, 3, "0-1", "Rapide"),
        # Not rated: an unfinished game, a player paired with themselves, no opponent, no or another time control.
        (day(2025, 2, 3), 1, 2, "*", "Blitz"), (day(2025, 2, 3), 1, 1, "1-0", "Blitz"), (day(2025, 2, 3), 1, None, "1-0", "Blitz"),
        (day(2025, 2, 3), 1, 2, "1-0", None), (day(2025, 2, 3), 1, 2, "1-0", "Bullet"), (day(2025, 3, 3), 1, 2, None, "Blitz")])]
    rows, newest = _expected(games, players)
    known = spark.createDataFrame(players, PLAYERS)
    history, ratings = elo.rate_months(spark.createDataFrame(games, GAMES), known, f"{scratch}/history")
    got = {(r.time_control, r.player_id, r.year, r.month): (r.games, r.old_rating, r.new_rating) for r in history.collect()}
    assert set(got) == set(rows) and len(got) == 9
    for key, values in rows.items():
        assert got[key] == pytest.approx(values)
    assert {(r.time_control, r.player_id): r.rating for r in ratings.collect()} == pytest.approx(newest)
    after = {r.player_id: r for r in elo.with_newest_ratings(known, ratings).collect()}
    assert after[1].rating == round(newest["classique", 1]) and after[1].elo_rapid == 2000
    assert after[2].elo_blitz == 1800 and after[3].elo_blitz is None and after[3].name == "C"


def test_no_rated_game(spark, scratch):
    history, ratings = elo.rate_months(spark.createDataFrame([], GAMES), spark.createDataFrame([], PLAYERS), f"{scratch}/history")
    assert history.count() == 0 and ratings.count() == 0


def test_ratings_stay_off_the_driver(spark):
    ratings = spark.createDataFrame([("blitz", 1, 1500.0), ("blitz", 2, 1700.0)], "time_control string, player_id long, rating double")
    pairings = spark.createDataFrame([("blitz", 1, 2, 1, 1.0), ("blitz", 2, 1, 1, 0.0)],
                                     "time_control string, player_id long, opponent_id long, games long, points double")
    rated = elo._rate_month(pairings, ratings)
    for month in (rated, elo._carried_over(ratings, rated)):
        assert month.count() == 2
        assert "Broadcast" not in month._jdf.queryExecution().executedPlan().toString()
