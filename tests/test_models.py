"""Pools, strengths, sketches and the outcome model against exact computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from rookery import jobs
from rookery.plans.pools import player_pools
from rookery.plans.strength import _pulled, fit_strengths
from rookery.schemas import GAMES, PLAYERS


def _games(spark, pairs):
    return spark.createDataFrame(
        [(n, 1, None, w, b, r, None, None, None, None) for n, (w, b, r) in enumerate(pairs, 1)], GAMES)


def test_pools_on_a_chain_and_a_pair(spark):
    pairs = [(1, 2, "1-0"), (3, 2, "*"), (4, 3, None), (4, 5, "0-1"), (9, 8, "1-0"), (8, 9, "1-0"),
             (7, 7, "1-0"), (6, None, "1-0")]
    got = {r.player_id: (r.pool_id, r.pool_size) for r in player_pools(_games(spark, pairs)).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 8: (8, 2), 9: (8, 2)}


def _exact_strengths(pairs, anchors):
    ids = sorted({a for a, b, _ in pairs} | {b for a, b, _ in pairs})
    ix = {p: i for i, p in enumerate(ids)}
    w = np.array([ix[a] for a, _, _ in pairs])
    b = np.array([ix[p] for _, p, _ in pairs])
    s = np.array([{"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}[r] for _, _, r in pairs])
    m = np.array([anchors.get(p) or 1500.0 for p in ids], dtype=float)
    k, lam = math.log(10) / 400, 1 / 200 ** 2
    r = m.copy()
    for _ in range(100):
        p = 1 / (1 + 10 ** ((r[b] - r[w]) / 400))
        g = -lam * (r - m)
        np.add.at(g, w, k * (s - p))
        np.add.at(g, b, -k * (s - p))
        h = np.diag(np.full(len(ids), lam))
        q = k * k * p * (1 - p)
        np.add.at(h, (w, w), q)
        np.add.at(h, (b, b), q)
        np.add.at(h, (w, b), -q)
        np.add.at(h, (b, w), -q)
        step = np.linalg.solve(h, g)
        r += step
        if np.abs(step).max() < 1e-10:
            break
    return dict(zip(ids, r))


def test_strengths_match_the_exact_maximiser(spark):
    rnd = np.random.default_rng(3)
    results = ["1-0", "0-1", "1/2-1/2"]
    pairs = [(int(a), int(b), results[int(rnd.integers(3))])
             for a, b in rnd.integers(1, 25, size=(120, 2)) if a != b]
    pairs += [(30, 31, "*"), (32, 32, "1-0")]  # an unfinished game and a self-pairing are unused
    anchors = {i: 1400 + 40 * i for i in range(1, 20)}
    anchors[3] = None
    players = spark.createDataFrame(
        [(i, f"P{i}", None, "X", anchors[i], None, None, None, None) for i in anchors], PLAYERS)
    got = {r.player_id: r.strength for r in fit_strengths(_games(spark, pairs), players, tol=1e-7).collect()}
    want = _exact_strengths([p for p in pairs if p[2] != "*" and p[0] != p[1]], anchors)
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-3


def test_lopsided_scores_converge(spark):
    """An unlisted player beats 50 opponents rated 2000; full steps would overshoot and swing."""
    games = _games(spark, [(1, i, "1-0") for i in range(100, 150)])
    players = spark.createDataFrame([(i, "P", None, "X", 2000, None, None, None, None) for i in range(100, 150)], PLAYERS)
    got = {r.player_id: r.strength for r in fit_strengths(games, players).collect()}
    # Opponents give way as well, so this lies below what fixed opponents would yield.
    want = _damped_strengths(50)
    assert abs(got[1] - want[0]) < 1e-3 and abs(got[100] - want[1]) < 1e-3


def _damped_strengths(n):
    """By symmetry two unknowns: bisect on the winner's strength, whose pull by the prior fixes the losers'."""
    k, lam = math.log(10) / 400, 1 / 200 ** 2
    low, high = 1500.0, 5000.0
    for _ in range(200):
        r = (low + high) / 2
        loser = 2000 - (r - 1500) / n  # the gradients of all games sum to nothing
        pull = n * k * (1 - 1 / (1 + 10 ** ((loser - r) / 400))) - lam * (r - 1500)
        low, high = (r, high) if pull > 0 else (low, r)
    return r, loser


def test_vectors_stay_off_the_driver(spark):
    pairs = [(1, 2, 0.5), (1, 3, 2.0), (2, 1, 0.5), (3, 1, 2.0)]
    weighted = spark.createDataFrame(pairs, "player_id long, opponent_id long, w double").repartition(4, "opponent_id").persist()
    weighted.count()
    pulled = _pulled(weighted, spark.createDataFrame([(1, 10.0), (2, 4.0), (3, 1.0)], "player_id long, d double"))
    assert {r.player_id: r._wd for r in pulled.collect()} == {1: 4.0, 2: 5.0, 3: 20.0}
    assert "Broadcast" not in pulled._jdf.queryExecution().executedPlan().toString()
    weighted.unpersist()


def test_sketches_within_bounds(spark, data_root):
    feed = os.path.join(data_root, "sf0.01")
    apps = jobs.appearances(spark, feed)
    exact_months = {(r[0], r[1]): r[2] for r in apps.selectExpr(
        "year(game_date)", "month(game_date)", "player_id").distinct()
        .groupBy("year(game_date)", "month(game_date)").count().collect()}
    est = {(r.year, r.month): r.active_est for r in jobs.approx_monthly_active(spark, feed).collect()}
    assert set(est) == set(exact_months)
    assert all(abs(est[k] - v) <= 0.02 * v for k, v in exact_months.items())
    players = jobs.players_table(spark, feed).filter("rating IS NOT NULL AND country <> ''").collect()
    by_country = {}
    for p in players:
        by_country.setdefault(p.country, []).append(p.rating)
    for row in jobs.approx_rating_quantiles(spark, feed).collect():
        values = sorted(by_country[row.country])
        assert row.n == len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - math.ceil(q * len(values))) <= max(1, 0.01 * len(values))


def test_outcome_model_beats_base_rates(spark, data_root):
    feed = os.path.join(data_root, "sf0.01")
    from rookery.plans.outcome import eligible_games
    scored = {r.game_id: r for r in jobs.outcome_model(spark, feed).collect()}
    features = eligible_games(jobs.games_table(spark, feed), jobs.players_table(spark, feed))
    train = [r.label for r in features.filter("game_date < DATE'2025-01-01'").select("label").collect()]
    test = {r.game_id: int(r.label) for r in
            features.filter("game_date >= DATE'2025-01-01'").select("game_id", "label").collect()}
    assert set(scored) == set(test)
    base = [train.count(c) / len(train) for c in (0.0, 1.0, 2.0)]
    def loss(probs, label):
        return -math.log(max(probs[label], 1e-15))
    model = sum(loss((scored[g].p_white, scored[g].p_draw, scored[g].p_black), y) for g, y in test.items())
    prior = sum(loss(base, y) for y in test.values())
    for r in scored.values():
        assert abs(r.p_white + r.p_draw + r.p_black - 1) < 1e-6
    assert model <= 0.95 * prior


def test_unfinished_outcome_fit_is_reported(spark, data_root):
    from rookery.plans.outcome import eligible_games, fit_outcome_model
    feed = os.path.join(data_root, "odd")
    games = eligible_games(jobs.load_games(spark, feed), jobs.load_players(spark, feed))
    with pytest.raises(ArithmeticError):
        fit_outcome_model(games, most_steps=2)


def test_forecast_beats_the_last_rating(spark, data_root):
    feed = os.path.join(data_root, "sf0.01")
    found = {r.player_id: r for r in jobs.rating_forecast(spark, feed).collect()}
    history = jobs.history_table(spark, feed)
    seen = {r.player_id for r in history.filter("rating is not null and year * 12 + month < 2024 * 12 + 11").select("player_id").distinct().collect()}
    assert found.keys() == seen and all(r.forecast is not None for r in found.values())
    later = {r.player_id: r.rating for r in history.filter("year = 2025 and month = 4 and rating is not null").orderBy("received_at", "line_id").collect()}
    both = later.keys() & found.keys()
    error = lambda column: sum(abs(later[i] - found[i][column]) for i in both) / len(both)
    assert len(both) > 100 and error("forecast") <= 0.95 * error("last_rating"), (error("forecast"), error("last_rating"))


def test_forecast_without_history(spark):
    from rookery.plans.forecast import fit_forecast, rating_forecast
    schema = "player_id long, birth_year int, course array<struct<list_date: date, rating: int>>"
    courses = spark.sql("SELECT 1L AS player_id, CAST(NULL AS INT) AS birth_year, array(struct(DATE'2024-10-01' AS list_date, 1800 AS rating)) AS course")
    assert fit_forecast(courses, "2024-11-01") is None
    assert [tuple(r) for r in rating_forecast(courses, "2024-11-01", None).collect()] == [(1, 1800, 1800.0)]
    assert fit_forecast(spark.createDataFrame([], schema), "2024-11-01") is None
