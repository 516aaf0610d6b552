"""Records, performance, standings and pairs, recomputed game by game in plain Python."""

from __future__ import annotations

import os
from collections import Counter
from collections import defaultdict

import pytest

from compare import rows
from rookery import jobs
from rookery.operators.appearances import appearances

POINTS = {"W": 1.0, "D": 0.5}


def recomputed(players, sides):
    """Expected rows of each analysis from (tournament, player, opponent, outcome) of every side."""
    record = {p: [0, 0, 0] for p in players}
    by_player, scores = defaultdict(list), defaultdict(list)
    for t, p, o, outcome in sides:
        if p in players:
            by_player[t, p].append((o, outcome))
            scores[t, p].append({"W": 1.0, "L": 0.0}.get(outcome, 0.5))
            if outcome:
                record[p]["WDL".index(outcome)] += 1
    pts = {key: sum(POINTS.get(r, 0) for _, r in own) for key, own in by_player.items()}
    tie_break = {}
    for (t, p), own in by_player.items():
        known = [pts[t, o] * POINTS.get(r, 0) for o, r in own if (t, o) in pts]
        if known:
            tie_break[t, p] = sum(known)
    standing = [(t, p, players[p], pts[t, p], s, 1 + sum((pts[u, q], x) > (pts[t, p], s) for (u, q), x in tie_break.items() if u == t))
                for (t, p), s in tie_break.items()]
    return {
        "player_score": [(p, players[p], *own) for p, own in record.items()],
        "tournament_performance": [(t, p, players[p], sum(own) / len(own)) for (t, p), own in scores.items()],
        "tournament_standings": standing,
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_same_as_going_through_every_game(spark, data_root, folder):
    feed = os.path.join(data_root, folder)
    players = {r.player_id: r.name for r in jobs.load_players(spark, feed).collect()}
    sides = [(r.tournament_id, r.player_id, r.opponent_id, r.outcome) for r in jobs.appearances(spark, feed).collect()]
    want = recomputed(players, sides)
    for name, expected in want.items():
        assert rows(getattr(jobs, name)(spark, feed).collect()) == rows(expected), name
    pairs = defaultdict(lambda: [0, 0, 0])
    for _, p, o, outcome in sides:
        if o is not None and p < o:
            pairs[p, o][{"W": 0, "D": 1, "L": 2}.get(outcome, 0)] += outcome is not None
    assert rows(jobs.head_to_head(spark, feed).select("p1", "p2", "win_p1", "draws", "win_p2").collect()) == rows(
        [(*k, *v) for k, v in pairs.items()])
    winners = {}
    for t, p, _, _, _, place in want["tournament_standings"]:
        if place == 1:
            winners[t] = min(p, winners.get(t, p))
    assert {r.tournament_id: r.winner_id for r in jobs.tournament_report(spark, feed).collect() if r.winner_id} == {
        r.tournament_id: winners[r.tournament_id] for r in jobs.load_tournaments(spark, feed).collect() if r.tournament_id in winners}


def test_report_counts_games_and_those_outside_the_dates(spark, data_root):
    feed = os.path.join(data_root, "odd")
    outside = Counter(r.tournament_id for r in jobs.games_outside_dates(spark, feed).collect())
    played = Counter(r.tournament_id for r in jobs.load_games(spark, feed).collect())
    report = jobs.tournament_report(spark, feed).collect()
    assert report and all((r.games, r.outside_dates) == (played[r.tournament_id], outside[r.tournament_id]) for r in report)
