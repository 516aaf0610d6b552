"""Edge cases of the history, game and maintenance rules, on frames built here."""

from __future__ import annotations

import datetime as dt

from rookery.operators.appearances import appearances
from rookery.plans import maintenance as mt
from rookery.schemas import DELETIONS_LOG, GAMES, PLAYERS, RANKINGS, TOURNAMENTS

DAY = dt.date(2025, 1, 1)


def _players(spark, ids):
    return spark.createDataFrame([(i, f"P{i}", None, "X", 2000, None, None, 1990, "M") for i in ids],
                                 PLAYERS)


def test_registered_player_without_games_or_history_is_purged(spark):
    players = _players(spark, [1, 2, 3])
    rankings = spark.createDataFrame([(1, 2000, None, None, 1, 1, 2025)], RANKINGS)
    games = spark.createDataFrame([(1, 5, DAY, 2, None, "1-0", None, None, None, None)], GAMES)
    kept, removed = mt.purge_orphan_players(players, rankings, games)
    assert [r.player_id for r in removed.collect()] == [3]
    assert sorted(r.player_id for r in kept.collect()) == [1, 2]


def test_unknown_tournament_deletion_logs_nothing(spark):
    tournaments = spark.createDataFrame([(1, "Open", None, None, DAY, None)], TOURNAMENTS)
    requests = spark.createDataFrame(
        [(1, "tournament", 99, None, dt.datetime(2025, 2, 1)), (2, "tournament", 1, None, dt.datetime(2025, 3, 1)),
         (3, "tournament", 1, None, dt.datetime(2025, 2, 15))],
        "request_id long, entity string, tournament_id long, player_id long, requested_at timestamp_ntz")
    log = spark.createDataFrame([(7, "tournament", 50, dt.datetime(2024, 1, 1))], DELETIONS_LOG)
    remaining, rows = mt.delete_tournaments_audited(tournaments, requests, "2025-05-01", log)
    assert remaining.count() == 0
    assert [(r.id, r.entity_id, r.deleted_at) for r in rows.collect()] == [
        (8, 1, dt.datetime(2025, 5, 1))]
