"""Game lines are judged by few columns, and accepted ones are loaded whole."""

from __future__ import annotations

import datetime as dt

from rookery.plans import strict
from rookery.schemas import FEEDS


def test_move_text_takes_no_part_in_the_judging(spark):
    when = dt.datetime(2025, 3, 1)
    line = lambda line_id, game_id, result, pgn: {
        "game_id": game_id, "tournament_id": 1, "played_on": when.date(), "white_id": 1, "black_id": 2,
        "result": result, "pgn": pgn, "received_at": when, "line_id": line_id}
    reports = spark.createDataFrame([
        line(1, 7, "1-0", "1. e4"), line(2, 7, "0-1", "1. d4"), line(3, None, "1-0", "1. c4"), line(4, 8, "*", "1. f4"),
        line(5, 9, "0-1", "1. g4"), line(5, 9, "0-1", "1. g4")], FEEDS["game_lists"])
    players = spark.createDataFrame([(1,), (2,)], "player_id long")
    tournaments = spark.createDataFrame([(1,)], "tournament_id long")
    registrations = spark.createDataFrame([(1, 1), (1, 2)], "tournament_id long, player_id long")
    judged = strict.judged_games(reports, players, tournaments, registrations)
    assert "pgn" not in judged.columns
    assert {r.line_id: r.rule for r in judged.collect()} == {1: None, 2: "duplicate_key", 3: None, 4: "bad_result", 5: None}
    accepted = strict.accepted_games(reports, judged)
    assert accepted.columns == reports.columns
    assert {(r.line_id, r.pgn) for r in accepted.collect()} == {(1, "1. e4"), (3, "1. c4"), (5, "1. g4")}
