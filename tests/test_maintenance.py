"""Properties of the maintenance jobs on small frames built here, with odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rookery import jobs
from rookery.sources.tables import current_tables
from rookery.plans import maintenance
from rookery.schemas import GAME_LISTS, PLAYERS, RANKINGS, REGISTRATIONS

AS_OF = "2025-05-01"


def _players(spark):
    return spark.createDataFrame(
        [(1, "A", None, "X", 2100, None, None, 1990, "F"), (2, "B", None, "X", None, None, None, None, "M"),
         (3, "C", "GM", "", 2500, None, None, 2010, "M"), (4, "D", None, None, 2100, None, None, 1980, "M")],
        PLAYERS)


def test_rating_sync_ignores_backfills(spark):
    players = _players(spark)
    cols = "player_id long, year int, month int, rating int, received_at timestamp_ntz, line_id long"
    t = dt.datetime(2025, 1, 5)
    old = spark.createDataFrame([(1, 2025, 3, 2100, t, 1), (3, 2025, 1, 2500, t, 2)], cols)
    new = spark.createDataFrame([(1, 2025, 2, 1900, t, 3),          # older month: ignored
                                 (3, 2025, 1, 2550, t, 4),          # same month, later: wins
                                 (3, 2025, 1, None, dt.datetime(2025, 1, 6), 5)], cols)
    got = {r.player_id: (r.rating, r.synced) for r in maintenance.rating_sync(players, old, new).collect()}
    assert got[1] == (2100, False)
    assert got[3] == (None, True)
    assert got[2] == (None, False)


def test_game_batch_decisions_cover_the_batch(spark):
    players = _players(spark)
    t = dt.datetime(2025, 2, 1)
    day = dt.date(2025, 1, 20)
    regs = spark.createDataFrame([(5, 1, None, 1, 0, True), (5, 4, None, 2, 0, True),
                                  (5, 4, None, 2, 0, True)], REGISTRATIONS)
    state = spark.createDataFrame([(10, 5, day, 1, 4, "1-0", None, None, None, None)],
                                  "game_id long, tournament_id long, game_date date, white_id long, "
                                  "black_id long, result string, time_control string, round int, "
                                  "board int, pgn string")
    batch = spark.createDataFrame([
        (None, 5, day, 1, 4, "0.5-0.5", None, None, None, None, t, 1),   # accepted, id 12
        (None, 5, day, 1, 4, "0.5-0.5", None, None, None, None, t, 1),   # repeated line
        (11, 5, day, 4, 1, "1-0", None, None, None, None, t, 2),         # accepted
        (11, 5, day, 4, 1, "0-1", None, None, None, None, t, 3),         # duplicate_id
        (10, 5, day, 4, 1, "0-1", None, None, None, None, t, 4),         # duplicate_id (state)
        (12, 5, day, 1, 1, "1-0", None, None, None, None, t, 5),         # self_pairing
        (13, 5, day, 1, 2, "1-0", None, None, None, None, t, 6),         # not_registered
        (14, 5, day, 1, None, "1-0", None, None, None, None, t, 7),      # not_registered
    ], GAME_LISTS)
    rankings = spark.createDataFrame([], RANKINGS)
    out = maintenance.add_game_batch(state, regs, batch, players, rankings, AS_OF)
    decisions = {r.line_id: (r.game_id, r.status, r.reason) for r in out["decisions"].collect()}
    assert decisions == {
        1: (12, "accepted", None), 2: (11, "accepted", None), 3: (11, "rejected", "duplicate_id"),
        4: (10, "rejected", "duplicate_id"), 5: (12, "rejected", "self_pairing"),
        6: (13, "rejected", "not_registered"), 7: (14, "rejected", "not_registered")}
    games = {r.game_id: r.result for r in out["games"].collect()}
    assert games == {10: "1-0", 11: "1-0", 12: "1/2-1/2"}
    assert out["quarantine"].count() == 5
    assert out["rankings"].filter(F.col("month") == 5).count() == 4


def test_add_players_refuses_null_names_and_taken_ids(spark):
    players = _players(spark)
    t = dt.datetime(2025, 3, 1)
    signups = spark.createDataFrame([
        (1, 9, None, None, "", 1800, 2000, "M", t),            # null_name
        (2, 9, " Padded ", None, "", 1800, 2000, "M", t),      # accepted, name kept as given
        (3, 9, "Again", None, "", 1800, 2000, "M", t),         # duplicate_id (earlier sign-up)
        (4, 1, "Taken", None, "", 1800, 2000, "M", t)],        # duplicate_id (player)
        "signup_id long, player_id long, name string, title string, country string, rating int, "
        "birth_year int, gender string, submitted_at timestamp_ntz")
    decisions, new = maintenance.add_players(players, signups)
    got = {r.signup_id: (r.status, r.reason) for r in decisions.collect()}
    assert got == {1: ("rejected", "null_name"), 2: ("accepted", None),
                   3: ("rejected", "duplicate_id"), 4: ("rejected", "duplicate_id")}
    assert [r.name for r in new.collect()] == [" Padded "]


def test_strict_game_batch_raises_before_writing(spark, data_root, scratch):
    spark.conf.set("rookery.warehouse.dir", scratch)
    try:
        with pytest.raises(ValueError):
            jobs.add_game_batch(spark, os.path.join(data_root, "odd"), strict=True)
        assert not os.path.exists(os.path.join(scratch, "add_game_batch"))
    finally:
        spark.conf.unset("rookery.warehouse.dir")


def test_jobs_on_one_state_see_earlier_changes(spark, data_root, scratch):
    feed, state = os.path.join(data_root, "odd"), os.path.join(scratch, "state")
    steps = {(r.step, r.job): r for r in jobs.maintenance_run(spark, feed, state).collect()}
    first, admitted, archived = steps[0, "bulk_load"], steps[1, "add_players"], steps[6, "monthly_archive"]
    accepted = jobs.add_players(spark, feed).filter("status = 'accepted'")
    assert admitted.players == first.players + accepted.count() > first.players
    assert steps[2, "seed_tournament"].registrations == first.registrations + 8
    deleted = {r.table_name: r.rows_removed for r in jobs.cascade_delete(spark, feed).collect()}
    assert steps[5, "cascade_delete"].games == first.games - deleted["games"]
    # Everyone has a row for the month afterwards, new players included; a second run adds none.
    assert archived.rankings > first.rankings and steps[7, "monthly_archive"].rankings == archived.rankings
    tables = current_tables(spark, state)
    may = tables["rankings"].filter("year = 2025 AND month = 5").select("player_id")
    assert tables["players"].select("player_id").subtract(may).count() == 0
    # An accepted player with a correction shows both changes.
    delta = {r.player_id: r.d for r in jobs.read_feed(spark, feed, "rating_adjustments").groupBy("player_id").agg({"delta": "sum"}).toDF("player_id", "d").collect()}
    now = {r.player_id: r.rating for r in tables["players"].collect()}
    signed = jobs.read_feed(spark, feed, "player_signups").join(accepted.select("signup_id"), "signup_id", "left_semi").collect()
    assert all(now[r.player_id] == (None if r.rating is None else r.rating + delta.get(r.player_id, 0)) for r in signed)


@pytest.mark.parametrize("name, rows, table", [("monthly_archive", "archived", "rankings"), ("seed_tournament", "seeded", "registrations")])
def test_new_rows_and_their_table_are_published_together(spark, data_root, name, rows, table):
    new = getattr(jobs, name)(spark, os.path.join(data_root, "odd"))
    version = new.inputFiles()[0].split(f"/{rows}/")[0]
    whole = spark.read.parquet(f"{version}/{table}")
    assert new.count() > 0 and whole.select(new.columns).exceptAll(new).count() == whole.count() - new.count()
