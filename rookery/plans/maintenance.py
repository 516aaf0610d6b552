"""Batch maintenance of the federation tables.

Every operation takes the current tables and a change batch and returns the
new table state (and, where rows can be refused, a decision per batch row).
Decisions that the original single-row statements took one at a time in
arrival order are expressed as set operations: a per-key "first in arrival
order" window decides duplicates, and ids are numbered in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import as_date, normalise_result, period_index, timestamp_literal
from rookery.operators.dedup import first_per_key
from rookery.operators.materialize import materialize
from rookery.operators.numbering import number_rows
from rookery.operators.topk import top_k
from rookery.plans.history import monthly_archive
from rookery.plans.integrity import registration_flags
from rookery.plans.loading import GAME_COLUMNS, assign_missing_game_ids


def _decision(accepted: Column, reason: Column) -> list[Column]:
    return [F.when(accepted, "accepted").otherwise("rejected").alias("status"),
            F.when(accepted, F.lit(None).cast("string")).otherwise(reason).alias("reason")]


def seed_tournament(players: DataFrame, tournament_id: int = 30, k: int = 8) -> DataFrame:
    """Registrations of the k highest-rated players with seeds 1..k, bye 0 and fee paid."""
    best = top_k(players.select("player_id", "rating"), k,
                 [F.col("rating").desc_nulls_last(), F.col("player_id").asc()])
    # The window spans the k chosen rows only.
    seeds = Window.orderBy(F.col("rating").desc_nulls_last(), F.col("player_id").asc())
    return best.select(
        F.lit(tournament_id).cast("long").alias("tournament_id"), "player_id",
        F.lit(None).cast("date").alias("registration_date"),
        F.row_number().over(seeds).cast("int").alias("seed"),
        F.lit(0).alias("bye"), F.lit(True).alias("fee_paid"))


def add_players(players: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions, new players) for a batch of sign-ups.

    Refused: a null name ('null_name'); else an id that is already a player or
    that an earlier sign-up (by submission time, then sign-up id) took.
    """
    taken = players.select("player_id").withColumn("_taken", F.lit(True))
    named = F.col("name").isNotNull()
    judged = (signups.join(taken, "player_id", "left")
              .withColumn("_first", F.row_number().over(
                  Window.partitionBy("player_id", named.alias("_named"))
                  .orderBy("submitted_at", "signup_id")) == 1))
    accepted = named & F.col("_taken").isNull() & F.col("_first")
    reason = F.when(~named, "null_name").otherwise("duplicate_id")
    decisions = judged.select("signup_id", "player_id", *_decision(accepted, reason))
    new_players = judged.filter(accepted).select(
        "player_id", "name", "title", "country", "rating",
        F.lit(None).cast("int").alias("elo_rapid"), F.lit(None).cast("int").alias("elo_blitz"),
        "birth_year", "gender")
    return decisions, new_players


def add_tournaments(tournaments: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions, new tournaments) for announcements after the current state.

    Repeated lines count once; an id already present, or accepted earlier in
    the batch (by arrival time, then line), is refused as 'duplicate_id'.
    """
    lines = batch.dropDuplicates(["line_id"])
    known = tournaments.select("tournament_id").withColumn("_known", F.lit(True))
    first = Window.partitionBy("tournament_id").orderBy("received_at", "line_id")
    judged = (lines.join(known, "tournament_id", "left")
              .withColumn("_first", F.row_number().over(first) == 1))
    accepted = F.col("_known").isNull() & F.col("_first")
    decisions = judged.select("line_id", "tournament_id",
                              *_decision(accepted, F.lit("duplicate_id")))
    new_rows = judged.filter(accepted).select("tournament_id", "name", "city", "country",
                                              "start_date", "end_date")
    return decisions, new_rows


def adjust_ratings(players: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Players with every adjustment delta added; a null rating stays null."""
    totals = adjustments.groupBy("player_id").agg(F.sum("delta").alias("_delta"))
    return (players.join(totals, "player_id", "left")
            .withColumn("rating", (F.col("rating") + F.coalesce("_delta", F.lit(0))).cast("int"))
            .drop("_delta"))


def remove_registrations(registrations: DataFrame, requests: DataFrame) -> DataFrame:
    """Registrations without those named by 'registration' removal requests (all copies)."""
    keys = (requests.filter(F.col("entity") == "registration")
            .select("tournament_id", "player_id").dropDuplicates())
    return registrations.join(keys, ["tournament_id", "player_id"], "left_anti")


def requested_tournament_deletions(tournaments: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of existing tournaments named by 'tournament' requests, with their first request time."""
    asked = (requests.filter(F.col("entity") == "tournament")
             .groupBy("tournament_id").agg(F.min("requested_at").alias("first_requested")))
    return asked.join(tournaments.select("tournament_id"), "tournament_id", "left_semi")


def delete_tournaments_audited(tournaments: DataFrame, requests: DataFrame, as_of,
                               log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(remaining tournaments, new log rows): each deleted id is logged once.

    Log ids continue after the existing log's largest id, numbered by each
    tournament's earliest request time, then id.
    """
    deleted = requested_tournament_deletions(tournaments, requests)
    start: Column | int = 1
    if log is not None:
        start = log.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    numbered = number_rows(deleted, [F.col("first_requested"), F.col("tournament_id")], "id",
                           start=start)
    rows = numbered.select(
        F.col("id").cast("long").alias("id"), F.lit("tournament").alias("entity"),
        F.col("tournament_id").alias("entity_id"),
        timestamp_literal(as_of).alias("deleted_at"))
    remaining = tournaments.join(deleted.select("tournament_id"), "tournament_id", "left_anti")
    return remaining, rows


def cascade_delete(tournaments: DataFrame, registrations: DataFrame, games: DataFrame,
                   requests: DataFrame) -> dict[str, DataFrame]:
    """Tournaments, registrations and games without the requested (existing) tournaments."""
    ids = requested_tournament_deletions(tournaments, requests).select("tournament_id")
    return {name: df.join(ids, "tournament_id", "left_anti")
            for name, df in (("tournaments", tournaments), ("registrations", registrations),
                             ("games", games))}


def purge_orphan_players(players: DataFrame, rankings: DataFrame,
                         games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): players with neither history nor games are removed.

    Registrations do not protect a player; null ids in games protect no one.
    """
    referenced = (rankings.select("player_id")
                  .union(games.select(F.col("white_id").alias("player_id")))
                  .union(games.select(F.col("black_id").alias("player_id")))
                  .filter(F.col("player_id").isNotNull())
                  .dropDuplicates())
    kept = players.join(referenced, "player_id", "left_semi")
    removed = players.join(referenced, "player_id", "left_anti")
    return kept, removed


def rating_sync(players: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Players with ``rating`` copied from new monthly rows, and a ``synced`` flag.

    Rows carry player_id, year, month, rating, received_at and line_id. A
    player is synced when its latest month over old and new rows has a new
    row; it then takes the rating of the last-arriving new row of that month,
    null included. An older month never overwrites a newer one.
    """
    newest_new = first_per_key(
        new_rows.withColumn("_period", period_index("year", "month")), ["player_id"],
        [F.col("_period").desc(), F.col("received_at").desc(), F.col("line_id").desc()]
    ).select("player_id", "_period", F.col("rating").alias("_new_rating"))
    newest_old = old_rows.groupBy("player_id").agg(
        F.max(period_index("year", "month")).alias("_old_period"))
    candidates = newest_new.join(newest_old, "player_id", "left").filter(
        F.col("_old_period").isNull() | (F.col("_period") >= F.col("_old_period")))
    synced = F.col("_period").isNotNull()
    return (players.join(candidates.select("player_id", "_period", "_new_rating"), "player_id", "left")
            .withColumn("rating", F.when(synced, F.col("_new_rating")).otherwise(F.col("rating")))
            .withColumn("synced", synced)
            .drop("_period", "_new_rating"))


def add_game_batch(games: DataFrame, registrations: DataFrame, batch: DataFrame,
                   players: DataFrame, rankings: DataFrame, as_of) -> dict[str, DataFrame]:
    """Judge a batch of game reports and build the new games, rankings and players.

    Reports are judged in arrival order: 'self_pairing', then
    'not_registered' (a null player or one not registered for the
    tournament), then 'duplicate_id' (the id is taken by the state or by an
    earlier accepted report). Accepted reports without an id are numbered
    after the largest id of the state and of the accepted reports. When any
    report is accepted, the month of ``as_of`` is snapshotted into rankings
    and players' ratings are synced from the snapshot rows.

    Returns decisions (line_id, game_id, status, reason), quarantine (the
    rejected reports with their reason), games, rankings and players.
    """
    lines = batch.dropDuplicates(["line_id"])
    flagged = registration_flags(lines, registrations)
    self_paired = F.col("white_id").eqNullSafe(F.col("black_id"))
    registered = (F.col("white_id").isNotNull() & F.col("black_id").isNotNull()
                  & F.col("white_registered") & F.col("black_registered"))
    eligible = ~self_paired & registered
    state_ids = games.select("game_id").withColumn("_in_state", F.lit(True))
    # Only reports that carry an id compete for it; reports without one skip the window.
    first_with_id = Window.partitionBy("game_id", eligible.alias("_eligible")).orderBy(
        "received_at", "line_id")
    with_id = (flagged.filter(F.col("game_id").isNotNull())
               .join(state_ids, "game_id", "left")
               .withColumn("_first", F.row_number().over(first_with_id) == 1))
    without_id = (flagged.filter(F.col("game_id").isNull())
                  .withColumn("_in_state", F.lit(None).cast("boolean"))
                  .withColumn("_first", F.lit(True)))
    judged = with_id.unionByName(without_id)
    accepted = eligible & (F.col("game_id").isNull()
                           | (F.col("_in_state").isNull() & F.col("_first")))
    reason = (F.when(self_paired, "self_pairing").when(~registered, "not_registered")
              .otherwise("duplicate_id"))
    # Decisions, quarantine, new games and the snapshot all derive from the
    # judged batch, so it is written once and every output reads it back.
    judged = materialize(
        judged.select(*lines.columns, accepted.alias("_accepted"), reason.alias("_reason")))

    accepted_rows = judged.filter("_accepted")
    largest = (games.select("game_id").union(accepted_rows.select("game_id"))
               .agg(F.coalesce(F.max("game_id"), F.lit(0)).cast("long")).scalar())
    numbered = assign_missing_game_ids(
        accepted_rows.filter(F.col("game_id").isNull()).drop("_accepted", "_reason"), largest)
    new_games = (accepted_rows.filter(F.col("game_id").isNotNull()).drop("_accepted", "_reason")
                 .unionByName(numbered))
    new_games = new_games.select(
        "game_id", "tournament_id", F.col("played_on").alias("game_date"), "white_id", "black_id",
        normalise_result("result").alias("result"), "time_control", "round", "board", "pgn",
        "line_id")
    rejected = judged.filter(~F.col("_accepted"))
    decisions = (new_games.select("line_id", "game_id",
                                  F.lit("accepted").alias("status"),
                                  F.lit(None).cast("string").alias("reason"))
                 .unionByName(rejected.select("line_id", "game_id", F.lit("rejected").alias("status"),
                                              F.col("_reason").alias("reason"))))
    quarantine = rejected.drop("_accepted").withColumnRenamed("_reason", "reason")

    any_accepted = F.coalesce(accepted_rows.select(F.lit(True)).limit(1).scalar(), F.lit(False))
    snapshot = monthly_archive(players, rankings, as_of).filter(any_accepted)
    day = as_date(as_of)
    snapshot_rows = snapshot.select(
        "player_id", "year", "month", "rating",
        timestamp_literal(day).alias("received_at"),
        F.col("rank").cast("long").alias("line_id"))
    synced = rating_sync(players, rankings.select("player_id", "year", "month"), snapshot_rows)
    return {
        "decisions": decisions,
        "quarantine": quarantine,
        "games": games.select(*GAME_COLUMNS).unionByName(new_games.drop("line_id")),
        "rankings": rankings.unionByName(snapshot),
        "players": synced.drop("synced"),
    }


# Reference SQL (DuckDB dialect) over the loaded tables, for the change
# batches as the jobs read them: the feeds received before 2025-01-01 are
# the state and the rest is the batch, where a job says so.
SEED_TOURNAMENT_SQL = """
SELECT CAST(30 AS BIGINT) AS tournament_id, player_id, CAST(NULL AS DATE) AS registration_date,
       CAST(ROW_NUMBER() OVER (ORDER BY rating DESC NULLS LAST, player_id) AS INTEGER) AS seed,
       0 AS bye, TRUE AS fee_paid
FROM (SELECT * FROM players ORDER BY rating DESC NULLS LAST, player_id LIMIT 8)
"""

ADD_PLAYERS_SQL = """
SELECT signup_id, player_id,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT s.signup_id, s.player_id,
        CASE WHEN s.name IS NULL THEN 'null_name'
             WHEN s.player_id IN (SELECT player_id FROM players) THEN 'duplicate_id'
             WHEN EXISTS (SELECT 1 FROM player_signups e WHERE e.player_id = s.player_id
                          AND e.name IS NOT NULL
                          AND (e.submitted_at, e.signup_id) < (s.submitted_at, s.signup_id))
               THEN 'duplicate_id' END AS reason
      FROM player_signups s)
"""

ADD_TOURNAMENTS_SQL = """
SELECT line_id, tournament_id,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT b.line_id, b.tournament_id,
        CASE WHEN b.tournament_id IN (
                SELECT tournament_id FROM tournament_lists
                WHERE received_at < TIMESTAMP '2025-01-01 00:00:00')
               OR EXISTS (SELECT 1 FROM tournament_lists e
                          WHERE e.received_at >= TIMESTAMP '2025-01-01 00:00:00'
                            AND e.tournament_id = b.tournament_id
                            AND (e.received_at, e.line_id) < (b.received_at, b.line_id))
             THEN 'duplicate_id' END AS reason
      FROM (SELECT DISTINCT * FROM tournament_lists
            WHERE received_at >= TIMESTAMP '2025-01-01 00:00:00') b)
"""

ADJUST_RATINGS_SQL = """
SELECT p.player_id,
  CAST(p.rating + COALESCE((SELECT SUM(delta) FROM rating_adjustments a
                            WHERE a.player_id = p.player_id), 0) AS INTEGER) AS rating
FROM players p
"""

REMOVE_REGISTRATIONS_SQL = """
SELECT * FROM registrations r
WHERE NOT EXISTS (SELECT 1 FROM removal_requests q WHERE q.entity = 'registration'
                  AND q.tournament_id = r.tournament_id AND q.player_id = r.player_id)
"""

PURGE_ORPHAN_PLAYERS_SQL = """
SELECT * FROM players p
WHERE NOT EXISTS (SELECT 1 FROM rankings r WHERE r.player_id = p.player_id)
  AND NOT EXISTS (SELECT 1 FROM games g WHERE g.white_id = p.player_id OR g.black_id = p.player_id)
"""

DELETE_TOURNAMENTS_AUDITED_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_requested, tournament_id) AS BIGINT) AS id,
       'tournament' AS entity, tournament_id AS entity_id,
       TIMESTAMP '2025-05-01 00:00:00' AS deleted_at
FROM (SELECT tournament_id, MIN(requested_at) AS first_requested FROM removal_requests
      WHERE entity = 'tournament' AND tournament_id IN (SELECT tournament_id FROM tournaments)
      GROUP BY tournament_id)
"""

CASCADE_DELETE_SQL = """
SELECT 'tournaments' AS table_name, (SELECT COUNT(*) FROM tournaments) AS rows_before,
  (SELECT COUNT(*) FROM tournaments WHERE tournament_id IN (SELECT tournament_id FROM removal_requests
     WHERE entity = 'tournament')) AS rows_removed,
  (SELECT COUNT(*) FROM tournaments WHERE tournament_id NOT IN (SELECT tournament_id FROM removal_requests
     WHERE entity = 'tournament')) AS rows_after
UNION ALL
SELECT 'registrations', (SELECT COUNT(*) FROM registrations),
  (SELECT COUNT(*) FROM registrations WHERE tournament_id IN (SELECT tournament_id FROM tournaments
     WHERE tournament_id IN (SELECT tournament_id FROM removal_requests WHERE entity = 'tournament'))),
  (SELECT COUNT(*) FROM registrations WHERE tournament_id NOT IN (SELECT tournament_id FROM tournaments
     WHERE tournament_id IN (SELECT tournament_id FROM removal_requests WHERE entity = 'tournament')))
UNION ALL
SELECT 'games', (SELECT COUNT(*) FROM games),
  (SELECT COUNT(*) FROM games WHERE tournament_id IN (SELECT tournament_id FROM tournaments
     WHERE tournament_id IN (SELECT tournament_id FROM removal_requests WHERE entity = 'tournament'))),
  (SELECT COUNT(*) FROM games WHERE tournament_id NOT IN (SELECT tournament_id FROM tournaments
     WHERE tournament_id IN (SELECT tournament_id FROM removal_requests WHERE entity = 'tournament')))
"""

RATING_SYNC_SQL = """
SELECT * FROM (WITH rows AS (
  SELECT player_id, elo_standard AS rating, year(list_date) * 12 + month(list_date) AS period,
         received_at, line_id
  FROM rating_lists WHERE player_id IN (SELECT player_id FROM players)),
latest AS (SELECT player_id, MAX(period) AS period FROM rows GROUP BY player_id),
pick AS (
  SELECT n.player_id, n.rating,
         ROW_NUMBER() OVER (PARTITION BY n.player_id ORDER BY n.received_at DESC, n.line_id DESC) AS rn
  FROM rows n JOIN latest l ON l.player_id = n.player_id AND l.period = n.period
  WHERE n.received_at >= TIMESTAMP '2025-01-01 00:00:00')
SELECT p.player_id, CASE WHEN k.player_id IS NULL THEN p.rating ELSE k.rating END AS rating,
       k.player_id IS NOT NULL AS synced
FROM players p LEFT JOIN (SELECT * FROM pick WHERE rn = 1) k ON k.player_id = p.player_id)
"""

BULK_LOAD_SQL = """
SELECT 'players' AS table_name, COUNT(*) AS row_count FROM players
UNION ALL SELECT 'rankings', COUNT(*) FROM rankings
UNION ALL SELECT 'tournaments', COUNT(*) FROM tournaments
UNION ALL SELECT 'registrations', COUNT(*) FROM registrations
UNION ALL SELECT 'games', COUNT(*) FROM games
"""


def _add_game_batch_sql() -> str:
    from rookery.plans.loading import GAMES_SQL
    state_games = GAMES_SQL.replace("game_lists", "early_game_lists")
    return """
SELECT * FROM (WITH early_game_lists AS (
  SELECT * FROM game_lists WHERE received_at < TIMESTAMP '2025-01-01 00:00:00'),
state AS (""" + state_games + """),
batch AS (SELECT DISTINCT * FROM game_lists WHERE received_at >= TIMESTAMP '2025-01-01 00:00:00'),
regs AS (SELECT DISTINCT tournament_id, player_id FROM registrations),
judged AS (
  SELECT b.line_id, b.game_id, b.received_at,
    CASE WHEN b.white_id = b.black_id THEN 'self_pairing'
         WHEN b.white_id IS NULL OR b.black_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM regs r WHERE r.tournament_id = b.tournament_id
                          AND r.player_id = b.white_id)
           OR NOT EXISTS (SELECT 1 FROM regs r WHERE r.tournament_id = b.tournament_id
                          AND r.player_id = b.black_id) THEN 'not_registered' END AS pre
  FROM batch b),
decided AS (
  SELECT j.*,
    CASE WHEN pre IS NOT NULL THEN pre
         WHEN j.game_id IS NOT NULL AND (j.game_id IN (SELECT game_id FROM state)
           OR EXISTS (SELECT 1 FROM judged e WHERE e.pre IS NULL AND e.game_id = j.game_id
                      AND (e.received_at, e.line_id) < (j.received_at, j.line_id)))
           THEN 'duplicate_id' END AS reason
  FROM judged j),
top_id AS (
  SELECT MAX(game_id) AS m FROM (SELECT game_id FROM state
                                 UNION ALL SELECT game_id FROM decided WHERE reason IS NULL))
SELECT line_id,
  CASE WHEN reason IS NULL AND game_id IS NULL
       THEN (SELECT m FROM top_id) + ROW_NUMBER() OVER (
              PARTITION BY reason IS NULL AND game_id IS NULL ORDER BY received_at, line_id)
       ELSE game_id END AS game_id,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM decided)
"""


ADD_GAME_BATCH_SQL = _add_game_batch_sql()


def cascade_delete_players(players: DataFrame, rankings: DataFrame, registrations: DataFrame, games: DataFrame,
                           requests: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the requested players and every row that names one of them."""
    gone = requests.select("player_id").filter(F.col("player_id").isNotNull()).join(
        players.select("player_id"), "player_id", "left_semi").distinct()
    without = lambda df, column: df.join(gone.withColumnRenamed("player_id", column), column, "left_anti").select(*df.columns)
    return {"players": without(players, "player_id"), "rankings": without(rankings, "player_id"),
            "registrations": without(registrations, "player_id"), "games": without(without(games, "white_id"), "black_id")}


CASCADE_DELETE_PLAYERS_SQL = """
SELECT table_name, n AS rows_before, gone AS rows_removed, n - gone AS rows_after FROM (
  WITH d AS (SELECT player_id FROM players WHERE player_id IN (SELECT player_id FROM removal_requests))
  SELECT 'players' AS table_name, COUNT(*) AS n, COUNT(*) FILTER (WHERE player_id IN (FROM d)) AS gone FROM players
  UNION ALL SELECT 'rankings', COUNT(*), COUNT(*) FILTER (WHERE player_id IN (FROM d)) FROM rankings
  UNION ALL SELECT 'registrations', COUNT(*), COUNT(*) FILTER (WHERE player_id IN (FROM d)) FROM registrations
  UNION ALL SELECT 'games', COUNT(*), COUNT(*) FILTER (WHERE white_id IN (FROM d) OR black_id IN (FROM d)) FROM games)
"""
