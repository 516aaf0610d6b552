"""Declared schemas of the raw feeds and of the loaded federation tables.

Schemas are always declared, never inferred, so a malformed file fails at
read time instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D, B, DBL = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()
TS = T.TimestampNTZType()

# Raw feeds, as the load jobs receive them.
FEDERATIONS = _struct(("code", S), ("name", S), ("zone", S))

PLAYER_LISTS = _struct(
    ("list_date", D), ("idx", L), ("player_id", L), ("nom", S), ("titre", S), ("sexe", S),
    ("pays", S), ("age", DBL), ("annee_naissance", DBL), ("elo_standard", I), ("elo_rapid", I),
    ("elo_blitz", I), ("received_at", TS))

RATING_LISTS = _struct(
    ("player_id", L), ("list_date", D), ("elo_standard", I), ("elo_rapid", S), ("elo_blitz", S),
    ("received_at", TS), ("line_id", L))

TOURNAMENT_LISTS = _struct(
    ("tournament_id", L), ("name", S), ("city", S), ("country", S), ("start_date", D),
    ("end_date", D), ("received_at", TS), ("line_id", L))

REGISTRATION_LISTS = _struct(
    ("tournament_id", L), ("player_id", L), ("registration_date", D), ("seed", I), ("bye", I),
    ("fee_paid", I), ("received_at", TS), ("line_id", L))

GAME_LISTS = _struct(
    ("game_id", L), ("tournament_id", L), ("played_on", D), ("white_id", L), ("black_id", L),
    ("result", S), ("time_control", S), ("round", I), ("board", I), ("pgn", S),
    ("received_at", TS), ("line_id", L))

PLAYER_SIGNUPS = _struct(
    ("signup_id", L), ("player_id", L), ("name", S), ("title", S), ("country", S), ("rating", I),
    ("birth_year", I), ("gender", S), ("submitted_at", TS))

RATING_ADJUSTMENTS = _struct(
    ("adjustment_id", L), ("player_id", L), ("delta", I), ("reason", S), ("requested_at", TS))

REMOVAL_REQUESTS = _struct(
    ("request_id", L), ("entity", S), ("tournament_id", L), ("player_id", L), ("requested_at", TS))

FEEDS: dict[str, T.StructType] = {
    "federations": FEDERATIONS,
    "player_lists": PLAYER_LISTS,
    "rating_lists": RATING_LISTS,
    "tournament_lists": TOURNAMENT_LISTS,
    "registration_lists": REGISTRATION_LISTS,
    "game_lists": GAME_LISTS,
    "player_signups": PLAYER_SIGNUPS,
    "rating_adjustments": RATING_ADJUSTMENTS,
    "removal_requests": REMOVAL_REQUESTS,
}

# Loaded tables.
PLAYERS = _struct(
    ("player_id", L), ("name", S), ("title", S), ("country", S), ("rating", I), ("elo_rapid", I),
    ("elo_blitz", I), ("birth_year", I), ("gender", S))

RANKINGS = _struct(
    ("player_id", L), ("rating", I), ("elo_rapid", I), ("elo_blitz", I), ("rank", I),
    ("month", I), ("year", I))

TOURNAMENTS = _struct(
    ("tournament_id", L), ("name", S), ("city", S), ("country", S), ("start_date", D),
    ("end_date", D))

REGISTRATIONS = _struct(
    ("tournament_id", L), ("player_id", L), ("registration_date", D), ("seed", I), ("bye", I),
    ("fee_paid", B))

GAMES = _struct(
    ("game_id", L), ("tournament_id", L), ("game_date", D), ("white_id", L), ("black_id", L),
    ("result", S), ("time_control", S), ("round", I), ("board", I), ("pgn", S))

DELETIONS_LOG = _struct(("id", L), ("entity", S), ("entity_id", L), ("deleted_at", TS))

TABLES: dict[str, T.StructType] = {
    "players": PLAYERS,
    "rankings": RANKINGS,
    "tournaments": TOURNAMENTS,
    "registrations": REGISTRATIONS,
    "games": GAMES,
}

# Layouts of the federation's comma-separated files, columns in file order.
PLAYERS_CSV = _struct(
    ("idx", L), ("fide_id", L), ("nom", S), ("titre", S), ("sexe", S), ("pays", S), ("age", S),
    ("annee_naissance", S), ("elo_standard", S), ("elo_rapid", S), ("elo_blitz", S))
RATINGS_CSV = _struct(
    ("player_id", L), ("date", S), ("elo_standard", S), ("elo_rapid", S), ("elo_blitz", S))
TOURNAMENTS_CSV = _struct(
    ("tournament_id", L), ("name", S), ("city", S), ("country", S), ("start_date", S),
    ("end_date", S))
REGISTRATIONS_CSV = _struct(
    ("tournament_id", L), ("fide_id", L), ("registration_date", S), ("seed", S), ("bye", S),
    ("fee_paid", S))
GAMES_CSV = _struct(
    ("game_id", L), ("tournament_id", L), ("date", S), ("joueur_blanc_id", L),
    ("joueur_noir_id", L), ("resultat", S), ("format", S))
