"""A load that enforces every documented key, reference and check.

Each feed line is judged once. Refused lines go to quarantine with the first
rule that they break; the tables are built from the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import DRAW_ALT, VALID_RESULTS


def _flagged(lines: DataFrame, known: DataFrame, keys: dict[str, str], flag: str) -> DataFrame:
    """Add ``flag``, true where the columns ``keys`` of a line name a row of ``known``."""
    rows = known.select(*[F.col(theirs).alias(own) for own, theirs in keys.items()], F.lit(True).alias(flag))
    return lines.join(rows, list(keys), "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _judged(lines: DataFrame, rules: list[tuple[str, Column]], key: list[Column], has_key: Column) -> DataFrame:
    """Add ``rule``, the first one that a line breaks, or null; of the lines that break none, the first of each key is accepted."""
    broken = lines.withColumn("rule", F.coalesce(*[F.when(condition, name) for name, condition in rules]))
    # Lines that take no part share no group, so that many refused ones do not meet in one task.
    alone = F.when(F.col("rule").isNotNull() | ~has_key, F.col("line_id"))
    place = F.row_number().over(Window.partitionBy(*key, alone).orderBy("received_at", "line_id"))
    return broken.withColumn("_place", place).withColumn(
        "rule", F.when(F.col("rule").isNull() & (F.col("_place") > 1), "duplicate_key").otherwise(F.col("rule"))).drop("_place")


def judged_ratings(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    lines = _flagged(rating_lists.dropDuplicates(["line_id"]), players, {"player_id": "player_id"}, "_player")
    return _judged(lines, [("unknown_player", ~F.col("_player"))], [F.col("player_id"), F.year("list_date"), F.month("list_date")], F.lit(True))


def judged_registrations(registration_lists: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    lines = _flagged(registration_lists.dropDuplicates(["line_id"]), players, {"player_id": "player_id"}, "_player")
    lines = _flagged(lines, tournaments, {"tournament_id": "tournament_id"}, "_tournament")
    return _judged(lines, [("unknown_player", ~F.col("_player")), ("unknown_tournament", ~F.col("_tournament"))],
                   [F.col("tournament_id"), F.col("player_id")], F.lit(True))


#: What decides on a game line. Its other columns, the move text above all, take no part in the judging.
_GAME_KEYS = ["line_id", "received_at", "game_id", "tournament_id", "white_id", "black_id", "result"]


def judged_games(game_lists: DataFrame, players: DataFrame, tournaments: DataFrame, registrations: DataFrame) -> DataFrame:
    """The columns that decide on a line, and ``rule``. ``registrations`` holds the accepted ones, one row per tournament and player."""
    lines = game_lists.select(*_GAME_KEYS).dropDuplicates(["line_id"])
    for side in ("white", "black"):
        lines = _flagged(lines, players, {f"{side}_id": "player_id"}, f"_{side}")
        lines = _flagged(lines, registrations, {"tournament_id": "tournament_id", f"{side}_id": "player_id"}, f"_{side}_registered")
    lines = _flagged(lines, tournaments, {"tournament_id": "tournament_id"}, "_tournament")
    good = F.coalesce(F.col("result").isin(*VALID_RESULTS, DRAW_ALT), F.lit(False))
    return _judged(lines, [("unknown_player", ~(F.col("_white") & F.col("_black"))), ("unknown_tournament", ~F.col("_tournament")),
                           ("bad_result", ~good), ("not_registered", ~(F.col("_white_registered") & F.col("_black_registered")))],
                   [F.col("game_id")], F.col("game_id").isNotNull()).select(*_GAME_KEYS, "rule")


def accepted_games(game_lists: DataFrame, judged: DataFrame) -> DataFrame:
    """The whole lines of those that ``judged_games`` accepted."""
    accepted = judged.filter("rule is null")
    # All columns are compared, so that of different lines under one line_id only the judged one is taken.
    same = reduce(Column.__and__, [game_lists[c].eqNullSafe(accepted[c]) for c in _GAME_KEYS])
    return game_lists.join(accepted, same, "left_semi")


# Reference SQL (DuckDB dialect): every rule as a membership test.
STRICT_LOAD_SQL = """
SELECT * FROM (WITH
r AS (SELECT DISTINCT ON (line_id) *, CASE WHEN player_id IS NULL OR player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player' END AS broken
      FROM rating_lists),
e AS (SELECT DISTINCT ON (line_id) *, CASE WHEN player_id IS NULL OR player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
        WHEN tournament_id NOT IN (SELECT tournament_id FROM tournaments) THEN 'unknown_tournament' END AS broken FROM registration_lists),
ok AS (SELECT DISTINCT tournament_id AS t, player_id AS p FROM e WHERE broken IS NULL),
g AS (SELECT DISTINCT ON (line_id) *, CASE
        WHEN white_id IS NULL OR black_id IS NULL OR white_id NOT IN (SELECT player_id FROM players) OR black_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
        WHEN tournament_id NOT IN (SELECT tournament_id FROM tournaments) THEN 'unknown_tournament'
        WHEN result IS NULL OR result NOT IN ('1-0', '0-1', '1/2-1/2', '0.5-0.5') THEN 'bad_result'
        WHEN NOT EXISTS (SELECT 1 FROM ok WHERE t = tournament_id AND p = white_id) OR NOT EXISTS (SELECT 1 FROM ok WHERE t = tournament_id AND p = black_id)
        THEN 'not_registered' END AS broken FROM game_lists),
lines AS (
  SELECT 'rankings' AS table_name, line_id, received_at, broken, concat_ws('/', player_id, year(list_date), month(list_date)) AS key FROM r
  UNION ALL SELECT 'registrations', line_id, received_at, broken, concat_ws('/', tournament_id, player_id) FROM e
  UNION ALL SELECT 'games', line_id, received_at, broken, coalesce(CAST(game_id AS VARCHAR), 'line ' || line_id) FROM g)
SELECT table_name, line_id, coalesce(broken, 'duplicate_key') AS rule FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, key, broken IS NULL ORDER BY received_at, line_id) AS place FROM lines)
WHERE broken IS NOT NULL OR place > 1)
"""
