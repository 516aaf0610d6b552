"""Analyses of the archive itself: repeated game texts, openings played, and the player register over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import BLACK_WIN, DRAW, WHITE_WIN
from rookery.operators.dedup import first_per_key
from rookery.operators.materialize import materialize

_BLANKS = r"[ \t\r\n]+"


def duplicate_pgns(games: DataFrame) -> DataFrame:
    """Games whose move text another game has too, but for white space: the first such game and their number.

    Texts are compared by digest, so long move texts are not shuffled. Stored
    groups let Spark split the join at a text that very many games share.
    """
    text = F.trim(F.regexp_replace("pgn", _BLANKS, " "))
    keyed = games.filter(F.length(text) > 0).select("game_id", F.sha2(text, 256).alias("_text"))
    groups = materialize(keyed.groupBy("_text").agg(F.min("game_id").alias("first_game_id"), F.count(F.lit(1)).alias("copies"))
                         .filter("copies > 1"))
    return keyed.join(groups, "_text").select("game_id", "first_game_id", "copies")


def opening_book(games: DataFrame, depth: int = 10) -> DataFrame:
    """How often each sequence of up to ``depth`` first half-moves was played, and how it scored.

    Games that share their first half-moves are counted together before they
    are expanded into shorter lines.
    """
    parts = F.filter(F.split("pgn", _BLANKS), lambda p: ~p.isin(WHITE_WIN, BLACK_WIN, DRAW, "0.5-0.5", "*"))
    moves = F.filter(F.transform(parts, lambda p: F.regexp_replace(p, r"^[0-9]+[.]+", "")), lambda p: p != "")
    played = (games.select(F.slice(moves, 1, depth).alias("_line"), "result").filter(F.size("_line") > 0)
              .groupBy("_line", "result").agg(F.count(F.lit(1)).alias("_n")))
    lines = played.select("_line", "result", "_n", F.explode(F.sequence(F.lit(1), F.size("_line"))).alias("depth"))
    scored = lambda result: F.coalesce(F.sum(F.when(F.col("result") == result, F.col("_n"))), F.lit(0)).cast("long")
    return lines.groupBy(F.array_join(F.slice("_line", F.lit(1), F.col("depth")), " ").alias("moves"), "depth").agg(
        F.sum("_n").alias("games"), scored(WHITE_WIN).alias("white_wins"), scored(DRAW).alias("draws"), scored(BLACK_WIN).alias("black_wins"))


def player_history(player_lists: DataFrame) -> DataFrame:
    """One row per period in which a player's name, title, federation and gender stayed the same."""
    named = player_lists.filter(F.col("nom").isNotNull())
    lines = first_per_key(named, ["player_id", "list_date"], ["idx"]).select(
        "player_id", F.col("list_date").alias("valid_from"), F.struct("nom", "titre", "pays", "sexe").alias("_entry"))
    by_date = Window.partitionBy("player_id").orderBy("valid_from")  # one row per monthly list at most
    opens = (lines.withColumn("_before", F.lag("_entry").over(by_date))
             .filter(F.col("_before").isNull() | ~F.col("_entry").eqNullSafe(F.col("_before"))))
    return opens.select("player_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"),
                        F.col("_entry.nom").alias("name"), F.col("_entry.titre").alias("title"),
                        F.col("_entry.pays").alias("country"), F.col("_entry.sexe").alias("gender"))


DUPLICATE_PGNS_SQL = """
SELECT * FROM (
  SELECT game_id, MIN(game_id) OVER t AS first_game_id, COUNT(*) OVER t AS copies
  FROM (SELECT game_id, trim(regexp_replace(pgn, '[ \\t\\r\\n]+', ' ', 'g')) AS moves FROM games)
  WHERE moves <> '' WINDOW t AS (PARTITION BY moves))
WHERE copies > 1
"""

OPENING_BOOK_SQL = """
SELECT array_to_string(half_moves[1:depth], ' ') AS moves, CAST(depth AS INTEGER) AS depth, COUNT(*) AS games,
  COUNT(*) FILTER (WHERE result = '1-0') AS white_wins, COUNT(*) FILTER (WHERE result = '1/2-1/2') AS draws,
  COUNT(*) FILTER (WHERE result = '0-1') AS black_wins
FROM (SELECT result, list_filter(list_transform(
        list_filter(regexp_split_to_array(pgn, '[ \\t\\r\\n]+'), lambda p: p NOT IN ('1-0', '0-1', '1/2-1/2', '0.5-0.5', '*')),
        lambda p: regexp_replace(p, '^[0-9]+[.]+', '')), lambda p: p <> '') AS half_moves FROM games WHERE pgn IS NOT NULL),
     range(1, 11) d(depth)
WHERE len(half_moves) >= depth GROUP BY 1, 2
"""

PLAYER_HISTORY_SQL = """
SELECT player_id, list_date AS valid_from, LEAD(list_date) OVER (PARTITION BY player_id ORDER BY list_date) AS valid_to,
  nom AS name, titre AS title, pays AS country, sexe AS gender
FROM (SELECT *, LAG(entry) OVER (PARTITION BY player_id ORDER BY list_date) AS before_it
      FROM (SELECT *, {'a': nom, 'b': titre, 'c': pays, 'd': sexe} AS entry FROM player_lists WHERE nom IS NOT NULL
            QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id, list_date ORDER BY idx) = 1))
WHERE before_it IS NULL OR entry IS DISTINCT FROM before_it
"""
