"""Each game seen from each player's side.

Records, scores, standings and form all need "the games of player p". Joining
players to games on ``white_id = p OR black_id = p`` plans as a nested-loop
join; exploding every game into its two sides turns all of those into
equi-joins and groupings on ``player_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import BLACK_WIN, DRAW, WHITE_WIN


def appearances(games: DataFrame) -> DataFrame:
    """game_id, tournament_id, game_date, player_id, opponent_id, colour, outcome.

    Self-pairings are dropped; a side whose player is null gives no row.
    ``outcome`` is W, L or D from that side's view, null for any other result.
    """
    result = F.col("result")
    white_outcome = (F.when(result == WHITE_WIN, "W").when(result == BLACK_WIN, "L")
                     .when(result == DRAW, "D"))
    black_outcome = (F.when(result == BLACK_WIN, "W").when(result == WHITE_WIN, "L")
                     .when(result == DRAW, "D"))
    sides = F.array(
        F.struct(F.col("white_id").alias("player_id"), F.col("black_id").alias("opponent_id"),
                 F.lit("W").alias("colour"), white_outcome.alias("outcome")),
        F.struct(F.col("black_id").alias("player_id"), F.col("white_id").alias("opponent_id"),
                 F.lit("B").alias("colour"), black_outcome.alias("outcome")))
    return (games.filter(~F.col("white_id").eqNullSafe(F.col("black_id")))
                 .select("game_id", "tournament_id", "game_date", F.inline(sides))
                 .filter(F.col("player_id").isNotNull()))
