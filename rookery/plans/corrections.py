"""Corrected game reports and deleted tournaments, and whose final standing they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.appearances import appearances
from rookery.plans.games import tournament_standings

_PLACE = ["pts", "sb_score", "classement"]


def game_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """game_id and the old and new content of every game that differs; null where there is no such game."""
    content = [c for c in old.columns if c != "game_id"]
    packed = lambda games, name: games.select("game_id", F.struct(*content).alias(name))
    return packed(old, "old").join(packed(new, "new"), "game_id", "full").filter(~F.col("old").eqNullSafe(F.col("new")))


def changed_standings(players: DataFrame, old: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """Players whose points, tie-break or rank differ between the standings over the old and the new games.

    Only tournaments with a changed game can differ, so only their games are
    counted again. ``changes`` should be a stored table.
    """
    touched = changes.select(F.explode(F.array("old.tournament_id", "new.tournament_id")).alias("tournament_id")).filter("tournament_id is not null").distinct()

    def standings(games: DataFrame, prefix: str) -> DataFrame:
        found = tournament_standings(players, appearances(games.join(touched, "tournament_id", "left_semi")))
        return found.select("tournament_id", "player_id", *[F.col(c).alias(f"{prefix}_{c}") for c in _PLACE])

    same = F.lit(True)
    for c in _PLACE:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return standings(old, "old").join(standings(new, "new"), ["tournament_id", "player_id"], "full").filter(~same)
