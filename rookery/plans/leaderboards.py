"""Leaderboards: highest ratings overall, by gender, juniors, blitz, rapid and by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import age_in_year
from rookery.operators.topk import top_k

def best_first():
    """Rating descending with nulls last, ties by player id."""
    return [F.col("rating").desc_nulls_last(), F.col("player_id").asc()]


def top_players(players: DataFrame, k: int = 10) -> DataFrame:
    """The k highest standard ratings, nulls last, ties by player id."""
    return top_k(players.select("player_id", "name", "rating"), k, best_first())


def top_by_gender(players: DataFrame, gender: str, k: int = 10) -> DataFrame:
    """Top-k among players whose gender is exactly ``gender``."""
    return top_players(players.filter(F.col("gender") == F.lit(gender)), k)


def top_women(players: DataFrame, k: int = 10) -> DataFrame:
    return top_by_gender(players, "F", k)


def top_men(players: DataFrame, k: int = 10) -> DataFrame:
    return top_by_gender(players, "M", k)


def top_juniors(players: DataFrame, as_of, under: int = 20, k: int = 5) -> DataFrame:
    """Top-k of players whose age (as_of's year minus birth year) is below ``under``."""
    aged = players.filter(F.col("birth_year").isNotNull()).withColumn(
        "age", age_in_year("birth_year", as_of))
    return top_k(aged.filter(F.col("age") < under).select("player_id", "name", "rating", "age"),
                 k, best_first())


def top_blitz(players: DataFrame, k: int = 10) -> DataFrame:
    return top_k(players.filter(F.col("elo_blitz").isNotNull())
                 .select("player_id", "name", "elo_blitz"), k,
                 [F.col("elo_blitz").desc(), F.col("player_id").asc()])


def top_rapid(players: DataFrame, k: int = 10) -> DataFrame:
    return top_k(players.filter(F.col("elo_rapid").isNotNull())
                 .select("player_id", "name", "elo_rapid"), k,
                 [F.col("elo_rapid").desc(), F.col("player_id").asc()])


def country_top(players: DataFrame) -> DataFrame:
    """The best-rated player of each country value; null and '' are groups of their own.

    ``row_number() = 1`` runs as a partial group limit before the shuffle, so
    a country holding most players sends one row per map task.
    """
    w = Window.partitionBy("country").orderBy(*best_first())
    return (players.select("country", "player_id", "name", "rating")
            .withColumn("_pos", F.row_number().over(w))
            .filter(F.col("_pos") == 1).drop("_pos"))


def top_country_leaders(players: DataFrame, k: int = 20) -> DataFrame:
    return top_k(country_top(players), k, best_first())


TOP_PLAYERS_SQL = """
SELECT player_id, name, rating FROM players
ORDER BY rating DESC NULLS LAST, player_id LIMIT 10
"""

TOP_WOMEN_SQL = """
SELECT player_id, name, rating FROM players WHERE gender = 'F'
ORDER BY rating DESC NULLS LAST, player_id LIMIT 10
"""

TOP_MEN_SQL = """
SELECT player_id, name, rating FROM players WHERE gender = 'M'
ORDER BY rating DESC NULLS LAST, player_id LIMIT 10
"""

TOP_JUNIORS_SQL = """
SELECT player_id, name, rating, CAST(2025 - birth_year AS INTEGER) AS age FROM players
WHERE birth_year IS NOT NULL AND 2025 - birth_year < 20
ORDER BY rating DESC NULLS LAST, player_id LIMIT 5
"""

TOP_BLITZ_SQL = """
SELECT player_id, name, elo_blitz FROM players WHERE elo_blitz IS NOT NULL
ORDER BY elo_blitz DESC, player_id LIMIT 10
"""

TOP_RAPID_SQL = """
SELECT player_id, name, elo_rapid FROM players WHERE elo_rapid IS NOT NULL
ORDER BY elo_rapid DESC, player_id LIMIT 10
"""

COUNTRY_TOP_SQL = """
SELECT p.country, p.player_id, p.name, p.rating FROM players p
WHERE NOT EXISTS (
  SELECT 1 FROM players q
  WHERE q.country IS NOT DISTINCT FROM p.country
    AND (COALESCE(q.rating, -2147483648) > COALESCE(p.rating, -2147483648)
         OR (q.rating IS NOT DISTINCT FROM p.rating AND q.player_id < p.player_id)
         OR (q.rating IS NOT NULL AND p.rating IS NULL)))
"""

TOP_COUNTRY_LEADERS_SQL = (
    "SELECT * FROM (" + COUNTRY_TOP_SQL + ") ORDER BY rating DESC NULLS LAST, player_id LIMIT 20")
