"""Population statistics of players and games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import age_in_year
from rookery.operators.ranking import lower_count_for
from rookery.operators.topk import top_k


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: its name, filled values, different values and their total length as text.

    Equal values are counted before the shuffle, so a frequent one is no hot key.
    """
    names = ", ".join(f"'{name}'" for name in table.columns)
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
                                             for name in table.columns])).alias("cell")).select("cell.*")
    values = cells.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"),
                                              F.sum(F.col("n") * F.length("value")).alias("characters"))
    return table.sparkSession.sql(f"SELECT explode(array({names})) AS column_name").join(found, "column_name", "left").fillna(0)


def title_counts(players: DataFrame) -> DataFrame:
    """Players per exact title value; null titles form their own group."""
    return (players.groupBy("title").agg(F.count(F.lit(1)).alias("nb"))
            .orderBy(F.col("nb").desc(), F.col("title").asc_nulls_first()))


def average_age(players: DataFrame, as_of) -> DataFrame:
    """Exactly one row: mean age over players with a known birth year."""
    return players.agg(F.avg(age_in_year("birth_year", as_of).cast("double")).alias("age_moyen"))


def result_distribution(games: DataFrame) -> DataFrame:
    """Games per exact result token; null results form their own group."""
    return games.groupBy("result").agg(F.count(F.lit(1)).alias("nb"))


def country_average(players: DataFrame) -> DataFrame:
    """Mean standard rating per country, leaving out null and '' countries."""
    return (players.filter(F.col("country") != "")
            .groupBy("country").agg(F.avg("rating").alias("elo_moyen")))


def strong_countries(players: DataFrame, min_avg: float = 2400) -> DataFrame:
    """Countries whose mean rating is at least ``min_avg``, strongest first."""
    return (country_average(players).filter(F.col("elo_moyen") >= F.lit(min_avg))
            .orderBy(F.col("elo_moyen").desc(), "country"))


def rating_percentile(players: DataFrame, k: int = 20) -> DataFrame:
    """Percentile of the k top-rated players within all players.

    percentile = players rated strictly lower / (n - 1), 0 when n = 1; null
    ratings are lowest and equal. Only the k chosen rows look up their value
    in the rating histogram, so no window ever spans the player table.
    """
    best = top_k(players.select("player_id", "name", "rating"), k,
                 [F.col("rating").desc_nulls_last(), F.col("player_id").asc()])
    n = players.agg(F.count(F.lit(1))).scalar()
    with_lower = lower_count_for(best, players.select("rating"), "rating", "_lower")
    percentile = F.when(n <= 1, F.lit(0.0)).otherwise(F.col("_lower") / (n - 1))
    return with_lower.select("player_id", "name", "rating",
                             percentile.cast("double").alias("percentile"))


def age_buckets(players: DataFrame, as_of, width: int = 10) -> DataFrame:
    """Players per age band: age divided by ``width``, truncated toward zero, times ``width``."""
    age = age_in_year("birth_year", as_of)
    band = (F.when(age >= 0, F.floor(age / width)).otherwise(F.ceil(age / width)) * width).cast("int")
    return (players.filter(F.col("birth_year").isNotNull())
            .groupBy(band.alias("tranche")).agg(F.count(F.lit(1)).alias("nb"))
            .orderBy("tranche"))


TITLE_COUNTS_SQL = "SELECT title, COUNT(*) AS nb FROM players GROUP BY title"

AVERAGE_AGE_SQL = """
SELECT AVG(CAST(2025 - birth_year AS DOUBLE)) AS age_moyen FROM players WHERE birth_year IS NOT NULL
"""

RESULT_DISTRIBUTION_SQL = "SELECT result, COUNT(*) AS nb FROM games GROUP BY result"

COUNTRY_AVERAGE_SQL = """
SELECT country, AVG(rating) AS elo_moyen FROM players WHERE country <> '' GROUP BY country
"""

STRONG_COUNTRIES_SQL = (
    "SELECT * FROM (" + COUNTRY_AVERAGE_SQL + ") WHERE elo_moyen >= 2400")

RATING_PERCENTILE_SQL = """
SELECT player_id, name, rating,
  CASE WHEN (SELECT COUNT(*) FROM players) <= 1 THEN 0.0
       ELSE CAST((SELECT COUNT(*) FROM players q
                  WHERE (p.rating IS NOT NULL AND q.rating IS NULL) OR q.rating < p.rating) AS DOUBLE)
            / ((SELECT COUNT(*) FROM players) - 1) END AS percentile
FROM players p ORDER BY rating DESC NULLS LAST, player_id LIMIT 20
"""

AGE_BUCKETS_SQL = """
SELECT CAST(trunc((2025 - birth_year) / 10) * 10 AS INTEGER) AS tranche, COUNT(*) AS nb
FROM players WHERE birth_year IS NOT NULL GROUP BY 1
"""
