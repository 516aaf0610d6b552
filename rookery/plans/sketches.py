"""Distinct counts and quantiles, estimated where a sketch pays off.

The Greenwald-Khanna quantile summary (``percentile_approx``) is built per
partition and merged, so a country holding most of the rows never funnels its
values into one task. Distinct players are counted exactly: a sketch precise
enough holds many thousand registers per group, which costs more than
deduplicating pairs map-side and counting them with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_opponents(appearances: DataFrame) -> DataFrame:
    """Number of different opponents per player (counted exactly; see the module note)."""
    return (appearances.filter(F.col("opponent_id").isNotNull())
            .select("player_id", "opponent_id").dropDuplicates()
            .groupBy("player_id")
            .agg(F.count(F.lit(1)).cast("double").alias("opponents_est")))


def approx_monthly_active(appearances: DataFrame) -> DataFrame:
    """Number of distinct active players per calendar month of play (counted exactly; see the module note)."""
    return (appearances.filter(F.col("game_date").isNotNull())
            .select(F.year("game_date").alias("year"), F.month("game_date").alias("month"), "player_id").dropDuplicates()
            .groupBy("year", "month").agg(F.count(F.lit(1)).cast("double").alias("active_est")))


def approx_rating_quantiles(players: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per country (each quartile is a rating that occurs)."""
    rated = players.filter(F.col("rating").isNotNull() & (F.col("country") != ""))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (rated.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"), F.col("_q")[2].cast("int").alias("q75")))


DISTINCT_OPPONENTS_SQL = """
SELECT player_id, CAST(COUNT(DISTINCT opponent_id) AS DOUBLE) AS opponents_est
FROM appearances WHERE opponent_id IS NOT NULL GROUP BY player_id
"""
