"""Monthly rating lists computed from the games themselves, one list per time control.

Months follow one another, since a month's games use the ratings held before
it. Inside a month everything is one join and one aggregation. Results are
first summed per pairing, so a player with a large share of the games brings
one row per opponent and month into the joins. The monthly joins are merge
joins: broadcasting the ratings would gather all of them on Spark's driver
several times for each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import period_index, white_score
from rookery.operators.materialize import discard, materialize
from rookery.sources.tables import write_table

START_RATING = 1500
K_FACTOR = 20
#: The column of the players table that each list starts from and updates.
LISTS = {"classique": "rating", "rapide": "elo_rapid", "blitz": "elo_blitz"}


def rated_pairings(games: DataFrame) -> DataFrame:
    """Per list, month, player and opponent: the number of rated games and the player's points in them."""
    control = F.lower(F.trim("time_control"))
    score = white_score("result")
    sides = [F.struct(F.col(own).alias("player_id"), F.col(other).alias("opponent_id"), points.alias("points"))
             for own, other, points in (("white_id", "black_id", score), ("black_id", "white_id", 1 - score))]
    return (games.filter(control.isin(*LISTS) & score.isNotNull() & (F.col("white_id") != F.col("black_id")))
            .select(control.alias("time_control"), period_index(F.year("game_date"), F.month("game_date")).alias("period"),
                    F.inline(F.array(*sides)))
            .groupBy("time_control", "period", "player_id", "opponent_id")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("points").alias("points")))


def _first_ratings(pairings: DataFrame, players: DataFrame) -> DataFrame:
    """time_control, player_id and rating of everyone who plays rated games."""
    listed = players.select("player_id", F.explode(F.create_map(
        *[c for name, column in LISTS.items() for c in (F.lit(name), F.col(column))])).alias("time_control", "listed"))
    return (pairings.select("time_control", "player_id").distinct().join(listed, ["time_control", "player_id"], "left")
            .select("time_control", "player_id", F.coalesce("listed", F.lit(START_RATING)).cast("double").alias("rating")))


def _rate_month(pairings: DataFrame, ratings: DataFrame) -> DataFrame:
    own = ratings.withColumnRenamed("rating", "old_rating").hint("merge")
    opponents = ratings.select("time_control", F.col("player_id").alias("opponent_id"), F.col("rating").alias("opponent_rating")).hint("merge")
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opponent_rating") - F.col("old_rating")) / 400))
    return (pairings.join(own, ["time_control", "player_id"]).join(opponents, ["time_control", "opponent_id"])
            .groupBy("time_control", "player_id", "old_rating")
            .agg(F.sum("games").alias("games"), F.sum(F.col("points") - F.col("games") * expected).alias("_gain"))
            .select("time_control", "player_id", "games", "old_rating", (F.col("old_rating") + K_FACTOR * F.col("_gain")).alias("new_rating")))


def _carried_over(ratings: DataFrame, rated: DataFrame) -> DataFrame:
    """All ratings after a month, of which ``rated`` holds the new ones."""
    changed = rated.select("time_control", "player_id", "new_rating").hint("merge")
    return ratings.join(changed, ["time_control", "player_id"], "left").select(
        "time_control", "player_id", F.coalesce("new_rating", "rating").alias("rating"))


def rate_months(games: DataFrame, players: DataFrame, history: str) -> tuple[DataFrame, DataFrame]:
    """(rating history, newest ratings) after all months with a rated game.

    Each month's ratings are added to the Parquet table at ``history``, which
    must not exist yet: time_control, player_id, year, month, games,
    old_rating and new_rating. A rated game has two different known ids, one
    of the three time controls and a final result.
    """
    spark = games.sparkSession
    pairings = materialize(rated_pairings(games), ["period"])
    ratings = materialize(_first_ratings(pairings, players))
    months = [r.period for r in pairings.select("period").distinct().orderBy("period").collect()]  # calendar months
    schema = "time_control string, player_id long, games long, old_rating double, new_rating double, period int"
    if not months:
        return _by_month(spark.createDataFrame([], schema)), ratings
    for period in months:
        folder = f"{history}/period={period}"
        write_table(_rate_month(pairings.filter(F.col("period") == period), ratings), folder)
        previous, ratings = ratings, materialize(_carried_over(ratings, spark.read.parquet(folder)))
        discard(previous)
    discard(pairings)
    return _by_month(spark.read.schema(schema).parquet(history)), ratings


def _by_month(history: DataFrame) -> DataFrame:
    month = (F.col("period") - 1) % 12 + 1
    return history.select("time_control", "player_id", F.expr("int((period - 1) div 12)").alias("year"), month.cast("int").alias("month"),
                          "games", "old_rating", "new_rating")


def with_newest_ratings(players: DataFrame, ratings: DataFrame) -> DataFrame:
    """Players with their newest computed ratings, as whole numbers like all ratings of that table."""
    newest = ratings.groupBy("player_id").pivot("time_control", list(LISTS)).agg(F.first("rating"))
    joined = players.join(newest, "player_id", "left")
    return joined.select(*[F.coalesce(F.round(name).cast("int"), column).alias(column) if name else F.col(column)
                           for column in players.columns
                           for name in [next((n for n, c in LISTS.items() if c == column), None)]])
