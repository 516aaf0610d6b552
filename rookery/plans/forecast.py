"""Forecast of standard ratings half a year ahead, learned from how ratings moved before."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import as_date
from rookery.operators.materialize import materialize
from rookery.plans.game_ratings import rating_histories

#: The first list that a forecast may not see, and the list that it is for, are so many months apart.
MONTHS_AHEAD = 5
FEATURES = ["age", "last_rating", "half_year_gain", "months_unlisted"]


def rating_courses(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    """player_id, birth_year and the (list_date, rating) entries of each player with a standard rating."""
    return (rating_histories(rating_lists, players).filter(F.size("elo_standard") > 0)
            .select("player_id", F.col("elo_standard").alias("course")).join(players.select("player_id", "birth_year"), "player_id"))


def _known_before(courses: DataFrame, first_unseen: Column) -> DataFrame:
    """What the lists before ``first_unseen`` say about each player who is in one of them."""
    newest = lambda until: F.array_max(F.filter("course", until))
    seen = courses.withColumn("first_unseen", first_unseen)
    seen = seen.withColumn("last", newest(lambda entry: entry["list_date"] < F.col("first_unseen"))).filter("last is not null")
    earlier = newest(lambda entry: entry["list_date"] <= F.add_months("last.list_date", -6))["rating"]
    return seen.select(
        "player_id", "course", "first_unseen", F.col("last.rating").alias("last_rating"),
        # An unknown age is a case of its own.
        F.coalesce(F.year("first_unseen") - F.col("birth_year"), F.lit(-1)).alias("age"),
        F.coalesce(F.col("last.rating") - earlier, F.lit(0)).alias("half_year_gain"),
        F.months_between("first_unseen", "last.list_date").alias("months_unlisted"))


def fit_forecast(courses: DataFrame, cutoff) -> PipelineModel | None:
    """Learn six-month changes from all lists before ``cutoff``; None if no player was listed that far apart."""
    first = courses.agg(F.min(F.array_min("course")["list_date"])).first()[0]
    if first is None:
        return None
    day = F.lit(as_date(cutoff))
    # The list forecast from each of these months lies before the cutoff, too.
    latest = F.add_months(day, -MONTHS_AHEAD - 1)
    months = F.when(F.lit(first) < latest, F.sequence(F.add_months(F.lit(first), 1), latest, F.expr("interval 1 month")))
    known = _known_before(courses.withColumn("_month", F.explode(months)), F.col("_month"))
    target = F.filter("course", lambda entry: entry["list_date"] == F.add_months("first_unseen", MONTHS_AHEAD))
    change = F.try_element_at(target, F.lit(1))["rating"] - F.col("last_rating")
    train = materialize(known.select(*FEATURES, change.cast("double").alias("change")).filter("change is not null"))
    if train.isEmpty():
        return None
    trees = GBTRegressor(labelCol="change", maxDepth=3, maxIter=10, stepSize=0.3, minInstancesPerNode=20, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(train)


def rating_forecast(courses: DataFrame, cutoff, model: PipelineModel | None) -> DataFrame:
    """Each player's last rating before ``cutoff`` and the one expected five months after it; without a model they are equal."""
    known = _known_before(courses, F.lit(as_date(cutoff)))
    if model is None:
        return known.select("player_id", "last_rating", F.col("last_rating").cast("double").alias("forecast"))
    return model.transform(known).select("player_id", "last_rating", (F.col("last_rating") + F.col("prediction")).alias("forecast"))
