"""Game outcome model: probabilities of a white win, a draw and a black win.

A multinomial logistic regression (Spark ML) learns from the two players'
standard ratings, which side is white and the time control. It is trained
on games before a date and scores the games from that date on; the fitted
pipeline is saved so later batches can be scored without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import BLACK_WIN, DRAW, VALID_RESULTS, WHITE_WIN, as_date

#: Steps of the optimiser; a fit takes about 20.
MOST_STEPS = 100
FEATURES = ["diff", "abs_diff", "diff_sq", "level", "level_sq"]


def eligible_games(games: DataFrame, players: DataFrame) -> DataFrame:
    """Games between two different rated players with a valid result, with model features."""
    rated = players.filter(F.col("rating").isNotNull()).select("player_id", "rating")
    white = rated.select(F.col("player_id").alias("white_id"), F.col("rating").alias("white_rating"))
    black = rated.select(F.col("player_id").alias("black_id"), F.col("rating").alias("black_rating"))
    valid = games.filter((F.col("white_id") != F.col("black_id"))
                         & F.col("result").isin(*VALID_RESULTS))
    joined = valid.join(white, "white_id").join(black, "black_id")
    diff = (F.col("white_rating") - F.col("black_rating")) / 400.0
    level = (F.col("white_rating") + F.col("black_rating") - 4000) / 800.0
    label = (F.when(F.col("result") == WHITE_WIN, 0.0).when(F.col("result") == DRAW, 1.0)
             .when(F.col("result") == BLACK_WIN, 2.0))
    return joined.select(
        "game_id", "game_date", "result", label.alias("label"),
        F.coalesce(F.lower(F.trim("time_control")), F.lit("unknown")).alias("control"),
        diff.alias("diff"), F.abs(diff).alias("abs_diff"), (diff * diff).alias("diff_sq"),
        level.alias("level"), (level * level).alias("level_sq"))


def outcome_pipeline(reg: float = 1e-4, most_steps: int = MOST_STEPS) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="control", outputCol="control_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["control_idx"], outputCols=["control_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["control_vec"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=reg, maxIter=most_steps, tol=1e-7,
                           labelCol="label"),
    ])


def fit_outcome_model(train: DataFrame, most_steps: int = MOST_STEPS) -> PipelineModel:
    """The fitted model; raises ArithmeticError if the fit is not finished after ``most_steps`` steps."""
    model = outcome_pipeline(most_steps=most_steps).fit(train)
    if model.stages[-1].summary.totalIterations >= most_steps:
        raise ArithmeticError(f"The outcome model is not fitted after {most_steps} steps; allow more.")
    return model


def score_games(model: PipelineModel, games: DataFrame) -> DataFrame:
    """game_id, p_white, p_draw, p_black from a fitted model."""
    probs = vector_to_array(F.col("probability"))
    return model.transform(games).select(
        "game_id", probs[0].alias("p_white"), probs[1].alias("p_draw"), probs[2].alias("p_black"))


def outcome_model(games: DataFrame, players: DataFrame, split_date,
                  model_path: str | None = None) -> DataFrame:
    """Train on eligible games before ``split_date``; score the eligible games from it on."""
    features = eligible_games(games, players)
    cut = F.lit(as_date(split_date))
    # The fit passes over the training rows many times; keep them in memory
    # (a lost block is recomputed from the feeds).
    train = features.filter(F.col("game_date") < cut).cache()
    model = fit_outcome_model(train)
    train.unpersist()
    if model_path:
        model.write().save(model_path)
    return score_games(model, features.filter(F.col("game_date") >= cut))
