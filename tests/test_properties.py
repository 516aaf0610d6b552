"""Invariants of the game analyses on the larger sample."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rookery import jobs


def _two_sided(spark, data_root):
    apps = jobs.appearances(spark, os.path.join(data_root, "sf0.01"))
    return apps.filter(F.col("opponent_id").isNotNull())


def test_total_wins_equal_total_losses(spark, data_root):
    row = _two_sided(spark, data_root).agg(F.count_if(F.col("outcome") == "W").alias("w"),
                                           F.count_if(F.col("outcome") == "L").alias("l")).first()
    assert row.w == row.l > 0


def test_points_of_both_sides_add_up_to_finished_games(spark, data_root):
    points = F.when(F.col("outcome") == "W", 1.0).when(F.col("outcome") == "D", 0.5).otherwise(0.0)
    total = _two_sided(spark, data_root).agg(F.sum(points)).first()[0]
    games = jobs.games_table(spark, os.path.join(data_root, "sf0.01"))
    finished = games.filter((F.col("white_id") != F.col("black_id"))
                            & F.col("result").isin("1-0", "0-1", "1/2-1/2")).count()
    assert total == finished
