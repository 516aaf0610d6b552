"""Plan shapes: no nested-loop or cartesian joins, and pruned scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rookery import jobs
from rookery.operators.materialize import materialize
from rookery.plans.integrity import games_outside_dates


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["tournament_standings", "player_score", "tournament_performance",
                                  "recent_form", "head_to_head", "player_profile", "rating_diff",
                                  "validate_game_registrations", "load_rankings"])
def test_no_nested_loop_join(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_columns_are_pruned_at_the_scan(spark, data_root, capsys):
    plan = _plan(jobs.result_distribution(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "ReadSchema" in plan
    scan_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan_lines and all("pgn" not in line for line in scan_lines)


def test_a_tournament_with_a_third_of_the_games_is_split(spark):
    games = materialize(spark.range(60_000).select(
        F.col("id").alias("game_id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000).alias("tournament_id"),
        F.lit("2025-03-02").cast("date").alias("game_date"), F.md5(F.col("id").cast("string")).alias("pgn")))
    tournaments = materialize(spark.range(5000).select(
        F.col("id").alias("tournament_id"), F.lit("2025-03-03").cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date")))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        outside = games_outside_dates(games.repartition(8), tournaments)
        assert len(outside.collect()) == 60_000
        assert "skew=true" in outside._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
