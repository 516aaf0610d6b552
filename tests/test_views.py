"""The registered views answer SQL with the same rows as the jobs."""

from __future__ import annotations

import os

from compare import rows
from rookery import jobs
from rookery.plans.views import VIEW_NAMES


def test_views_match_jobs(spark, data_root):
    feed = os.path.join(data_root, "odd")
    names = {r.view_name for r in jobs.register_views(spark, feed).collect()}
    assert set(VIEW_NAMES) <= names
    assert rows(spark.sql("SELECT * FROM v_tournament_standings").collect()) == rows(
        jobs.tournament_standings(spark, feed).collect())
    assert rows(spark.sql("SELECT * FROM v_h2h_summary").collect()) == rows(
        jobs.head_to_head(spark, feed).collect())
    top = spark.sql("SELECT player_id, name, elo_blitz FROM v_top_blitz "
                    "ORDER BY elo_blitz DESC, player_id LIMIT 10")
    assert rows(top.collect()) == rows(jobs.top_blitz(spark, feed).collect())
    assert spark.table("players").count() == jobs.load_players(spark, feed).count()
