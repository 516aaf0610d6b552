"""Named views over the loaded tables, for analysts who prefer SQL.

The five tables are registered under their own names and the standing
analyses under stable ``v_*`` names; the views are lazy, so a query on one
of them plans only what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.appearances import appearances
from rookery.plans import games as g
from rookery.plans import history as h
from rookery.plans import leaderboards as lb
from rookery.plans import stats as st

VIEW_NAMES = [
    "v_top_blitz", "v_top_rapid", "v_country_avg", "v_player_score", "v_perf_tournament",
    "v_rankings_latest", "v_rating_diff", "v_rank_diff", "v_tournament_standings",
    "v_h2h_summary", "v_yearly_progress", "v_country_top", "v_recent_form", "v_age_bucket",
]


def analysis_views(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    players, rankings, games = tables["players"], tables["rankings"], tables["games"]
    apps = appearances(games)
    return {
        "v_top_blitz": players.filter(F.col("elo_blitz").isNotNull())
                              .select("player_id", "name", "elo_blitz"),
        "v_top_rapid": players.filter(F.col("elo_rapid").isNotNull())
                              .select("player_id", "name", "elo_rapid"),
        "v_country_avg": st.country_average(players),
        "v_player_score": g.player_score(players, apps),
        "v_perf_tournament": g.tournament_performance(players, apps),
        "v_rankings_latest": h.latest_rankings(rankings),
        "v_rating_diff": h.rating_diff(rankings, players),
        "v_rank_diff": h.rank_diff(rankings, players),
        "v_tournament_standings": g.tournament_standings(players, apps),
        "v_h2h_summary": g.head_to_head(games).drop("_games"),
        "v_yearly_progress": h.yearly_progress(rankings),
        "v_country_top": lb.country_top(players),
        "v_recent_form": g.recent_form(apps),
        "v_age_bucket": st.age_buckets(players, as_of),
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame], as_of) -> list[str]:
    """Register the tables and the 14 analyses as temporary views; return their names."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, df in analysis_views(tables, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
