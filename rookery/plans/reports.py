"""One-row-per-entity summary reports for players, tournaments and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import DRAW, age_in_year, period_index
from rookery.plans.games import RECENT_FORM_SQL, recent_form, tournament_standings
from rookery.plans.integrity import validate_game_registrations
from rookery.plans.leaderboards import COUNTRY_TOP_SQL, country_top


def player_profile(players: DataFrame, rankings: DataFrame, appearances: DataFrame) -> DataFrame:
    """Record, activity, latest rating month and recent form of every player."""
    per_tournament = appearances.groupBy("player_id", "tournament_id").agg(
        F.count(F.lit(1)).alias("_g"),
        F.count_if(F.col("outcome") == "W").alias("_w"),
        F.count_if(F.col("outcome") == "D").alias("_d"),
        F.count_if(F.col("outcome") == "L").alias("_l"))
    activity = per_tournament.groupBy("player_id").agg(
        F.sum("_g").alias("games"), F.count(F.lit(1)).alias("tournaments"),
        F.sum("_w").alias("wins"), F.sum("_d").alias("draws"), F.sum("_l").alias("losses"))
    latest = rankings.groupBy("player_id").agg(
        F.max(period_index("year", "month")).alias("_latest"))
    form = recent_form(appearances)
    counts = ["games", "tournaments", "wins", "draws", "losses"]
    latest_year = F.floor((F.col("_latest") - 1) / 12).cast("int")
    return (players.select("player_id", "name", "country", "rating")
            .join(activity, "player_id", "left")
            .join(latest, "player_id", "left")
            .join(form, "player_id", "left")
            .select("player_id", "name", "country", "rating",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    latest_year.alias("latest_year"),
                    (F.col("_latest") - latest_year * 12).cast("int").alias("latest_month"),
                    "last5_results"))


def tournament_report(tournaments: DataFrame, games: DataFrame, appearances: DataFrame,
                      players: DataFrame, registrations: DataFrame) -> DataFrame:
    """Size, draw rate, winner and integrity counts of every tournament."""
    # Counted by day first: a tournament with a large share of the games then has one row for each day.
    days = games.groupBy("tournament_id", "game_date").agg(
        F.count(F.lit(1)).alias("_games"), F.count_if(F.col("result") == DRAW).alias("_draws"))
    outside = (F.col("game_date") < F.col("start_date")) | (F.col("game_date") > F.col("end_date"))
    game_counts = (days.join(tournaments.select("tournament_id", "start_date", "end_date"), "tournament_id")
                   .groupBy("tournament_id").agg(F.sum("_games").alias("games"), F.sum("_draws").alias("_draws"),
                                                 F.sum(F.when(outside, F.col("_games"))).alias("outside_dates")))
    player_counts = (appearances.select("tournament_id", "player_id").dropDuplicates()
                     .groupBy("tournament_id").agg(F.count(F.lit(1)).alias("players")))
    winners = (tournament_standings(players, appearances).filter(F.col("classement") == 1)
               .groupBy("tournament_id").agg(F.min("player_id").alias("winner_id")))
    unregistered = validate_game_registrations(games, registrations).groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("unregistered"))
    report = (tournaments.select("tournament_id", "name")
              .join(game_counts, "tournament_id", "left")
              .join(player_counts, "tournament_id", "left")
              .join(winners, "tournament_id", "left")
              .join(unregistered, "tournament_id", "left"))
    zero = F.lit(0)
    return report.select(
        "tournament_id", "name",
        F.coalesce("games", zero).cast("long").alias("games"),
        F.coalesce("players", zero).cast("long").alias("players"),
        F.when(F.col("games") > 0, F.col("_draws") / F.col("games")).cast("double").alias("draw_rate"),
        "winner_id",
        F.coalesce("outside_dates", zero).cast("long").alias("outside_dates"),
        F.coalesce("unregistered", zero).cast("long").alias("unregistered"))


def country_report(players: DataFrame, federations: DataFrame, as_of) -> DataFrame:
    """Federation, size, level, titled players, juniors and leader of every country."""
    national = players.filter(F.col("country") != "")
    junior = F.col("birth_year").isNotNull() & (age_in_year("birth_year", as_of) < 20)
    stats = national.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"), F.avg("rating").alias("elo_moyen"),
        F.count_if(F.col("title").isNotNull()).alias("titled"),
        F.count_if(junior).alias("juniors"))
    leaders = country_top(national).select("country", F.col("player_id").alias("top_player_id"))
    feds = federations.select(F.col("code").alias("country"), F.col("name").alias("federation"),
                              "zone")
    return (stats.join(feds, "country", "left").join(leaders, "country", "left")
            .select("country", "federation", "zone", F.col("players").cast("long"),
                    F.col("elo_moyen").cast("double"), F.col("titled").cast("long"),
                    F.col("juniors").cast("long"), "top_player_id"))


PLAYER_PROFILE_BODY_SQL = """
SELECT p.player_id, p.name, p.country, p.rating,
  (SELECT COUNT(*) FROM appearances a WHERE a.player_id = p.player_id) AS games,
  (SELECT COUNT(DISTINCT tournament_id) FROM appearances a WHERE a.player_id = p.player_id) AS tournaments,
  (SELECT COUNT(*) FROM appearances a WHERE a.player_id = p.player_id AND outcome = 'W') AS wins,
  (SELECT COUNT(*) FROM appearances a WHERE a.player_id = p.player_id AND outcome = 'D') AS draws,
  (SELECT COUNT(*) FROM appearances a WHERE a.player_id = p.player_id AND outcome = 'L') AS losses,
  (SELECT year FROM rankings r WHERE r.player_id = p.player_id ORDER BY year DESC, month DESC LIMIT 1)
    AS latest_year,
  (SELECT month FROM rankings r WHERE r.player_id = p.player_id ORDER BY year DESC, month DESC LIMIT 1)
    AS latest_month,
  f.last5_results
FROM players p LEFT JOIN ({recent_form}) f ON f.player_id = p.player_id
"""

COUNTRY_REPORT_BODY_SQL = """
SELECT p.country, f.name AS federation, f.zone, COUNT(*) AS players, AVG(p.rating) AS elo_moyen,
  COUNT(p.title) AS titled,
  COUNT(*) FILTER (WHERE p.birth_year IS NOT NULL AND 2025 - p.birth_year < 20) AS juniors,
  (SELECT c.player_id FROM ({country_top}) c WHERE c.country = p.country) AS top_player_id
FROM players p LEFT JOIN federations f ON f.code = p.country
WHERE p.country <> '' GROUP BY p.country, f.name, f.zone
"""

PLAYER_PROFILE_SQL = PLAYER_PROFILE_BODY_SQL.format(recent_form=RECENT_FORM_SQL)

COUNTRY_REPORT_SQL = COUNTRY_REPORT_BODY_SQL.format(country_top=COUNTRY_TOP_SQL)
