"""Ratings in force when games were played, and what they say about results.

Each player's published ratings become one short list per kind of rating, with
one entry per list date. A game looks its two players' lists up by id and takes
the newest entry that is not later than the game. So a player with a large
share of the games costs one list, and no window holds all of their games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import VALID_RESULTS, parse_rating_text, white_score

#: The kind of rating that counts at each time control.
RATING_KINDS = {"classique": "elo_standard", "rapide": "elo_rapid", "blitz": "elo_blitz"}
#: Performances that earn a title, best first, and whether only women earn it.
NORM_LEVELS = [("GM", 2600, False), ("IM", 2450, False), ("WGM", 2400, True), ("WIM", 2250, True)]
NORM_GAMES = 9
#: Rating points that a perfect or an empty score counts for at most.
LARGEST_DIFFERENCE = 800


def plain_time_control(column: Column | str) -> Column:
    """A time control without surrounding blanks, in lower case."""
    return F.lower(F.trim(column))


def rating_histories(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    """Per known player and kind of rating, its (list_date, rating) entries; of several on one date the last received counts."""
    ratings = {"elo_standard": F.col("elo_standard"), "elo_rapid": parse_rating_text("elo_rapid"), "elo_blitz": parse_rating_text("elo_blitz")}
    last = [F.max(F.when(rating.isNotNull(), F.struct("received_at", "line_id", rating.alias("rating"))))["rating"].alias(kind)
            for kind, rating in ratings.items()]
    entries = [F.collect_list(F.when(F.col(kind).isNotNull(), F.struct("list_date", F.col(kind).alias("rating")))).alias(kind) for kind in ratings]
    known = rating_lists.join(players.select("player_id"), "player_id", "left_semi")
    return known.groupBy("player_id", "list_date").agg(*last).groupBy("player_id").agg(*entries)


def with_ratings(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Games with white_rating and black_rating, null where no rating was in force.

    ``histories`` should be a stored table, so that Spark can split the joins
    where one player has a large share of the games.
    """
    control = plain_time_control("time_control")
    for side in ("white", "black"):
        lists = histories.select(F.col("player_id").alias(f"{side}_id"), *[F.col(kind).alias(f"_{kind}") for kind in RATING_KINDS.values()])
        own = F.coalesce(*[F.when(control == name, F.col(f"_{kind}")) for name, kind in RATING_KINDS.items()])
        in_force = F.array_max(F.filter(own, lambda entry: entry["list_date"] <= F.col("game_date")))["rating"]
        games = games.join(lists, f"{side}_id", "left").withColumn(f"{side}_rating", in_force).drop(*lists.columns[1:])
    return games


def rating_at_game(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Both players' ratings on the day of each game, of the kind that its time control asks for.

    Lists that arrived late or were corrected count; later lists never do.
    """
    needed = games.select("game_id", "white_id", "black_id", "game_date", "time_control")
    return with_ratings(needed, histories).select("game_id", "white_id", "white_rating", "black_id", "black_rating")


def _sides(games: DataFrame) -> DataFrame:
    """Finished games of different players from either side: own and opponent's rating, and own score."""
    score = white_score("result")
    side = lambda own, other, points: F.struct(F.col(f"{own}_id").alias("player_id"), F.col(f"{own}_rating").alias("own"),
                                               F.col(f"{other}_rating").alias("opponent"), points.alias("score"))
    return games.filter(F.col("result").isin(*VALID_RESULTS) & (F.col("white_id") != F.col("black_id"))).select(
        "tournament_id", F.inline(F.array(side("white", "black", score), side("black", "white", 1 - score))))


def _needed(games: DataFrame) -> DataFrame:
    return games.select("tournament_id", "white_id", "black_id", "game_date", "time_control", "result")


def title_norms(games: DataFrame, histories: DataFrame, players: DataFrame) -> DataFrame:
    """Players who performed like a title holder over at least nine classical games of a tournament.

    The performance is the mean rating of the rated opponents plus the rating
    difference that the share of points stands for. Titles already held and
    the player's own rating do not matter.
    """
    classical = _needed(games).filter(plain_time_control("time_control") == "classique")
    totals = (_sides(with_ratings(classical, histories)).filter("opponent is not null").groupBy("tournament_id", "player_id")
              .agg(F.count(F.lit(1)).alias("games"), F.sum("score").alias("points"), F.avg("opponent").alias("level"))
              .filter(F.col("games") >= NORM_GAMES))
    share = F.col("points") / F.col("games")
    most = F.lit(float(LARGEST_DIFFERENCE))
    difference = F.when(share >= 1, most).when(share <= 0, -most).otherwise(F.greatest(-most, F.least(most, 400 * F.log10(share / (1 - share)))))
    woman = F.col("gender") == "F"
    title = F.coalesce(*[F.when((F.col("performance") >= least) & (woman if only_women else F.lit(True)), name) for name, least, only_women in NORM_LEVELS])
    return (totals.withColumn("performance", F.col("level") + difference).join(players.select("player_id", "gender"), "player_id")
            .select("tournament_id", "player_id", title.alias("title"), "games", "points", "performance").filter("title is not null"))


def fair_play_screen(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Each player's score in a tournament next to the score that the ratings predict.

    ``surprise`` is their difference in standard deviations. Games in which a
    player has no rating do not count.
    """
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opponent") - F.col("own")) / 400))
    totals = (_sides(with_ratings(_needed(games), histories)).filter("own is not null and opponent is not null")
              .select("tournament_id", "player_id", "score", expected.alias("expected")).groupBy("tournament_id", "player_id")
              .agg(F.count(F.lit(1)).alias("games"), F.sum("score").alias("score"), F.sum("expected").alias("expected"),
                   F.sqrt(F.sum(F.col("expected") * (1 - F.col("expected")))).alias("_deviation")))
    surprise = F.when(F.col("_deviation") > 0, (F.col("score") - F.col("expected")) / F.col("_deviation"))
    return totals.select("tournament_id", "player_id", "games", "score", "expected",
                         F.when(F.abs(surprise) < 1e-9, 0.0).otherwise(surprise).alias("surprise"))


# Reference SQL (DuckDB dialect): each game compares with every rating row of its players.
RATING_AT_GAME_SQL = """
SELECT g.game_id, g.white_id, arg_max(r.rating, (r.list_date, r.received_at, r.line_id)) FILTER (r.player_id = g.white_id) AS white_rating,
       g.black_id, arg_max(r.rating, (r.list_date, r.received_at, r.line_id)) FILTER (r.player_id = g.black_id) AS black_rating
FROM games g LEFT JOIN (
  SELECT player_id, list_date, received_at, line_id, 'classique' AS control, elo_standard AS rating FROM rating_lists
  UNION ALL SELECT player_id, list_date, received_at, line_id, 'rapide', CAST(trunc(TRY_CAST(trim(elo_rapid) AS DOUBLE)) AS INTEGER) FROM rating_lists
  UNION ALL SELECT player_id, list_date, received_at, line_id, 'blitz', CAST(trunc(TRY_CAST(trim(elo_blitz) AS DOUBLE)) AS INTEGER) FROM rating_lists
) r ON r.player_id IN (g.white_id, g.black_id) AND r.control = lower(trim(g.time_control)) AND r.list_date <= g.game_date
   AND r.rating IS NOT NULL AND r.player_id IN (SELECT player_id FROM players)
GROUP BY g.game_id, g.white_id, g.black_id
"""

_RATED_SIDES = "(" + " UNION ALL ".join(f"""
SELECT g.tournament_id, lower(trim(g.time_control)) AS control, r.{own}_id AS player_id, r.{own}_rating AS own, r.{other}_rating AS opponent,
       CASE g.result WHEN '{win}' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 ELSE 0.0 END AS score
FROM games g JOIN (""" + RATING_AT_GAME_SQL + f""") r ON r.game_id = g.game_id
WHERE g.result IN ('1-0', '0-1', '1/2-1/2') AND g.white_id <> g.black_id
""" for own, other, win in (("white", "black", "1-0"), ("black", "white", "0-1"))) + ")"

TITLE_NORMS_SQL = """
SELECT tournament_id, player_id,
  CASE WHEN performance >= 2600 THEN 'GM' WHEN performance >= 2450 THEN 'IM' WHEN performance >= 2400 THEN 'WGM' ELSE 'WIM' END AS title,
  games, points, performance
FROM (SELECT tournament_id, player_id, games, points, level + CASE WHEN points = games THEN 800 WHEN points = 0 THEN -800
        ELSE greatest(-800, least(800, 400 * log10(points / (games - points)))) END AS performance
      FROM (SELECT tournament_id, player_id, COUNT(*) AS games, CAST(SUM(score) AS DOUBLE) AS points, AVG(opponent) AS level
            FROM """ + _RATED_SIDES + """ WHERE control = 'classique' AND opponent IS NOT NULL GROUP BY ALL)
      WHERE games >= 9) JOIN players USING (player_id)
WHERE performance >= CASE WHEN gender = 'F' THEN 2250 ELSE 2450 END
"""

FAIR_PLAY_SCREEN_SQL = """
SELECT tournament_id, player_id, COUNT(*) AS games, CAST(SUM(score) AS DOUBLE) AS score, SUM(e) AS expected,
  CASE WHEN SUM(e * (1 - e)) > 0 THEN CASE WHEN abs(SUM(score) - SUM(e)) < 1e-9 * sqrt(SUM(e * (1 - e))) THEN 0
    ELSE (SUM(score) - SUM(e)) / sqrt(SUM(e * (1 - e))) END END AS surprise
FROM (SELECT *, 1 / (1 + pow(10.0, (opponent - own) / 400.0)) AS e FROM """ + _RATED_SIDES + """ WHERE own IS NOT NULL AND opponent IS NOT NULL)
GROUP BY tournament_id, player_id
"""
