"""Who plays, how much, how long and how well in a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import period_index
from rookery.plans.game_ratings import plain_time_control

UNKNOWN = "unknown"


def unbeaten_runs(appearances: DataFrame) -> DataFrame:
    """Each player's longest run of games without a loss, the earliest of equally long ones.

    A run is known by the losses before it. They are counted per day first
    and added up over a player's days, so that a player with a large share of
    all games is spread over as many groups as they have days of play.
    """
    finished = appearances.filter("outcome is not null").select("player_id", "game_date", "game_id", "outcome")
    lost = F.count_if(F.col("outcome") == "L")
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = finished.groupBy("player_id", "game_date").agg(lost.alias("_lost"))
    days = days.select("player_id", "game_date", F.coalesce(F.sum("_lost").over(earlier("player_id").orderBy("game_date")), F.lit(0)).alias("_before"),
                       F.sum("_lost").over(Window.partitionBy("player_id")).alias("_losses"))
    same_day = F.coalesce(lost.over(earlier("player_id", "game_date").orderBy("game_id")), F.lit(0))
    runs = (finished.withColumn("_same_day", same_day).filter("outcome != 'L'").join(days, ["player_id", "game_date"])
            .groupBy("player_id", (F.col("_before") + F.col("_same_day")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("outcome") == "W").alias("wins"),
                 F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"), F.max("_losses").alias("_losses")))
    longest = F.max(F.struct("games", (-F.col("_run")).alias("_run"), "wins", "first_date", "last_date", "_losses")).alias("r")
    return runs.groupBy("player_id").agg(longest).select(
        "player_id", "r.games", "r.wins", "r.first_date", "r.last_date", (-F.col("r._run") == F.col("r._losses")).alias("ongoing"))


def _places(zone: str, country: str) -> list[Column]:
    """Everywhere, the zone and the country, as places that a side of a game counts for."""
    place = lambda z, c: F.struct(z.alias("zone"), c.alias("country"))
    nothing = F.lit(None).cast("string")
    return [place(nothing, nothing), place(F.col(zone), nothing), place(F.col(zone), F.col(country))]


def activity_cube(games: DataFrame, players: DataFrame, federations: DataFrame) -> DataFrame:
    """Games and active players by place, time control and year, with every subtotal; null in a column means all.

    A game counts once for each place that one of its known players comes
    from. Games are first counted by their players' countries, time control
    and year, and players by time control and year, so that only these counts
    are spread over the subtotals.
    """
    text = lambda c: F.when(F.col(c) != "", F.col(c)).otherwise(UNKNOWN)
    control = F.when(plain_time_control("time_control") != "", plain_time_control("time_control")).otherwise(UNKNOWN)
    known = players.select("player_id", text("country").alias("country")).join(
        federations.select(F.col("code").alias("country"), "zone"), "country", "left").select("player_id", "country", F.coalesce("zone", F.lit(UNKNOWN)).alias("zone"))
    played = games.filter(~F.col("white_id").eqNullSafe(F.col("black_id"))).select("white_id", "black_id", control.alias("time_control"), F.year("game_date").alias("year"))
    all_or_one = {"time_control": F.explode(F.array(F.col("time_control"), F.lit(None))), "year": F.explode(F.array(F.col("year"), F.lit(None)))}

    sides = played
    for side in ("white", "black"):
        sides = sides.join(known.select(F.col("player_id").alias(f"{side}_id"), F.col("country").alias(f"{side}_country"), F.col("zone").alias(f"{side}_zone")),
                           f"{side}_id", "left")
    counted = sides.groupBy("white_country", "white_zone", "black_country", "black_zone", "time_control", "year").agg(F.count(F.lit(1)).alias("games"))
    either = F.array_distinct(F.concat(*[F.when(F.col(f"{side}_country").isNotNull(), F.array(*_places(f"{side}_zone", f"{side}_country"))).otherwise(F.array())
                                         for side in ("white", "black")]))
    game_counts = counted.select(F.inline(either), "time_control", "year", "games", F.lit(0).cast("long").alias("players"))

    active = played.select(F.explode(F.array("white_id", "black_id")).alias("player_id"), "time_control", "year").distinct()
    for name, choices in all_or_one.items():
        active = active.withColumn(name, choices)
        game_counts = game_counts.withColumn(name, choices)
    player_counts = active.distinct().join(known, "player_id").select(
        F.inline(F.array(*_places("zone", "country"))), "time_control", "year", F.lit(0).cast("long").alias("games"), F.lit(1).cast("long").alias("players"))
    return (game_counts.select(*player_counts.columns).union(player_counts).groupBy("zone", "country", "time_control", "year")
            .agg(F.sum("games").alias("games"), F.sum("players").alias("players")))


def player_retention(appearances: DataFrame) -> DataFrame:
    """Of the players who began in a month, how many played in each month after it."""
    months = appearances.select("player_id", period_index(F.year("game_date"), F.month("game_date")).alias("month")).distinct()
    began = months.groupBy("player_id").agg(F.min("month").alias("cohort"))
    active = months.join(began, "player_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    # One row per month and month after it, bounded by the calendar.
    cohorts = active.filter("months_after = 0").select("cohort", F.col("active").alias("began"))
    latest = months.agg(F.max("month")).scalar()
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), latest - F.col("cohort"))).alias("months_after"))
    year = F.floor((F.col("cohort") - 1) / 12).cast("int")
    return grid.join(active, ["cohort", "months_after"], "left").select(
        year.alias("cohort_year"), (F.col("cohort") - 12 * year).cast("int").alias("cohort_month"), F.col("months_after").cast("int"),
        "began", F.coalesce("active", F.lit(0)).cast("long").alias("active"))


# Reference SQL (DuckDB dialect), with one window per player and distinct counts per subtotal.
UNBEATEN_RUNS_SQL = """
SELECT * FROM (WITH numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE outcome = 'L') OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS run,
         COUNT(*) FILTER (WHERE outcome = 'L') OVER (PARTITION BY player_id) AS losses
  FROM appearances WHERE outcome IS NOT NULL),
runs AS (
  SELECT player_id, run, COUNT(*) AS games, COUNT(*) FILTER (WHERE outcome = 'W') AS wins, MIN(game_date) AS first_date, MAX(game_date) AS last_date,
         run = MAX(losses) AS ongoing
  FROM numbered WHERE outcome <> 'L' GROUP BY player_id, run)
SELECT player_id, games, wins, first_date, last_date, ongoing FROM runs
QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY games DESC, run) = 1)
"""

ACTIVITY_CUBE_SQL = """
SELECT * FROM (WITH sides AS (
  SELECT a.game_id, a.player_id, coalesce(f.zone, 'unknown') AS zone, coalesce(nullif(p.country, ''), 'unknown') AS country,
         coalesce(nullif(lower(trim(g.time_control)), ''), 'unknown') AS time_control, CAST(year(a.game_date) AS INTEGER) AS year
  FROM appearances a JOIN players p ON p.player_id = a.player_id JOIN games g ON g.game_id = a.game_id LEFT JOIN federations f ON f.code = p.country)
SELECT zone, country, time_control, year, COUNT(DISTINCT game_id) AS games, COUNT(DISTINCT player_id) AS players
FROM sides GROUP BY GROUPING SETS ((), (zone), (zone, country), (time_control), (zone, time_control), (zone, country, time_control),
  (year), (zone, year), (zone, country, year), (time_control, year), (zone, time_control, year), (zone, country, time_control, year)))
"""

PLAYER_RETENTION_SQL = """
SELECT * FROM (WITH months AS (SELECT DISTINCT player_id, CAST(date_trunc('month', game_date) AS DATE) AS month FROM appearances),
began AS (SELECT player_id, MIN(month) AS cohort FROM months GROUP BY player_id),
cohorts AS (SELECT cohort, COUNT(*) AS began FROM began GROUP BY cohort)
SELECT CAST(year(c.cohort) AS INTEGER) AS cohort_year, CAST(month(c.cohort) AS INTEGER) AS cohort_month, CAST(n.k AS INTEGER) AS months_after, c.began,
  (SELECT COUNT(*) FROM months m JOIN began b ON b.player_id = m.player_id WHERE b.cohort = c.cohort AND m.month = c.cohort + to_months(CAST(n.k AS INTEGER))) AS active
FROM cohorts c JOIN range(0, 1200) n(k) ON c.cohort + to_months(CAST(n.k AS INTEGER)) <= (SELECT MAX(month) FROM months))
"""
