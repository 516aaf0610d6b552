"""Load jobs: build the five typed federation tables from the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.columns import normalise_result, parse_rating_text
from rookery.operators.dedup import first_per_key
from rookery.operators.materialize import materialize
from rookery.operators.numbering import number_rows
from rookery.operators.ranking import null_safe_join


def load_players(player_lists: DataFrame) -> DataFrame:
    """One row per player: the first list row (by list date, then line) with a name.

    Text is copied exactly; the birth year is truncated toward zero.
    """
    return first_lines(named_players(player_lists)).drop("list_date", "idx")


def first_lines(players: DataFrame) -> DataFrame:
    """Of the lines that ``named_players`` gives, each player's first."""
    return first_per_key(players, ["player_id"], [F.col("list_date"), F.col("idx")])


def named_players(player_lists: DataFrame) -> DataFrame:
    """List rows with a name in the players table's columns, with ``list_date`` and ``idx``."""
    return player_lists.filter(F.col("nom").isNotNull()).select(
        "player_id",
        F.col("nom").alias("name"),
        F.col("titre").alias("title"),
        F.col("pays").alias("country"),
        F.col("elo_standard").alias("rating"),
        "elo_rapid",
        "elo_blitz",
        F.col("annee_naissance").try_cast("int").alias("birth_year"),
        F.col("sexe").alias("gender"),
        "list_date",
        "idx",
    )


def rating_history(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    """Rating rows of known players by month, without the rank that ``load_rankings`` adds.

    Analyses that need no rank read this: it is lazy, so their filters and
    column choices reach the scan. Keeps ``received_at`` and ``line_id`` so
    that jobs on arrival order can use them.
    """
    return rating_lists.join(players.select("player_id"), "player_id", "left_semi").select(
        "player_id",
        F.col("elo_standard").alias("rating"),
        parse_rating_text("elo_rapid").alias("elo_rapid"),
        parse_rating_text("elo_blitz").alias("elo_blitz"),
        F.month("list_date").alias("month"),
        F.year("list_date").alias("year"),
        "received_at",
        "line_id",
    )


def ranked_rating_rows(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    """``rating_history`` with each row numbered within its month."""
    return ranked_history(rating_history(rating_lists, players))


def ranked_history(history: DataFrame, slices: int | None = None) -> DataFrame:
    """Add ``rank`` by rating descending (nulls last), then player, arrival time and line."""
    numbered = number_rows(
        history,
        order_by=[F.col("rating").desc_nulls_last(), F.col("player_id").asc(),
                  F.col("received_at").asc(), F.col("line_id").asc()],
        name="rank",
        partition_by=["year", "month"],
        slices=slices)
    return numbered.withColumn("rank", F.col("rank").cast("int"))


def with_new_rows(ranked: DataFrame, new: DataFrame) -> DataFrame:
    """What ``ranked_history`` gives for the rows of ``ranked``, which have their ranks, and of ``new`` together.

    A ranked row moves down by the new rows that come before it: all with a
    higher rating, and of those with its own rating the earlier lines. So the
    ranked rows are not sorted again. ``new`` should bring few rows for one
    month and rating, since each is compared with the ranked rows there.
    """
    level, line = ["year", "month", "rating"], ["player_id", "received_at", "line_id"]
    rest = [c for c in new.columns if c not in level + line]
    higher = Window.partitionBy("year", "month").orderBy(F.col("rating").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    arrived = new.groupBy(*level).agg(F.array_sort(F.collect_list(F.struct(F.struct(*line).alias("line"), *rest))).alias("_new"))
    # One row per month and rating, however many players there are.
    levels = materialize(
        ranked.groupBy(*level).agg(F.count(F.lit(1)).alias("_count")).unionByName(arrived, allowMissingColumns=True)
        .groupBy(*level).agg(F.coalesce(F.sum("_count"), F.lit(0)).alias("_count"), F.flatten(F.collect_list("_new")).alias("_new"))
        .withColumns({"_above": F.coalesce(F.sum("_count").over(higher), F.lit(0)),
                      "_new_above": F.coalesce(F.sum(F.size("_new")).over(higher), F.lit(0))}).drop("_count"))
    moved = null_safe_join(ranked, levels, level).withColumn(
        "rank", F.col("rank") + F.col("_new_above") + F.size(F.filter("_new", lambda row: row["line"] < F.struct(*line))))
    added = levels.select(*level, (F.col("_above") + F.col("_new_above")).alias("_before"), F.posexplode("_new").alias("_place", "_row"))
    placed = (null_safe_join(added, ranked.select(*level, F.struct(*line).alias("_other")), level, "left")
              .groupBy(*added.columns).agg(F.count_if(F.col("_other") <= F.col("_row.line")).alias("_earlier"))
              .select(*level, "_row.line.*", *[f"_row.{c}" for c in rest],
                      (F.col("_before") + F.col("_place") + F.col("_earlier") + 1).alias("rank")))
    return moved.select(*ranked.columns).unionByName(placed).withColumn("rank", F.col("rank").cast("int"))


def load_rankings(rating_lists: DataFrame, players: DataFrame) -> DataFrame:
    """Monthly rating history of known players, numbered within each month."""
    return ranked_rating_rows(rating_lists, players).select(
        "player_id", "rating", "elo_rapid", "elo_blitz", "rank", "month", "year")


def load_tournaments(tournament_lists: DataFrame) -> DataFrame:
    """One row per tournament: the earliest announcement (then the smaller line) wins."""
    first = first_per_key(tournament_lists, ["tournament_id"],
                          [F.col("received_at"), F.col("line_id")])
    return first.select("tournament_id", "name", "city", "country", "start_date", "end_date")


def load_registrations(registration_lists: DataFrame) -> DataFrame:
    """Typed copy of every registration line; no duplicate or parent check."""
    return registration_lists.select(
        "tournament_id", "player_id", "registration_date", "seed", "bye",
        F.when(F.col("fee_paid") == 1, F.lit(True))
         .when(F.col("fee_paid") == 0, F.lit(False)).alias("fee_paid"))


GAME_COLUMNS = ["game_id", "tournament_id", "game_date", "white_id", "black_id", "result",
                "time_control", "round", "board", "pgn"]


def game_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "game_id", "tournament_id", F.col("played_on").alias("game_date"), "white_id",
        "black_id", normalise_result("result").alias("result"), "time_control", "round",
        "board", "pgn")


def assign_missing_game_ids(reports: DataFrame, base: Column) -> DataFrame:
    """Number reports without a game id base + 1, base + 2, ... in arrival order.

    Exactly repeated lines (same ``line_id``) count as one report.
    """
    distinct_lines = reports.dropDuplicates(["line_id"])
    return number_rows(distinct_lines, order_by=[F.col("received_at"), F.col("line_id")],
                       name="_assigned", start=base + 1).withColumn(
        "game_id", F.col("_assigned")).drop("_assigned")


def load_games(game_lists: DataFrame, corrected: bool = False) -> DataFrame:
    """One row per game: the first report per id wins, or the last if ``corrected``; missing ids are assigned.

    Reports without an id take ids after the largest given id, in arrival
    order. Draws are spelled '1/2-1/2'. Nothing else is filtered.
    """
    with_id = game_lists.filter(F.col("game_id").isNotNull())
    order = [F.col("received_at"), F.col("line_id")]
    first = first_per_key(with_id, ["game_id"], [c.desc() for c in order] if corrected else order)
    largest = game_lists.agg(F.coalesce(F.max("game_id"), F.lit(0)).cast("long")).scalar()
    assigned = assign_missing_game_ids(game_lists.filter(F.col("game_id").isNull()), largest)
    return game_columns(first).unionByName(game_columns(assigned))


# Reference SQL (DuckDB dialect) for the loaded tables, written in the plain
# form: one global window per table. Each is a SELECT over the raw feeds.
PLAYERS_SQL = """
SELECT player_id, nom AS name, titre AS title, pays AS country, elo_standard AS rating,
       elo_rapid, elo_blitz, CAST(trunc(annee_naissance) AS INTEGER) AS birth_year, sexe AS gender
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY list_date, idx) AS rn
      FROM player_lists WHERE nom IS NOT NULL) WHERE rn = 1
"""

RANKINGS_SQL = """
SELECT player_id, rating, elo_rapid, elo_blitz,
  CAST(ROW_NUMBER() OVER (PARTITION BY year, month
       ORDER BY rating DESC NULLS LAST, player_id, received_at, line_id) AS INTEGER) AS rank,
  month, year
FROM (SELECT r.player_id, r.elo_standard AS rating,
        CASE WHEN isfinite(try_cast(trim(r.elo_rapid) AS DOUBLE))
             THEN CAST(trunc(try_cast(trim(r.elo_rapid) AS DOUBLE)) AS INTEGER) END AS elo_rapid,
        CASE WHEN isfinite(try_cast(trim(r.elo_blitz) AS DOUBLE))
             THEN CAST(trunc(try_cast(trim(r.elo_blitz) AS DOUBLE)) AS INTEGER) END AS elo_blitz,
        CAST(month(r.list_date) AS INTEGER) AS month, CAST(year(r.list_date) AS INTEGER) AS year,
        r.received_at, r.line_id
      FROM rating_lists r WHERE r.player_id IN (SELECT player_id FROM players))
"""

TOURNAMENTS_SQL = """
SELECT tournament_id, name, city, country, start_date, end_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tournament_id ORDER BY received_at, line_id) AS rn
      FROM tournament_lists) WHERE rn = 1
"""

REGISTRATIONS_SQL = """
SELECT tournament_id, player_id, registration_date, seed, bye,
       CASE fee_paid WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS fee_paid
FROM registration_lists
"""

GAMES_SQL = """
SELECT game_id, tournament_id, played_on AS game_date, white_id, black_id,
       CASE WHEN result = '0.5-0.5' THEN '1/2-1/2' ELSE result END AS result,
       time_control, round, board, pgn
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY received_at, line_id) AS rn
      FROM game_lists WHERE game_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT (SELECT COALESCE(MAX(game_id), 0) FROM game_lists)
         + ROW_NUMBER() OVER (ORDER BY received_at, line_id) AS game_id,
       tournament_id, played_on, white_id, black_id,
       CASE WHEN result = '0.5-0.5' THEN '1/2-1/2' ELSE result END, time_control, round, board, pgn
FROM (SELECT DISTINCT * FROM game_lists WHERE game_id IS NULL)
"""

APPEARANCES_SQL = """
SELECT game_id, tournament_id, game_date, white_id AS player_id, black_id AS opponent_id,
       'W' AS colour,
       CASE result WHEN '1-0' THEN 'W' WHEN '0-1' THEN 'L' WHEN '1/2-1/2' THEN 'D' END AS outcome
FROM games WHERE white_id IS DISTINCT FROM black_id AND white_id IS NOT NULL
UNION ALL
SELECT game_id, tournament_id, game_date, black_id, white_id, 'B',
       CASE result WHEN '0-1' THEN 'W' WHEN '1-0' THEN 'L' WHEN '1/2-1/2' THEN 'D' END
FROM games WHERE white_id IS DISTINCT FROM black_id AND black_id IS NOT NULL
"""

# Name of each loaded table and the SQL that builds it, in dependency order.
LOADED_TABLES_SQL = {
    "players": PLAYERS_SQL,
    "rankings": RANKINGS_SQL,
    "tournaments": TOURNAMENTS_SQL,
    "registrations": REGISTRATIONS_SQL,
    "games": GAMES_SQL,
    "appearances": APPEARANCES_SQL,
}


def over_loaded_tables(body: str) -> str:
    """Prefix a query on the loaded tables with CTEs that build them from the feeds."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in LOADED_TABLES_SQL.items())
    return f"WITH {ctes}\n{body}"
