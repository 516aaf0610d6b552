"""Integrity rules the federation documents but plain tables do not enforce.

Each rule is an explicit job that reports offending rows or counts them, so
loads stay permissive and the checks can run when the data team wants them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.columns import DRAW_ALT, VALID_RESULTS, parse_rating_text

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("rule", T.StringType()),
                             T.StructField("nb", T.LongType())])


def registration_flags(games: DataFrame, registrations: DataFrame) -> DataFrame:
    """Games with white_registered and black_registered flags.

    Registrations are reduced to distinct (tournament, player) keys first, so
    repeated registrations count once and the two lookups are equi-joins.
    """
    keys = registrations.select("tournament_id", "player_id").dropDuplicates()
    white = keys.select("tournament_id", F.col("player_id").alias("white_id"),
                        F.lit(True).alias("white_registered"))
    black = keys.select("tournament_id", F.col("player_id").alias("black_id"),
                        F.lit(True).alias("black_registered"))
    flagged = (games.join(white, ["tournament_id", "white_id"], "left")
                    .join(black, ["tournament_id", "black_id"], "left"))
    return flagged.withColumn("white_registered", F.coalesce("white_registered", F.lit(False))) \
                  .withColumn("black_registered", F.coalesce("black_registered", F.lit(False)))


def split_by_registration(games: DataFrame, registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): games whose two players are both registered, and the rest."""
    flagged = registration_flags(games, registrations)
    both = F.col("white_registered") & F.col("black_registered")
    return flagged.filter(both), flagged.filter(~both)


def validate_game_registrations(games: DataFrame, registrations: DataFrame) -> DataFrame:
    """Games whose two players are not both registered for the game's tournament."""
    _, rejected = split_by_registration(games, registrations)
    return rejected.select("game_id", "tournament_id", "white_registered", "black_registered")


def invalid_results(games: DataFrame) -> DataFrame:
    """Games whose result is null or not exactly one of the three allowed tokens."""
    bad = F.col("result").isNull() | ~F.col("result").isin(*VALID_RESULTS)
    return games.filter(bad).select("game_id", "tournament_id", "white_id", "black_id", "result")


def games_outside_dates(games: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Games of known tournaments played before the start or after the (known) end."""
    joined = games.select("game_id", "tournament_id", "game_date").join(
        tournaments.select("tournament_id", "start_date", "end_date"), "tournament_id", "inner")
    early = F.col("game_date") < F.col("start_date")
    late = F.col("end_date").isNotNull() & (F.col("game_date") > F.col("end_date"))
    days = F.when(early, F.datediff("start_date", "game_date")).otherwise(
        F.datediff("game_date", "end_date"))
    return joined.filter(early | late).select(
        "game_id", "tournament_id", "game_date", "start_date", "end_date",
        days.cast("int").alias("days_outside"))


def _count_rows(spark: SparkSession, table: str, rule: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("nb")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "nb")


def _duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def key_violations(players: DataFrame, rankings: DataFrame, tournaments: DataFrame,
                   registrations: DataFrame, games: DataFrame) -> DataFrame:
    """Counts of duplicate composite keys and dangling references, one row per rule."""
    spark = players.sparkSession
    player_ids = players.select("player_id")
    tournament_ids = tournaments.select("tournament_id")
    white_known = games.join(player_ids.withColumnRenamed("player_id", "white_id")
                             .withColumn("_w", F.lit(True)), "white_id", "left")
    both_known = white_known.join(player_ids.withColumnRenamed("player_id", "black_id")
                                  .withColumn("_b", F.lit(True)), "black_id", "left")
    unknown_player_game = both_known.filter(
        (F.col("white_id").isNotNull() & F.col("_w").isNull())
        | (F.col("black_id").isNotNull() & F.col("_b").isNull()))
    parts = [
        _count_rows(spark, "rankings", "duplicate_key",
                    _duplicate_keys(rankings, ["player_id", "year", "month"])),
        _count_rows(spark, "registrations", "duplicate_key",
                    _duplicate_keys(registrations, ["tournament_id", "player_id"])),
        _count_rows(spark, "registrations", "unknown_tournament",
                    registrations.join(tournament_ids, "tournament_id", "left_anti")),
        _count_rows(spark, "registrations", "unknown_player",
                    registrations.join(player_ids, "player_id", "left_anti")),
        _count_rows(spark, "games", "unknown_tournament",
                    games.join(tournament_ids, "tournament_id", "left_anti")),
        _count_rows(spark, "games", "unknown_player", unknown_player_game),
        _count_rows(spark, "games", "self_pairing",
                    games.filter(F.col("white_id") == F.col("black_id"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_quality(player_lists: DataFrame, rating_lists: DataFrame, tournament_lists: DataFrame,
                 registration_lists: DataFrame, game_lists: DataFrame,
                 players: DataFrame) -> DataFrame:
    """Dirty rows of each raw feed by rule, counted before anything is loaded.

    Each feed is scanned once: all of its rules are conditional counts in
    one aggregation, and the distinct counts use one extra grouping each.
    """
    def rows(feed: str, agg: DataFrame, rules: list[str]) -> DataFrame:
        stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        return agg.select(F.lit(feed).alias("feed"),
                          F.expr(f"stack({len(rules)}, {stack}) AS (rule, nb)"))

    def distinct_count(df: DataFrame, cols: list[str]):
        """Distinct count as a scalar subquery column."""
        return df.select(*cols).dropDuplicates().agg(F.count(F.lit(1))).scalar()

    pl = player_lists.agg(F.count_if(F.col("nom").isNull()).alias("null_name"),
                          F.count(F.lit(1)).alias("_rows"))
    pl = pl.withColumn("repeated_line", F.col("_rows") - distinct_count(player_lists, ["list_date", "idx"]))

    def unparsed(c):
        text = F.col(c)
        return text.isNotNull() & (F.trim(text) != "") & parse_rating_text(c).isNull()

    rl_flagged = rating_lists.join(players.select("player_id").withColumn("_known", F.lit(True)),
                                   "player_id", "left")
    rl = rl_flagged.agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_player"),
        F.count_if(unparsed("elo_rapid") | unparsed("elo_blitz")).alias("unparsed_rating"),
        F.count(F.lit(1)).alias("_rows"))
    rl = rl.withColumn("repeated_line", F.col("_rows") - distinct_count(rating_lists, ["line_id"]))

    tl = tournament_lists.agg(
        F.count_distinct("line_id").alias("_lines"),
        F.count_distinct("tournament_id").alias("_ids")).withColumn(
        "repeated_id", F.col("_lines") - F.col("_ids"))

    announced = tournament_lists.select("tournament_id").dropDuplicates().withColumn(
        "_announced", F.lit(True))
    rg = registration_lists.join(announced, "tournament_id", "left").agg(
        F.count_if(F.col("_announced").isNull()).alias("unknown_tournament"),
        F.count(F.lit(1)).alias("_rows"))
    rg = rg.withColumn("repeated_line", F.col("_rows") - distinct_count(registration_lists, ["line_id"]))

    ok_tokens = list(VALID_RESULTS) + [DRAW_ALT]
    gl = game_lists.agg(
        F.count_if(F.col("game_id").isNull()).alias("null_game_id"),
        F.count_if(F.col("white_id") == F.col("black_id")).alias("self_pairing"),
        F.count_if(F.col("result").isNull() | ~F.col("result").isin(*ok_tokens)).alias("bad_result"),
        F.count(F.lit(1)).alias("_rows"))
    gl = gl.withColumn("repeated_line", F.col("_rows") - distinct_count(game_lists, ["line_id"]))

    parts = [
        rows("player_lists", pl, ["null_name", "repeated_line"]),
        rows("rating_lists", rl, ["unknown_player", "repeated_line", "unparsed_rating"]),
        rows("tournament_lists", tl, ["repeated_id"]),
        rows("registration_lists", rg, ["unknown_tournament", "repeated_line"]),
        rows("game_lists", gl, ["repeated_line", "null_game_id", "self_pairing", "bad_result"]),
    ]
    return reduce(DataFrame.unionByName, parts)


VALIDATE_GAME_REGISTRATIONS_SQL = """
SELECT game_id, tournament_id,
  (white_id IS NOT NULL AND EXISTS (SELECT 1 FROM registrations r
     WHERE r.tournament_id = g.tournament_id AND r.player_id = g.white_id)) AS white_registered,
  (black_id IS NOT NULL AND EXISTS (SELECT 1 FROM registrations r
     WHERE r.tournament_id = g.tournament_id AND r.player_id = g.black_id)) AS black_registered
FROM games g
WHERE NOT (white_id IS NOT NULL AND EXISTS (SELECT 1 FROM registrations r
             WHERE r.tournament_id = g.tournament_id AND r.player_id = g.white_id))
   OR NOT (black_id IS NOT NULL AND EXISTS (SELECT 1 FROM registrations r
             WHERE r.tournament_id = g.tournament_id AND r.player_id = g.black_id))
"""

INVALID_RESULTS_SQL = """
SELECT game_id, tournament_id, white_id, black_id, result FROM games
WHERE result IS NULL OR result NOT IN ('1-0', '0-1', '1/2-1/2')
"""

GAMES_OUTSIDE_DATES_SQL = """
SELECT g.game_id, g.tournament_id, g.game_date, t.start_date, t.end_date,
  CAST(CASE WHEN g.game_date < t.start_date THEN t.start_date - g.game_date
            ELSE g.game_date - t.end_date END AS INTEGER) AS days_outside
FROM games g JOIN tournaments t USING (tournament_id)
WHERE g.game_date < t.start_date OR (t.end_date IS NOT NULL AND g.game_date > t.end_date)
"""

KEY_VIOLATIONS_SQL = """
SELECT 'rankings' AS table_name, 'duplicate_key' AS rule, (SELECT COUNT(*) FROM (
  SELECT 1 FROM rankings GROUP BY player_id, year, month HAVING COUNT(*) > 1)) AS nb
UNION ALL SELECT 'registrations', 'duplicate_key', (SELECT COUNT(*) FROM (
  SELECT 1 FROM registrations GROUP BY tournament_id, player_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'registrations', 'unknown_tournament', (SELECT COUNT(*) FROM registrations r
  WHERE NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.tournament_id = r.tournament_id))
UNION ALL SELECT 'registrations', 'unknown_player', (SELECT COUNT(*) FROM registrations r
  WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = r.player_id))
UNION ALL SELECT 'games', 'unknown_tournament', (SELECT COUNT(*) FROM games g
  WHERE NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.tournament_id = g.tournament_id))
UNION ALL SELECT 'games', 'unknown_player', (SELECT COUNT(*) FROM games g
  WHERE (g.white_id IS NOT NULL AND g.white_id NOT IN (SELECT player_id FROM players))
     OR (g.black_id IS NOT NULL AND g.black_id NOT IN (SELECT player_id FROM players)))
UNION ALL SELECT 'games', 'self_pairing', (SELECT COUNT(*) FROM games WHERE white_id = black_id)
"""

FEED_QUALITY_SQL = """
SELECT 'player_lists' AS feed, 'null_name' AS rule,
       (SELECT COUNT(*) FROM player_lists WHERE nom IS NULL) AS nb
UNION ALL SELECT 'player_lists', 'repeated_line', (SELECT COUNT(*) FROM player_lists)
  - (SELECT COUNT(*) FROM (SELECT DISTINCT list_date, idx FROM player_lists))
UNION ALL SELECT 'rating_lists', 'unknown_player', (SELECT COUNT(*) FROM rating_lists
  WHERE player_id NOT IN (SELECT player_id FROM players))
UNION ALL SELECT 'rating_lists', 'repeated_line', (SELECT COUNT(*) FROM rating_lists)
  - (SELECT COUNT(DISTINCT line_id) FROM rating_lists)
UNION ALL SELECT 'rating_lists', 'unparsed_rating', (SELECT COUNT(*) FROM rating_lists WHERE
  (elo_rapid IS NOT NULL AND trim(elo_rapid) <> ''
   AND COALESCE(NOT isfinite(try_cast(trim(elo_rapid) AS DOUBLE)), TRUE))
  OR (elo_blitz IS NOT NULL AND trim(elo_blitz) <> ''
   AND COALESCE(NOT isfinite(try_cast(trim(elo_blitz) AS DOUBLE)), TRUE)))
UNION ALL SELECT 'tournament_lists', 'repeated_id', (SELECT COUNT(DISTINCT line_id) FROM tournament_lists)
  - (SELECT COUNT(DISTINCT tournament_id) FROM tournament_lists)
UNION ALL SELECT 'registration_lists', 'unknown_tournament', (SELECT COUNT(*) FROM registration_lists
  WHERE tournament_id NOT IN (SELECT tournament_id FROM tournament_lists))
UNION ALL SELECT 'registration_lists', 'repeated_line', (SELECT COUNT(*) FROM registration_lists)
  - (SELECT COUNT(DISTINCT line_id) FROM registration_lists)
UNION ALL SELECT 'game_lists', 'repeated_line', (SELECT COUNT(*) FROM game_lists)
  - (SELECT COUNT(DISTINCT line_id) FROM game_lists)
UNION ALL SELECT 'game_lists', 'null_game_id', (SELECT COUNT(*) FROM game_lists WHERE game_id IS NULL)
UNION ALL SELECT 'game_lists', 'self_pairing', (SELECT COUNT(*) FROM game_lists WHERE white_id = black_id)
UNION ALL SELECT 'game_lists', 'bad_result', (SELECT COUNT(*) FROM game_lists
  WHERE result IS NULL OR result NOT IN ('1-0', '0-1', '1/2-1/2', '0.5-0.5'))
"""
