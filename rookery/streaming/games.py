"""Live ingest of game reports, with running standings and daily activity.

One streaming query reads the game feed and handles every micro-batch with
``foreachBatch``:

1. exactly repeated lines are absorbed (one row per ``line_id``);
2. the first report per game id in arrival order (received_at, line_id) is
   kept, and ids already recorded by earlier batches are dropped, so a late
   correction never replaces a recorded game. Recorded ids are kept in a
   small index partitioned by id range; game ids rise with play order, so a
   micro-batch touches few ranges and dynamic partition pruning reads only
   those;
3. a report without a game id is its own game and gets the id
   ``ASSIGNED_ID_BASE + line_id``: unique, larger than every reported id, and
   the same for a repeated copy of the line, so copies collapse;
4. the new games, and the per-(tournament, player) and per-(day, time
   control) deltas they cause, are written to folders named after the batch
   id, overwriting any earlier attempt of the same batch.

A micro-batch that is replayed after a failure therefore rewrites the same
folders with the same rows, and a restarted query resumes from its checkpoint.
Current standings and activity are the sums of the recorded deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.columns import DRAW
from rookery.operators.appearances import appearances
from rookery.plans.loading import GAME_COLUMNS, game_columns
from rookery.schemas import GAME_LISTS, GAMES
from rookery.sources.tables import read_if_written

# Reported game ids stay far below this; ids assigned to reports without one
# are this base plus the report's line id.
ASSIGNED_ID_BASE = 1 << 62

BATCH = "batch_id"
ID_RANGE = 1 << 20  # ids per partition of the recorded-id index


def read_game_feed(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """The game feed as a stream: the Parquet files, or folders of them, in ``folder`` that match ``file_pattern``."""
    reader = spark.readStream.schema(GAME_LISTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def _recorded(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    df = read_if_written(spark, path, full)
    return df.filter(F.col(BATCH) < before)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


class GameIngest:
    """The ``foreachBatch`` handler: games record plus standings and activity deltas."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.games_path = f"{self.root}/games"
        self.ids_path = f"{self.root}/game_ids"
        self.standings_path = f"{self.root}/standings_deltas"
        self.activity_path = f"{self.root}/activity_deltas"

    def new_games(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["line_id"]).withColumn(
            "game_id", F.coalesce(F.col("game_id"), F.lit(ASSIGNED_ID_BASE) + F.col("line_id")))
        first = Window.partitionBy("game_id").orderBy("received_at", "line_id")
        firsts = (lines.withColumn("_n", F.row_number().over(first))
                  .filter(F.col("_n") == 1).drop("_n"))
        wanted = firsts.select("game_id", id_range("game_id"))
        seen = _recorded(spark, self.ids_path, ID_INDEX, batch_id).select("id_range", "game_id")
        # Only the id ranges present in this batch are read from the index.
        taken = seen.join(wanted, ["id_range", "game_id"], "left_semi")
        fresh = firsts.join(taken.select("game_id"), "game_id", "left_anti")
        return game_columns(fresh)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        games = self.new_games(batch, batch_id)
        _write_batch(games, self.games_path, batch_id)
        written = batch.sparkSession.read.parquet(f"{self.games_path}/{BATCH}={batch_id}")
        (written.select("game_id", id_range("game_id")).write.mode("overwrite")
         .partitionBy("id_range").parquet(f"{self.ids_path}/{BATCH}={batch_id}"))
        _write_batch(standings_delta(written), self.standings_path, batch_id)
        _write_batch(activity_delta(written), self.activity_path, batch_id)

    def games(self, spark: SparkSession) -> DataFrame:
        return _recorded(spark, self.games_path, GAMES, 1 << 62).select(*GAME_COLUMNS)

    def standings(self, spark: SparkSession) -> DataFrame:
        deltas = _recorded(spark, self.standings_path, STANDINGS_DELTA, 1 << 62)
        return deltas.groupBy("tournament_id", "player_id").agg(
            F.sum("games").cast("long").alias("games"), F.sum("pts").cast("double").alias("pts"))

    def activity(self, spark: SparkSession) -> DataFrame:
        deltas = _recorded(spark, self.activity_path, ACTIVITY_DELTA, 1 << 62)
        return deltas.groupBy("game_date", "time_control").agg(
            F.sum("games").cast("long").alias("games"), F.sum("draws").cast("long").alias("draws"))


ID_INDEX = T.StructType([T.StructField("game_id", T.LongType()),
                         T.StructField("id_range", T.LongType())])


def id_range(column: str):
    return F.floor(F.col(column) / ID_RANGE).cast("long").alias("id_range")


STANDINGS_DELTA = T.StructType([
    T.StructField("tournament_id", T.LongType()), T.StructField("player_id", T.LongType()),
    T.StructField("games", T.LongType()), T.StructField("pts", T.DoubleType())])

ACTIVITY_DELTA = T.StructType([
    T.StructField("game_date", T.DateType()), T.StructField("time_control", T.StringType()),
    T.StructField("games", T.LongType()), T.StructField("draws", T.LongType())])


def standings_delta(games: DataFrame) -> DataFrame:
    """Games and points per (tournament, player) contributed by some new games."""
    points = F.when(F.col("outcome") == "W", 1.0).when(F.col("outcome") == "D", 0.5).otherwise(0.0)
    return appearances(games).groupBy("tournament_id", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(points).alias("pts"))


def activity_delta(games: DataFrame) -> DataFrame:
    """Games and draws per (playing day, normalised time control) of some new games."""
    return (games.withColumn("time_control", F.lower(F.trim("time_control")))
            .groupBy("game_date", "time_control")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == DRAW).alias("draws")))


def run_game_ingest(spark: SparkSession, folder: str, root: str, file_pattern: str = "*.parquet",
                    files_per_batch: int | None = None) -> GameIngest:
    """Process everything available in the feed, then stop; a rerun resumes from the checkpoint."""
    handler = GameIngest(root)
    query = (read_game_feed(spark, folder, file_pattern, files_per_batch).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", f"{handler.root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return handler


# Reference SQL (DuckDB dialect) for the final state of the stream outputs,
# over the loaded tables.
LIVE_STANDINGS_SQL = """
SELECT tournament_id, player_id, COUNT(*) AS games,
       CAST(SUM(CASE outcome WHEN 'W' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS pts
FROM appearances GROUP BY tournament_id, player_id
"""

DAILY_ACTIVITY_SQL = """
SELECT game_date, lower(trim(time_control)) AS time_control, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE result = '1/2-1/2') AS draws
FROM games GROUP BY 1, 2
"""
