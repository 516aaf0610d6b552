"""Hold game reports back until both of their players' registrations have arrived.

Reports and registrations are two streams. Two stream-stream joins, one for
each player, keep what has no partner yet in their state, so either feed may
run ahead of the other and nothing expires, however late a registration
comes. Reports stay in the state after their release as well; where that
outgrows the executors' memory, use Spark's RocksDB state store, which the
recommended session settings choose.

Repeated registrations release a report again. The release that counts is the
earliest one, which is the same for any batches and any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.schemas import REGISTRATION_LISTS
from rookery.streaming.games import read_game_feed


def read_registration_feed(spark: SparkSession, folder: str, file_pattern: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """The registration feed as a stream: the Parquet files, or folders of them, in ``folder`` that match ``file_pattern``."""
    reader = spark.readStream.schema(REGISTRATION_LISTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def releases(reports: DataFrame, registrations: DataFrame) -> DataFrame:
    """Reports with both players registered for their tournament, and when the last of the three lines arrived."""
    def arrivals(side: str) -> DataFrame:
        return registrations.select("tournament_id", F.col("player_id").alias(f"{side}_id"),
                                    F.col("received_at").alias(f"{side}_at"))

    held = (reports.filter("white_id is not null and black_id is not null")
            .select("line_id", "game_id", "tournament_id", "white_id", "black_id", "received_at"))
    return (held.join(arrivals("white"), ["tournament_id", "white_id"])
            .join(arrivals("black"), ["tournament_id", "black_id"])
            .select("line_id", "game_id", "tournament_id",
                    F.greatest("received_at", "white_at", "black_at").alias("released_at")))


def run_game_release(spark: SparkSession, folder: str, root: str, game_pattern: str, registration_pattern: str,
                     files_per_batch: int | None = None) -> str:
    """Release what can be released by now, then stop; a rerun resumes from the checkpoint."""
    out = f"{root.rstrip('/')}/released_games"
    released = releases(read_game_feed(spark, folder, game_pattern, files_per_batch),
                        read_registration_feed(spark, folder, registration_pattern, files_per_batch))
    query = (released.writeStream.format("parquet").outputMode("append")
             .option("path", out)
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint_release")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def read_released_games(spark: SparkSession, path: str) -> DataFrame:
    """One row per released line."""
    return spark.read.parquet(path).groupBy("line_id", "game_id", "tournament_id").agg(
        F.min("released_at").alias("released_at"))


RELEASED_GAMES_SQL = """
SELECT g.line_id, g.game_id, g.tournament_id,
       GREATEST(MIN(g.received_at), MIN(w.received_at), MIN(b.received_at)) AS released_at
FROM game_lists g
JOIN registration_lists w ON w.tournament_id = g.tournament_id AND w.player_id = g.white_id
JOIN registration_lists b ON b.tournament_id = g.tournament_id AND b.player_id = g.black_id
GROUP BY g.line_id, g.game_id, g.tournament_id
"""
