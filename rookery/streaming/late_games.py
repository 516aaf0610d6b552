"""Flag game reports that arrive more than a week after the game was played.

The stream is a plain filter without state, so no report is dropped for
arriving out of order, and batches of any size give the same rows. Exactly
repeated lines are appended as they come and read as one. The Parquet file
sink commits each batch once, so restarts add no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.streaming.games import read_game_feed


def late_reports(feed: DataFrame, max_days: int = 7) -> DataFrame:
    days = F.datediff(F.to_date("received_at"), F.col("played_on"))
    return (feed.withColumn("days_late", days.cast("int")).filter(F.col("days_late") > max_days)
            .select("line_id", "game_id", "tournament_id", "played_on", "received_at", "days_late"))


def run_late_games(spark: SparkSession, folder: str, root: str, file_pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> str:
    out = f"{root.rstrip('/')}/late_games"
    query = (late_reports(read_game_feed(spark, folder, file_pattern, files_per_batch)).writeStream
             .format("parquet").outputMode("append")
             .option("path", out)
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint_late")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def read_late_games(spark: SparkSession, path: str) -> DataFrame:
    """One row per late line."""
    return spark.read.parquet(path).dropDuplicates(["line_id"])


LATE_GAMES_SQL = """
SELECT DISTINCT line_id, game_id, tournament_id, played_on, received_at,
       CAST(CAST(received_at AS DATE) - played_on AS INTEGER) AS days_late
FROM game_lists WHERE CAST(received_at AS DATE) - played_on > 7
"""
