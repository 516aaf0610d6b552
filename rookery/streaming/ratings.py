"""Keep players' current ratings in step with rating rows as they arrive.

A stateful streaming aggregation keeps, per player, the largest
(period, received_at, line_id) seen together with that row's rating: the
newest month wins, and within it the last-arriving row. An older month can
never win, however late it arrives, and a repeated line changes nothing.
Updated players are written per micro-batch into a folder named after the
batch id, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.columns import period_index
from rookery.schemas import RATING_LISTS


def read_rating_feed(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """The rating feed as a stream: the Parquet files, or folders of them, in ``folder`` that match ``file_pattern``."""
    reader = spark.readStream.schema(RATING_LISTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def current_ratings(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Streaming aggregate: newest month and last-arriving rating per known player."""
    known = feed.join(players.select("player_id"), "player_id", "left_semi")
    newest = F.max(F.struct(
        period_index(F.year("list_date"), F.month("list_date")).alias("period"),
        F.col("received_at"), F.col("line_id"), F.col("elo_standard").alias("rating")))
    return known.groupBy("player_id").agg(newest.alias("_newest"))


def _updates_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("player_id", "_newest.*").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    return write


def run_rating_sync(spark: SparkSession, folder: str, players: DataFrame, root: str,
                    file_pattern: str = "*.parquet", files_per_batch: int | None = None) -> str:
    out = f"{root.rstrip('/')}/rating_updates"
    query = (current_ratings(read_rating_feed(spark, folder, file_pattern, files_per_batch), players)
             .writeStream.outputMode("update")
             .foreachBatch(_updates_writer(out))
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint_ratings")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def latest_updates(spark: SparkSession, path: str) -> DataFrame:
    """player_id, year, month, rating from the newest update of every player."""
    updates = spark.read.parquet(path)
    w = Window.partitionBy("player_id").orderBy(F.col("batch_id").desc())
    last = updates.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
    year = F.floor((F.col("period") - 1) / 12).cast("int")
    return last.select("player_id", year.alias("year"),
                       (F.col("period") - year * 12).cast("int").alias("month"),
                       F.col("rating").cast("int"))


def players_with_current_ratings(players: DataFrame, current: DataFrame) -> DataFrame:
    """Players with the streamed rating where one exists."""
    return (players.join(current.select("player_id", F.col("rating").alias("_streamed"),
                                        F.lit(True).alias("_has")), "player_id", "left")
            .withColumn("rating", F.when(F.col("_has"), F.col("_streamed")).otherwise(F.col("rating")))
            .drop("_streamed", "_has"))


CURRENT_RATINGS_SQL = """
SELECT player_id, CAST(year(list_date) AS INTEGER) AS year, CAST(month(list_date) AS INTEGER) AS month,
       elo_standard AS rating
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id
        ORDER BY list_date DESC, received_at DESC, line_id DESC) AS rn
      FROM rating_lists WHERE player_id IN (SELECT player_id FROM players))
WHERE rn = 1
"""
