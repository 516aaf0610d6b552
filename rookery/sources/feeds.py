"""Read the raw federation feeds with their declared schemas.

Each feed is one Parquet dataset named after the feed inside a feed folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.schemas import FEEDS


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One raw feed, typed by its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(feed_dir, name))


def read_feeds(spark: SparkSession, feed_dir: str, names=None) -> dict[str, DataFrame]:
    """Several raw feeds at once, keyed by feed name."""
    return {name: read_feed(spark, feed_dir, name) for name in (names or FEEDS)}
