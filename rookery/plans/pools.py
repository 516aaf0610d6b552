"""Player pools: groups of players connected through games, directly or via others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.components import connected_components
from rookery.operators.materialize import materialize


def game_links(games: DataFrame) -> DataFrame:
    """Distinct undirected links (src > dst) between different, non-null players."""
    valid = games.filter(F.col("white_id").isNotNull() & F.col("black_id").isNotNull()
                         & (F.col("white_id") != F.col("black_id")))
    return valid.select(F.greatest("white_id", "black_id").alias("src"),
                        F.least("white_id", "black_id").alias("dst")).dropDuplicates()


def player_pools(games: DataFrame) -> DataFrame:
    """Every linked id with its pool id and the pool's size."""
    pools = connected_components(game_links(games)).select(
        F.col("node").alias("player_id"), F.col("component").alias("pool_id"))
    # Stored, so that Spark can split the join at a pool that holds most players.
    sizes = materialize(pools.groupBy("pool_id").agg(F.count(F.lit(1)).alias("pool_size")))
    return pools.join(sizes, "pool_id").select("player_id", "pool_id", "pool_size")


PLAYER_POOLS_SQL = """
SELECT player_id, pool_id, COUNT(*) OVER (PARTITION BY pool_id) AS pool_size
FROM (
  WITH RECURSIVE links AS (
    SELECT DISTINCT white_id AS a, black_id AS b FROM games
    WHERE white_id IS NOT NULL AND black_id IS NOT NULL AND white_id <> black_id
    UNION SELECT DISTINCT black_id, white_id FROM games
    WHERE white_id IS NOT NULL AND black_id IS NOT NULL AND white_id <> black_id),
  reach(node, root) AS (
    SELECT a, a FROM links
    UNION SELECT l.b, r.root FROM reach r JOIN links l ON l.a = r.node)
  SELECT node AS player_id, MIN(root) AS pool_id FROM reach GROUP BY node)
"""
