"""First-wins deduplication: keep one row per key in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep, for every key, the first row in ``order_by`` order.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key holding a
    large share of the rows is reduced map-side instead of in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .filter(F.col("_first_rank") == 1)
              .drop("_first_rank"))
