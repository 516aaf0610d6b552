"""Top-k by a stated order: a per-partition partial top-k, then a merge of k rows each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The k first rows in ``order_by`` order (Spark plans ``TakeOrderedAndProject``)."""
    return df.orderBy(*order_by).limit(k)
