"""Ranks with shared ties, computed on tie groups instead of raw rows.

``rank()`` over a window holds a whole partition in one task. Rows that tie
on the ranking keys get the same rank, so the rows are first counted per tie
group (a partial aggregation that shrinks hot groups before the shuffle).
The running count of better tie groups then gives the rank, and a join
brings it back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` in which nulls equal each other."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def competition_rank(df: DataFrame, partition_by: Sequence[str],
                     order_by: Sequence[tuple[str, bool]], name: str) -> DataFrame:
    """``1 + rows of the same partition that come strictly before`` (SQL ``RANK``).

    ``order_by`` lists (column, descending) pairs; nulls sort last either way.
    """
    keys = list(partition_by) + [c for c, _ in order_by]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tie"))
    ordering = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
                for c, desc in order_by]
    w = Window.partitionBy(*partition_by).orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = groups.withColumn(
        name, (F.coalesce(F.sum("_tie").over(w), F.lit(0)) + 1).cast("int")).drop("_tie")
    return null_safe_join(df, ranked, keys)


def lower_count_for(values: DataFrame, population: DataFrame, column: str,
                    name: str) -> DataFrame:
    """For each row of a small ``values`` frame, count population rows strictly below it.

    Nulls rank below every number and equal each other. The population is
    reduced to one row per distinct value first, so the work is a partial
    aggregation plus a lookup per distinct value.
    """
    hist = population.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per distinct rating value: small by nature of the domain.
    below = hist.withColumn(name, F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return null_safe_join(values, below, [column])
