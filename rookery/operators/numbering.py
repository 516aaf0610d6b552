"""Consecutive numbering (1, 2, 3, ...) in a total order, without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task, and ``Window.partitionBy(group)`` does the same for every row of a group.
Here the rows are range-partitioned on (group, order), sorted inside each
slice, and each row takes its position in its slice plus the number of rows
of its group in earlier slices. A hot group spreads over many slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.materialize import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str,
                partition_by: Sequence[str] = (), start: Column | int = 1,
                slices: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... within each ``partition_by`` group.

    ``order_by`` must make the order total; rows that tie on it must be exact
    copies, which may then take either of their numbers. ``partition_by`` is
    meant for few groups (months, not players): the table of per-slice
    offsets holds about one row per slice plus one per group.
    """
    sort_keys = [F.col(c).asc_nulls_first() for c in partition_by] + [
        F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _slices(df, slices)
    # Slice bounds come from sampling the input, so the sliced rows are
    # materialised once: the counts and the rows below must see the same slices.
    ranged = materialize(
        df.repartitionByRange(n, *sort_keys)
          .sortWithinPartitions(*sort_keys)
          .withColumn("_slice", F.spark_partition_id())
          .withColumn("_pos", F.monotonically_increasing_id()
                      - F.shiftleft(F.col("_slice").cast("long"), _POSITION_BITS)))
    counts = ranged.groupBy("_slice", *partition_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select("_slice", *[F.col(c).alias(f"_k_{c}") for c in partition_by],
                             "_offset", "_first")
    if not partition_by:
        # One row per slice: the bound is the slice count, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    cond = ranged["_slice"] == offsets["_slice"]
    for c in partition_by:
        cond = cond & ranged[c].eqNullSafe(offsets[f"_k_{c}"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = ranged.join(offsets, cond, "inner")
    numbered = joined.withColumn(
        name, (start_col + F.col("_offset") + F.col("_pos") - F.col("_first")))
    return numbered.select(*df.columns, name)
