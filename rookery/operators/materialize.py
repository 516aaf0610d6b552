"""Materialise an intermediate result once, on shared storage.

Used where two branches of a plan must see exactly the same rows, and in
iterative jobs to keep each round's plan short. The rows are written as a
Parquet table in the cluster's shared checkpoint folder (or, without one,
under the warehouse) and read back: the new plan is a plain file scan that
no longer refers to the plan that produced it, and the files survive the
loss of executors, unlike a cache.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rookery.session import checkpoint_dir, new_run_location, warehouse_dir


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``df``, stored; ``partition_by`` names columns whose filters should read only what they need."""
    spark = df.sparkSession
    root = checkpoint_dir(spark) or warehouse_dir(spark)
    path = new_run_location(root, "_intermediate")
    df.write.partitionBy(*partition_by).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stored_at = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete frames that ``materialize`` returned, once nothing that is still to run reads them."""
    for df in stored:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(df._stored_at)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
