"""Publish a set of tables together, and read the latest published set.

Parquet files cannot be updated in place, and a job must not overwrite the
files it is reading. Every refresh therefore writes all tables into a new
version folder; only when every table is written is one row appended to the
publication log, a small Parquet table beside the versions. Readers take the
newest logged version, so they see either the old set or the new set.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.session import new_run_location

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("published_at", T.TimestampNTZType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
])


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, empty if nothing has been written there yet. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publication_log(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   partition_by: dict[str, list[str]] | None = None) -> str:
    """Write every table to a fresh version folder, then log the version as current."""
    version = new_run_location(root, "versions")
    for name, df in tables.items():
        write_table(df, f"{version}/{name}", (partition_by or {}).get(name, ()))
    entry = spark.createDataFrame(
        [(version, datetime.now(timezone.utc).replace(tzinfo=None), sorted(tables))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(publication_log(root))
    return version


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest published version of every table under ``root``.

    A publication may hold some of the tables only; the others stay as the
    last publication that held them left them.
    """
    log = read_if_written(spark, publication_log(root), LOG_SCHEMA)
    newest = (log.select(F.explode("tables").alias("name"), F.struct("published_at", "version").alias("v"))
              .groupBy("name").agg(F.max("v").alias("v")).select("name", "v.version"))
    return {row.name: spark.read.parquet(f"{row.version}/{row.name}") for row in newest.collect()}  # one row per table


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder, or None before the first publication."""
    log = read_if_written(spark, publication_log(root), LOG_SCHEMA)
    row = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).select("version").first()
    return row["version"] if row else None


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                   version: str | None = None) -> DataFrame:
    """One table of the current (or given) published version."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(f"{version}/{name}")
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df
