"""Spark session settings and the shared storage location of published tables.

The library never picks a machine-local folder on its own: tables that jobs
write go under ``rookery.warehouse.dir`` when it is set, else under the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "rookery.warehouse.dir"

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics, skewed join partitions are split, and all
# timestamps are UTC wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that wait for late lines may hold more than fits in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rookery",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables written by maintenance and streaming jobs.

    In order: ``rookery.warehouse.dir``, the shared ``spark.checkpoint.dir``,
    then Spark's own table warehouse (``spark.sql.warehouse.dir``).
    """
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/rookery"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rookery"


def new_run_location(root: str, job: str) -> str:
    """A folder name that no earlier run used: job name, UTC time and a random tag."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain Python can name the same folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_filesystem(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    """Create a local folder when the path is local; remote stores need no folders."""
    if is_local_filesystem(path):
        os.makedirs(local_path(path), exist_ok=True)
