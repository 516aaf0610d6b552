"""Turn a corpus of documents into packed training batches, stage by stage.

Each stage reads what the stage before it kept. ``run`` writes every result
as Parquet on shared storage, so a lost executor costs one stage's tasks and
no stage computes its predecessors again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.llm.decontamination import without_benchmark_passages
from rookery.llm.exact_dedup import without_exact_copies
from rookery.llm.near_dedup import without_near_copies
from rookery.llm.packing import pack_bytes
from rookery.llm.quality import of_good_quality
from rookery.operators.materialize import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return of_good_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_bytes(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed batches of the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
