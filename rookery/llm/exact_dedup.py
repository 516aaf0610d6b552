"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own bytes say so, which gives equal texts equal
chunks. Each chunk gets a 64-bit identifier; one grouping over all chunks
verifies against their SHA-256 digests that no identifier stands for two
contents (if one ever does, the digests take its place). A document is then
its recipe, the ordered list of identifiers, and documents are compared by
recipe: after the first reading no text moves again, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.text_buffers import LOWER, text_blocks
from rookery.operators.materialize import materialize

#: A cut falls after eight bytes whose product with this odd number starts with CUT_BITS zero bits.
_CUT_FACTOR = np.uint64(0x9FB21C651E98DF25)
CUT_BITS = 11
LEAST_CHUNK, LARGEST_CHUNK = 512, 16_384

_RECIPES = "doc_id long, text_sha256 string, chunks array<long>, digests array<binary>"


def cut_points(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """For each text, where its chunks end; the last end is the text's own."""
    if len(data) >= 8:
        window = np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))
        hits = np.flatnonzero((window * _CUT_FACTOR) >> np.uint64(64 - CUT_BITS) == 0) + 8
    else:
        hits = np.zeros(0, np.int64)
    low = np.searchsorted(hits, offsets[:-1] + 8)
    high = np.searchsorted(hits, offsets[1:])
    cuts = []
    for start, end, own in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                               (hits[a:b].tolist() for a, b in zip(low, high))):
        ends = []
        for at in [*own, end]:
            while at - start > LARGEST_CHUNK:
                start += LARGEST_CHUNK
                ends.append(start)
            if at - start >= LEAST_CHUNK or (at == end and at > start):
                ends.append(at)
                start = at
        cuts.append(ends)
    return cuts


def _write_recipes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            plain = LOWER[data]
            whole, chunks, digests = [], [], []
            for start, end, ends in zip(offsets[:-1].tolist(), offsets[1:].tolist(), cut_points(plain, offsets)):
                whole.append(sha256(plain[start:end]).hexdigest())
                own = [sha256(plain[a:b]).digest() for a, b in zip([start, *ends], ends)]
                digests.append(own)
                chunks.append([int.from_bytes(d[:8], "little", signed=True) for d in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(whole, pa.string()),
                 pa.array(chunks, pa.list_(pa.int64())), pa.array(digests, pa.list_(pa.binary()))],
                ["doc_id", "text_sha256", "chunks", "digests"])


def clashing_chunks(recipes: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk content."""
    chunk = recipes.select(F.explode(F.arrays_zip("chunks", "digests")).alias("c")).select("c.chunks", "c.digests")
    return (chunk.groupBy("chunks").agg(F.min("digests").alias("least"), F.max("digests").alias("most"))
            .filter("least != most"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. The row with the largest doc_id stays. Rows repeated under one
    doc_id share its fate; a row without id stays only if all its equals have
    none. Other columns are ignored.
    """
    recipes = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_write_recipes, _RECIPES))
    recipe = "chunks" if clashing_chunks(recipes).isEmpty() else "digests"
    # Stored groups let Spark split the join where one group holds a large share of the rows.
    groups = materialize(recipes.groupBy(F.col(recipe).alias("_recipe"))
                         .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size")).filter("_size > 1"))
    found = recipes.join(groups, recipes[recipe] == groups["_recipe"], "left")
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all of their columns; those without an id all stay."""
    copies = exact_copies(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["_copy_id"], "left_anti")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies of another, and which copy stays."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"))
