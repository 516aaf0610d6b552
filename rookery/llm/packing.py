"""Pack documents into batches of sequences with little padding.

Documents are cut into pieces of at most ``longest`` tokens. Sequences of one
batch are padded to their bucket's length, so bucket lengths decide how much
is wasted. A histogram of all piece lengths has at most ``longest`` entries
however many documents there are; dynamic programming over it finds the
bucket lengths with the least padding. Inside each bucket, batches fill up to
the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.numbering import number_rows

LONGEST, BUCKETS, BATCH_TOKENS = 4096, 8, 65_536


def best_bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, rising, that pad the given lengths least in total.

    ``cost[j]`` is the least padded size of the j shortest lengths. With one
    more bucket, the last one starts after some i; all i are tried at once.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    before = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()]))).astype(float)
    cost = np.full(len(lengths) + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, len(lengths))):
        following, choice = cost.copy(), np.full(len(cost), -1)
        for j in range(1, len(cost)):
            padded = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            i = int(padded.argmin())
            if padded[i] < following[j]:
                following[j], choice[j] = padded[i], i
        choices.append(choice)
        cost = following
    ends, j = [], len(lengths)
    for choice in reversed(choices):
        if j and choice[j] >= 0:
            ends.append(int(lengths[j - 1]))
            j = int(choice[j])
    return ends[::-1]


def pack(docs: DataFrame, n_tokens: str, longest: int = LONGEST, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, bucket_length, batch and slot.

    A piece covers ``length`` tokens of its document from ``start`` on. Batch
    numbers count within a bucket length; a batch has ``batch_tokens //
    bucket_length`` slots (one at least), and only the last of a bucket can
    have fewer. Documents without tokens have no piece. Repeated documents are
    packed as often as they occur. Other columns are ignored.
    """
    starts = F.when(F.col("_n") > 0, F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(longest).cast("long")))
    pieces = (docs.select("doc_id", F.col(n_tokens).cast("long").alias("_n"))
              .select("doc_id", "_n", F.posexplode(starts).alias("piece", "start"))
              .select("doc_id", "piece", "start", F.least(F.col("_n") - F.col("start"), F.lit(longest)).cast("int").alias("length")))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``longest`` rows
    ends = best_bucket_lengths(counts, buckets) or [longest]
    bucket = F.lit(ends[-1])
    for end in reversed(ends[:-1]):
        bucket = F.when(F.col("length") <= end, end).otherwise(bucket)
    # Ordered by a hash, so that batches mix sources; numbering needs no bucket in one task.
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("length")]
    numbered = number_rows(pieces.withColumn("bucket_length", bucket), order, "_place", ["bucket_length"], start=0)
    slots = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length"))).cast("long")
    return numbered.select("doc_id", "piece", "start", "length", "bucket_length",
                           F.floor(F.col("_place") / slots).alias("batch"), (F.col("_place") % slots).cast("int").alias("slot"))


def pack_bytes(docs: DataFrame) -> DataFrame:
    """Pack for a model that reads UTF-8 bytes: every byte of a text is one token."""
    return pack(docs.select("doc_id", F.octet_length("text").alias("n_tokens")), "n_tokens")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document goes in byte-level training batches."""
    return pack_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
