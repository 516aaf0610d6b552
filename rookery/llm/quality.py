"""Score the quality of documents with boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.boosted_trees import BoostedTrees, fit
from rookery.llm.holdout import held_out
from rookery.llm.text_buffers import split_words, text_blocks, word_codes

#: Labelled documents to learn from at most; which ones depends on a hash of the id alone.
TRAINING_ROWS = 20_000

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t\r\n\v\f", "stop": b".,;:?'\"-()", "shout": b"!", "markup": b"|<>[]{}=_/\\~^`", "symbol": b"#$%&*@+",
    "line": b"\n", "beyond_ascii": bytes(range(128, 256)),
}
_MEMBERS = np.zeros((256, len(_KINDS)))
for _k, _bytes in enumerate(_KINDS.values()):
    _MEMBERS[list(_bytes), _k] = 1
_GAP = np.zeros(256, bool)
_GAP[list(b" \t\r\n\v\f")] = True
#: Share of each kind of byte, then length, word length, immediate repeats, repeated neighbours at two words, distinct words.
FEATURES = len(_KINDS) + 5


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text, from all of its bytes; an empty or null text gives zeros."""
    rows = [np.zeros((0, FEATURES))]
    for first, last, data, offsets in text_blocks(column):
        counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
        length = np.maximum(np.diff(offsets), 1)
        starts, ends, words = split_words(data, offsets, _GAP)
        codes = word_codes(data, starts, ends)
        n_words = np.diff(words)
        owner = np.repeat(np.arange(last - first), n_words)
        again = [np.bincount(owner[k:], np.concatenate((codes[k:] == codes[:-k],)) & (owner[k:] == owner[:-k]), last - first)
                 if len(codes) > k else np.zeros(last - first) for k in (1, 2)]
        distinct = np.array([len(set(codes[a:b].tolist())) for a, b in zip(words[:-1], words[1:])])
        per_word = 1 / np.maximum(n_words, 1)
        rows.append(np.column_stack((counts @ _MEMBERS / length[:, None], np.log1p(np.diff(offsets)), length * per_word * (n_words > 0),
                                     again[0] * per_word, again[1] * per_word, distinct * per_word)))
    return np.concatenate(rows)


def _statistics_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = statistics(batch.column("text"))
        values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([values, batch.column("quality")], ["features", "quality"])


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learn from at most ``training_rows`` labelled documents outside the held-out third.

    A document labelled twice counts with its lower label; labels other than 0 and 1 are ignored.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    found = texts.mapInArrow(_statistics_of, "features array<double>, quality int").toArrow()
    rows = found.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return fit(rows, found.column("quality").to_numpy().astype(float))


def quality_score(model: BoostedTrees, text: Column | str) -> Column:
    """Between 0 and 1; higher means that label 1 is likelier."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(model.score(statistics(column)), pa.float64())
    return score(text)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document, with those marked that no model learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents that score ``least_score`` or more, with all of their columns."""
    return docs.filter(quality_score(train(docs, labels), docs["text"]) >= least_score)
