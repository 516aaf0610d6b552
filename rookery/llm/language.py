"""Tell the language of documents by rank-order profiles of n-grams.

Each language's profile is the list of its most frequent n-grams, most
frequent first. A document gets such a list from its whole text; its distance
to a language is the sum over its n-grams of how far out of place each one is
there (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.holdout import held_out
from rookery.llm.text_buffers import LOWER, text_blocks

PROFILE_SIZE = 300
#: N-grams of one to this many bytes.
LONGEST = 3
#: Labelled documents to learn each language from at most; which ones depends on a hash of the id alone.
TRAINING_ROWS = 2_000
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
# Whatever is no letter reads as one space, so word edges count as part of n-grams.
_PLAIN = np.where(_LETTER[LOWER], LOWER, np.uint8(32))


def _ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one text as numbers, and how often each occurs."""
    plain = _PLAIN[data]
    keep = plain != 32
    keep[1:] |= keep[:-1]
    plain = np.concatenate(([32], plain[keep])).astype(np.uint32)
    if len(plain) and plain[-1] != 32:
        plain = np.append(plain, np.uint32(32))
    codes, own = [], plain
    for n in range(1, LONGEST + 1):
        if n > 1:
            own = own[:-1] << np.uint32(8) | plain[n - 1:]
        codes.append(own[own != 32])
    return np.unique(np.concatenate(codes), return_counts=True)


def _most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Most frequent first; equally frequent ones by their bytes."""
    return codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang")
        for first, last, data, offsets in text_blocks(batch.column("text")):
            for i in range(last - first):
                codes, counts = _ngrams(data[offsets[i]:offsets[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[first + i].as_py()] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(counts, pa.int64())],
                    ["lang", "ngram", "n"])


def learn_profiles(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """The profile of each language, from documents that name theirs and are not held out."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .withColumn("_place", F.row_number().over(by_hash)).filter(F.col("_place") <= training_rows).select("doc_id").distinct())
    counts = (docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull()).join(chosen, "doc_id", "left_semi")
              .select("lang", "text").mapInArrow(_count_by_language, "lang string, ngram long, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    place = Window.partitionBy("lang").orderBy(F.col("n").desc(), "ngram")
    top = counts.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # a few hundred n-grams for each language
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {lang: np.array(own, np.uint32) for lang, own in profiles.items()}


def _has_letter(data: np.ndarray) -> bool:
    return bool(((LOWER[data] >= 97) & (LOWER[data] <= 122)).any()) or (
        bool((data > 127).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "ignore")))


def language_of(profiles: dict[str, np.ndarray], text: Column | str) -> Column:
    """Struct of ``lang_pred`` and ``score``: 1 for a text ranked as the language is, 0 with nothing in common.

    Texts that are null or have no letter are ``und`` with score 0; so is every text if there is no profile.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))

    @F.arrow_udf("lang_pred string, score double")
    def tell(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            langs, scores = [], []
            for first, last, data, offsets in text_blocks(column):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    own = data[a:b]
                    if not names or not _has_letter(own):
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    top = _most_frequent(*_ngrams(own))
                    places = np.arange(len(top))
                    distances = []
                    for codes, ranks in tables:
                        at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
                        distances.append(np.where(codes[at] == top, np.abs(ranks[at] - places), PROFILE_SIZE).sum())
                    best = int(np.argmin(distances))
                    langs.append(names[best])
                    scores.append(1 - float(distances[best]) / (PROFILE_SIZE * len(top)))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])
    return tell(text)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with those marked that no profile was learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    told = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of(learn_profiles(docs), docs["text"]).alias("told"))
    return told.select("doc_id", "held_out", "told.lang_pred", "told.score")
