"""Token files in which any token can be read without decoding a block.

Ids are stored as directly addressable codes: an id is split into chunks of
``CHUNK_BITS`` bits, lowest first. Level 0 holds the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on. A bit per
chunk says whether its id goes on; counting the bits before it, with a rank
directory that keeps the counts so far, gives the chunk's place one level up.

A file is a Parquet table of segments, in ascending doc_id order. Spark
writes and commits it, so it can lie in any store and survives lost tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.text_buffers import text_blocks, word_codes
from rookery.session import checkpoint_dir, new_run_location, warehouse_dir

CHUNK_BITS = 8
#: Bits of a bitmap between two entries of its rank directory.
RANK_STEP = 512
#: A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 1 << 18
#: Distinct pieces of text whose ids a worker remembers at most, with eight ids each on average.
REMEMBERED = 1_500_000
TOKENIZER_FILE = "byte_bpe_50k.json"

_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """For each level: chunks, continuation bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        steps = np.add.reduceat(_BITS[bitmap].astype(np.int64), np.arange(0, len(bitmap), RANK_STEP // 8)) if len(bitmap) else []
        ranks = np.concatenate(([0], np.cumsum(steps)))[:-1] if len(bitmap) else np.zeros(0)
        levels.append(((rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.astype("<u4").tobytes()))
        rest = more[goes_on]
        if not len(rest):
            return levels


class Segment:
    """Random access to the ids of an encoded segment."""

    def __init__(self, levels: Iterable[tuple[bytes, bytes, bytes]]):
        self.levels = [(np.frombuffer(c, np.uint8), np.frombuffer(b, np.uint8), np.frombuffer(r, "<u4")) for c, b, r in levels]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """One id, from one chunk and one count on each of its levels."""
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << (CHUNK_BITS * level)
            byte, bit = divmod(at, 8)
            if not bitmap[byte] >> bit & 1:
                return value
            step = at // RANK_STEP
            at = int(ranks[step]) + int(_BITS[bitmap[step * RANK_STEP // 8:byte]].sum()) + int(_BITS[bitmap[byte] & ((1 << bit) - 1)])
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        value = None
        for chunks, bitmap, _ in reversed(self.levels):
            own = chunks.astype(np.uint32)
            if value is not None:
                own[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= value << np.uint32(CHUNK_BITS)
            value = own
        return value


class TextEncoder:
    """Token ids of whole texts, encoding each distinct piece of text once.

    The tokenizer splits texts before it merges bytes. Where a visible
    character meets white space, or a letter or digit meets ASCII punctuation,
    it always splits, so what lies between such places has the same ids in
    every text. Most pieces are words that come again and again. A text that
    holds the string of an added token is one piece: that string has its own id.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def _splits(data: np.ndarray) -> np.ndarray:
        """Positions at which the tokenizer splits whatever stands around them."""
        kind = _KIND[data]
        high = np.flatnonzero(data >= 128)
        lead = data[np.maximum(high - 1, 0)]
        before = data[np.maximum(high - 2, 0)]
        # Two-byte characters from U+00C0 on and three-byte ones of the CJK planes are visible ...
        visible = ((lead >= 0xC3) & (lead <= 0xDF)) | ((before >= 0xE4) & (before <= 0xED))
        kind[high] = np.where(visible, _VISIBLE, 0)
        # ... and the accented Latin letters are letters, all but the signs for times and divided by.
        kind[high[(lead == 0xC3) & (data[high] != 0x97) & (data[high] != 0xB7)]] = _VISIBLE | _WORD
        this, last = kind[1:], kind[:-1]
        return np.flatnonzero(((this & _SPACE != 0) & (last & _VISIBLE != 0)) | ((this & _MARK != 0) & (last & _WORD != 0))) + 1

    def _learn(self, codes: list[int], pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.starts[-1] + np.cumsum(sizes)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.starts[-1]:ends[-1]] = np.fromiter((i for own in found for i in own), np.uint32, int(sizes.sum()))
        self.known.update(zip(codes, range(len(self.starts) - 1, len(self.starts) - 1 + len(codes))))
        self.starts = np.concatenate((self.starts, ends))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's offset among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text, splits = data.tobytes(), self._splits(data)
        held = [m.start() for m in self.added.finditer(text)] if self.added else []
        if held:
            text_of = lambda at: np.searchsorted(offsets, at, "right")
            splits = splits[~np.isin(text_of(splits), text_of(held))]
        starts = np.sort(np.concatenate((splits, offsets[:-1][np.diff(offsets) > 0])))
        starts = starts[np.diff(starts, prepend=-1) > 0]
        ends = np.append(starts[1:], len(data))
        codes, first, which = np.unique(word_codes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.remembered or self.starts[-1] > 8 * self.remembered:
            self._forget()
        listed = codes.tolist()
        new = [k for k, code in enumerate(listed) if code not in self.known]
        if new:
            at = first[new]
            self._learn([listed[k] for k in new], [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        place = np.fromiter(map(self.known.__getitem__, listed), np.int64, len(listed))[which]
        begin, sizes = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


_SPACE, _VISIBLE, _WORD, _MARK = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 10]] = _SPACE
_KIND[33:127] = _VISIBLE | _MARK
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _KIND[_a:_b] = _VISIBLE | _WORD

_encoders: dict[int, TextEncoder] = {}


def _encoder(definition) -> TextEncoder:
    """One encoder per worker process, so tasks that follow each other share what it remembers."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition.value)
    return _encoders[key]


_SEGMENTS = ("part int, start long, doc_ids array<long>, n_tokens array<int>, "
             "levels array<struct<chunks: binary, bitmap: binary, ranks: binary>>")
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("bitmap", pa.binary()), ("ranks", pa.binary())]))


def _segment_writer(definition, end_id: int, segment_tokens: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encoder = _encoder(definition)
        doc_ids, sizes, ids, waiting = [], [], [], 0

        def segment() -> pa.RecordBatch:
            levels = [dict(zip(("chunks", "bitmap", "ranks"), level)) for level in encode_levels(np.concatenate(ids))]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([levels], _LEVELS)],
                ["part", "start", "doc_ids", "n_tokens", "levels"])

        for batch in batches:
            own_ids = batch.column("doc_id").to_pylist()
            for first, last, data, offsets in text_blocks(batch.column("text")):
                tokens, bounds = encoder.encode(data, offsets)
                tokens = np.insert(tokens, bounds[1:], end_id)
                doc_ids += own_ids[first:last]
                sizes += (np.diff(bounds) + 1).tolist()
                ids.append(tokens)
                waiting += len(tokens)
                if waiting >= segment_tokens:
                    yield segment()
                    start += waiting
                    doc_ids, sizes, ids, waiting = [], [], [], 0
        if doc_ids:
            yield segment()
    return write


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode whole texts in ascending doc_id order and write them as a token file.

    ``tokenizer`` is the path of a definition for the tokenizers library.
    ``end_id`` follows each document; a null text is empty. Documents without
    an id come first. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segment_writer(definition, end_id, segment_tokens), _SEGMENTS).write.parquet(path)


def _read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, start, doc_ids, sizes, levels = (batch.column(k)[row].as_py() for k in range(5))
            ids = Segment((level["chunks"], level["bitmap"], level["ranks"]) for level in levels).all().astype("<u4")
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([part] * len(sizes), pa.int32()), pa.array(start + bounds[:-1], pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "part", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start, n_tokens and a checksum of its ids."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row per part of the file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    found = segments.mapInArrow(_read_documents, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token file and report on it from what was written.

    ``tokenizers`` is the folder of tokenizer definitions, by default the one that TOKENIZER_DIR names.
    """
    path = new_run_location(checkpoint_dir(spark) or warehouse_dir(spark), "tokens")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path,
                 os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_index(spark, path)
