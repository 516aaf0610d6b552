"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Every run of ten consecutive words of a benchmark item is a test string (an
item of fewer words is one). Texts are reduced to lower-case words with single
spaces, so a test string occurs exactly where its bytes do. The search slides
over the bytes: a shift table, indexed by a hash of the last few bytes under
the window, says how far no test string can start; where the shift is zero,
the suffix selects a bucket of test strings, their first bytes thin it out,
and a direct comparison confirms each occurrence.

numpy moves thousands of windows over the text at once. The benchmark reaches
the tasks in blocks of bounded size; each further block is one more pass over
the documents, which carries along what earlier passes have found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.text_buffers import LOWER, mix, text_blocks

WINDOW_WORDS = 10
#: Test strings broadcast at a time, about 100 bytes each.
BLOCK_WINDOWS = 500_000

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LANE = 512
_TABLE_BITS = 18
_GAP = np.zeros(256, bool)
_GAP[:128] = [not _WORD.match(chr(b)) for b in LOWER[:128]]
_TO_WORDS = np.where(_GAP, np.uint8(32), LOWER)


def words(text: str | None) -> list[str]:
    """Lower-case words: runs of digits, a-z and characters beyond ASCII."""
    return _WORD.findall((text or "").translate(_ASCII_LOWER))


_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def search_strings(text: str | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """The runs of ``size`` words of an item, or all of its words if there are fewer."""
    w = words(text)
    return {f" {' '.join(w[i:i + size])} ".encode() for i in range(max(1, len(w) - size + 1))} if w else set()


def _load(view: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` (at most 8) bytes that start at each position, as one number."""
    value = view[at]
    return value if length == 8 else value & np.uint64((1 << 8 * length) - 1)


def _eight_byte_view(padded: np.ndarray) -> np.ndarray:
    """At index i, the eight bytes from i on; ``padded`` ends with eight spare bytes."""
    return np.ndarray(len(padded) - 7, "<u8", padded.data, strides=(1,))


class _Patterns:
    """Shift table and suffix buckets of test strings whose lengths are alike."""

    def __init__(self, strings: list[bytes], numbers: list[int]):
        lengths = np.array([len(s) for s in strings])
        self.least = m = int(lengths.min())
        self.block = b = max(2, min(8, m // 2))
        joined = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
        view = _eight_byte_view(joined)
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        self.shifts = np.full(1 << _TABLE_BITS, m - b + 1, np.int64)
        for end in range(b, m + 1):
            keys = self._slot(_load(view, starts + end - b, b))
            self.shifts[keys] = np.minimum(self.shifts[keys], m - end)
        suffixes = _load(view, starts + m - b, b)
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.heads = suffixes[order], _load(view, starts[order], b)
        self.strings = [strings[i] for i in order]
        self.numbers = np.array(numbers)[order]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, padded: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and numbers of all occurrences."""
        m, b, view = self.least, self.block, _eight_byte_view(padded)
        last_start = len(text) - m
        at = np.arange(0, max(0, last_start + 1), _LANE)
        stop = np.minimum(at + _LANE, last_start + 1)
        found = []
        while len(at):
            shift = self.shifts[self._slot(_load(view, at + m - b, b))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(found) if found else np.zeros(0, np.int64)
        suffix = _load(view, at + m - b, b)
        low, high = np.searchsorted(self.suffixes, suffix), np.searchsorted(self.suffixes, suffix, side="right")
        sizes = high - low
        at = np.repeat(at, sizes)
        which = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(len(at))
        alike = self.heads[which] == _load(view, at, b)
        at, which = at[alike], which[alike]
        same = np.fromiter((text.startswith(self.strings[k], i) for i, k in zip(at.tolist(), which.tolist())),
                           bool, len(at))
        return at[same], self.numbers[which[same]]


class PatternBlock:
    """A block of test strings, with the items that each one comes from."""

    def __init__(self, sources: dict[bytes, set[str]]):
        self.strings = sorted(sources)
        self.names = sorted(set().union(*sources.values()))
        rank = {name: i for i, name in enumerate(self.names)}
        items = [sorted(rank[n] for n in sources[s]) for s in self.strings]
        self.item_starts = np.concatenate(([0], np.cumsum([len(x) for x in items]))).astype(np.int64)
        self.items = np.array([i for x in items for i in x], np.int64)
        self.sizes = np.array([s.count(b" ") - 1 for s in self.strings], np.int64)
        by_length = defaultdict(list)
        for i, s in enumerate(self.strings):
            by_length[len(s).bit_length()].append(i)
        self.groups = [_Patterns([self.strings[i] for i in own], own) for own in by_length.values()]

    def search(self, data: np.ndarray, offsets: np.ndarray):
        """Word count, hit flags of all words, their offsets, and (text, item) pairs.

        Each text must start and end with a gap.
        """
        plain = _TO_WORDS[data]
        gap = plain == 32
        keep = ~gap
        keep[1:] |= keep[:-1]
        keep[offsets[:-1]] = True
        plain = plain[keep]
        padded = np.concatenate((plain, np.zeros(8, np.uint8)))
        spaces = np.flatnonzero(plain == 32)
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        first = np.searchsorted(spaces, kept_before[offsets])
        change = np.zeros(len(spaces) + 1, np.int64)
        pairs = []
        text = plain.tobytes()
        for group in self.groups:
            at, number = group.find(padded, text)
            if len(at):
                word = np.searchsorted(spaces, at)
                np.add.at(change, word, 1)
                np.add.at(change, word + self.sizes[number], -1)
                owner = np.searchsorted(first, word, side="right") - 1
                counts = self.item_starts[number + 1] - self.item_starts[number]
                which = np.repeat(self.item_starts[number] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                pairs.append(np.unique(np.repeat(owner, counts) * len(self.names) + self.items[which]))
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return np.diff(first) - 1, np.cumsum(change[:-1]) > 0, first, pairs


def pattern_blocks(benchmark: DataFrame, window: int, block_windows: int) -> Iterator[dict[bytes, set[str]]]:
    """Test strings and the ids of their items, a bounded number at a time."""
    sources: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for string in search_strings(text, window):
            sources[string].update([] if item_id is None else [item_id])
        if len(sources) >= block_windows:
            yield dict(sources)
            sources.clear()
    yield dict(sources)


_FOUND = "doc_id long, n_words long, n_hit long, hits binary, items array<string>"


def _searcher(block, is_last: bool):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = block.value
        for batch in batches:
            earlier_hits, earlier_items = batch.column("hits"), batch.column("items")
            for start, end, data, offsets in text_blocks(batch.column("text")):
                n_words, hit, first, pairs = patterns.search(data, offsets)
                owner, item = np.divmod(pairs, max(1, len(patterns.names)))
                bounds = np.searchsorted(owner, np.arange(end - start + 1))
                touched = np.concatenate(([0], np.cumsum(hit)))
                n_hit = touched[first[1:]] - touched[first[:-1]]
                hits, items = [None] * (end - start), []
                for i in range(end - start):
                    names = [patterns.names[k] for k in item[bounds[i]:bounds[i + 1]]]
                    before = earlier_hits[start + i].as_py()
                    if n_hit[i] or before:
                        flags = hit[first[i]:first[i + 1]]
                        if before:
                            flags = flags | np.unpackbits(np.frombuffer(before, np.uint8), count=len(flags)).astype(bool)
                            n_hit[i] = flags.sum()
                        hits[i] = None if is_last else np.packbits(flags).tobytes()
                    items.append(names + (earlier_items[start + i].as_py() or []))
                columns = [batch.column("doc_id").slice(start, end - start), pa.array(n_words, pa.int64()),
                           pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]
                names = ["doc_id", "n_words", "n_hit", "hits", "items"]
                if not is_last:
                    columns.append(batch.column("text").slice(start, end - start))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names)
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit and the sorted ids of the items that occur in it.

    ``n_hit`` counts the document's words inside any occurrence of a test
    string. Null and empty texts have no words. Repeated documents give
    repeated rows. A benchmark row without id marks words but names no item;
    without words it has no test string. Other columns are ignored.
    """
    spark = docs.sparkSession
    # The gap at either end lets a test string match at the edges of a text.
    found = docs.select(F.col("doc_id").cast("long"),
                        F.concat(F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"),
                        F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    blocks = pattern_blocks(benchmark, window, block_windows)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        last = following is None
        found = found.mapInArrow(_searcher(spark.sparkContext.broadcast(PatternBlock(block)), last),
                                 _FOUND if last else _FOUND + ", text string")
        block = following
    return found.select("doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each document they make up."""
    found = find_benchmark_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                                    spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all of their columns.

    Documents are matched by ``doc_id``; those without one are kept.
    """
    leaks = (find_benchmark_passages(docs, benchmark).filter(F.col("n_hit") > 0)
             .select(F.col("doc_id").alias("_leak_id")))
    return docs.join(leaks, docs["doc_id"] == leaks["_leak_id"], "left_anti")
