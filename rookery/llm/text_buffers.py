"""Vectorised work on the UTF-8 bytes of Arrow string columns.

Operators that scan whole texts read a batch's texts as one byte buffer with
document offsets, so numpy handles all of them at once instead of looping
over strings. Buffers are cut into blocks of bounded size first: memory does
not depend on how many long texts a batch holds. Only a single text longer
than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Longer byte spans are coded in parts of this size.
PART_BYTES = 256

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Says for each byte whether it is ASCII white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[list(b" \t\n\v\f\r")] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_blocks(column, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive rows of an Arrow string column.

    ``offsets`` has one entry more than there are rows and starts at 0. A null
    text reads as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, values = column.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets): byte spans of the words of each text.

    ``is_gap`` says for each byte value whether it separates words; a text's
    end always does. Text ``i`` owns the words ``word_offsets[i]`` up to
    ``word_offsets[i + 1]``.
    """
    inside = ~is_gap[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and the places where they start; the last one is the end."""
    sizes = ends - starts + 1
    at = np.concatenate(([0], np.cumsum(sizes)))
    spaced = np.append(data, np.uint8(32))[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])]
    spaced[at[1:] - 1] = 32
    return spaced.tobytes(), at


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_offsets: np.ndarray) -> list[bytes]:
    """Each text's words, joined by single spaces."""
    text, at = spaced_words(data, starts, ends)
    bounds = at[word_offsets].tolist()
    return [text[a:max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every bit depends on every other one."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > 4 * BLOCK_BYTES:  # one very long text: don't keep its tables
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte span; equal spans have equal codes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    code = lambda a, b: mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
    codes = code(starts, ends)
    # A sum of powers tells short spans apart. There are different long ones with equal sums, so they count part by part.
    for k in np.flatnonzero(ends - starts > PART_BYTES).tolist():
        cuts = np.append(np.arange(starts[k], ends[k], PART_BYTES), ends[k])
        codes[k] = mix(_chained(code(cuts[:-1], cuts[1:])))[0]
    return codes


def _chained(parts: np.ndarray) -> np.ndarray:
    """One code for a list of codes, in which every code's place counts."""
    places = mix(np.arange(1, len(parts) + 1, dtype=np.uint64))
    return np.array([len(parts)], np.uint64) + mix(parts ^ places).sum(dtype=np.uint64)


def shingle_codes(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's runs of ``size`` consecutive words, with the texts' offsets among them.

    A text with fewer words, but not none, has one run: all of its words.
    """
    counts = np.diff(word_offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = word_offsets[owner] + np.arange(offsets[-1]) - offsets[owner]
    length = np.minimum(counts[owner], size)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    codes = length.astype(np.uint64)
    for k in range(size):
        term = np.where(k < length, padded[at + k], np.uint64(0))
        codes = codes * np.uint64(0xD6E8FEB86659FD93) + term
        codes ^= codes >> np.uint64(32)
    return mix(codes), offsets
