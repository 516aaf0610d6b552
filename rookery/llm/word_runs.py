"""Stretches of text that repeat the same words again and again.

A run is a stretch of consecutive words in which words ``period`` places
apart are equal, for at least four periods and six words, and which no
neighbouring word continues. Loops of generated text, repeated lines and
filled templates all show up as runs.

The words of a stretch enter a suffix automaton one by one. Its suffix links
form a tree, and the path from a word's state to the root holds everything
that ends there. A link-cut tree keeps that path as segments whose strings
last ended at the same earlier word. Each new word takes the whole path over;
where the distance to a segment's earlier end is not longer than the strings
in it, the two occurrences touch and are part of a run.

Every run is covered by five-word shingles that come again within a quarter
of its length. Only such stretches need the automaton, a small part of most
texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.text_buffers import WHITE_SPACE, joined_words, shingle_codes, split_words, text_blocks, word_codes

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Each run of at least LEAST_WORDS words and LEAST_PERIODS periods repeats all of its shingles of this size.
SHINGLE_WORDS = 5

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _LastOccurrences:
    """A suffix automaton whose suffix links form a link-cut tree.

    Each preferred path of the tree is one splay tree, ordered by depth. All
    strings on it last ended at the same word, ``colour`` of its root.
    """

    def __init__(self):
        self.following: list[dict] = [{}]
        self.longest, self.suffix = [0], [-1]
        self.above, self.left, self.right, self.colour = [-1], [-1], [-1], [-1]

    def _state(self, following: dict, longest: int, suffix: int) -> int:
        self.following.append(following)
        self.longest.append(longest)
        self.suffix.append(suffix)
        self.above.append(suffix)
        self.left.append(-1)
        self.right.append(-1)
        self.colour.append(-1)
        return len(self.longest) - 1

    def _splay(self, x: int) -> None:
        """Make x the root of its splay tree."""
        above, left, right = self.above, self.left, self.right
        while True:
            y = above[x]
            if y < 0 or (left[y] != x and right[y] != x):
                return
            z = above[y]
            inner = z >= 0 and (left[z] == y or right[z] == y)
            if inner and (left[y] == x) == (left[z] == y):
                self._rotate(y, z)
                self._rotate(x, y)
            else:
                self._rotate(x, y)
                if inner:
                    self._rotate(x, z)

    def _rotate(self, x: int, y: int) -> None:
        above, left, right = self.above, self.left, self.right
        z = above[y]
        if left[y] == x:
            left[y] = moved = right[x]
            right[x] = y
        else:
            right[y] = moved = left[x]
            left[x] = y
        if moved >= 0:
            above[moved] = y
        above[y], above[x] = x, z
        if z >= 0 and left[z] == y:
            left[z] = x
        elif z >= 0 and right[z] == y:
            right[z] = x
        else:
            self.colour[x] = self.colour[y]

    def append(self, word, last: int) -> int:
        """The state of the text so far with one more word; ``last`` is its state without it."""
        following, longest, suffix = self.following, self.longest, self.suffix
        state = self._state({}, longest[last] + 1, 0)
        p = last
        while p >= 0 and word not in following[p]:
            following[p][word] = state
            p = suffix[p]
        if p >= 0:
            q = following[p][word]
            if longest[q] > longest[p] + 1:
                q = self._split(p, q, word)
            suffix[state] = self.above[state] = q
        return state

    def _split(self, p: int, q: int, word) -> int:
        """Give the shorter strings of q a state of their own, next to q on its path."""
        self._splay(q)
        upper = self._state(self.following[q].copy(), self.longest[p] + 1, self.suffix[q])
        self.above[upper], self.left[upper], self.left[q] = q, self.left[q], upper
        if self.left[upper] >= 0:
            self.above[self.left[upper]] = upper
        self.suffix[q] = upper
        while p >= 0 and self.following[p].get(word) == q:
            self.following[p][word] = upper
            p = self.suffix[p]
        return upper

    def take_over(self, state: int, end: int) -> list[tuple[int, int, int]]:
        """Recolour the path from a state to the root; (earlier end, shortest, longest string) of its segments."""
        segments, below, x = [], -1, state
        while x >= 0:
            self._splay(x)
            parent = self.above[x]
            if self.colour[x] >= 0:
                segments.append((self.colour[x], self.longest[parent] + 1 if parent >= 0 else 1, self.longest[x]))
            if self.right[x] >= 0:
                self.colour[self.right[x]] = self.colour[x]
            self.right[x] = below
            below, x = x, parent
        self.colour[below] = end
        return segments


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a list of words, by start and period."""
    ends: dict[tuple[int, int], int] = {}
    index, state = _LastOccurrences(), 0
    for end, word in enumerate(words):
        state = index.append(word, state)
        for earlier, shortest, longest in index.take_over(state, end):
            period = end - earlier
            length = longest + period
            if shortest <= period and length >= LEAST_PERIODS * period and length >= LEAST_WORDS:
                ends[end + 1 - length, period] = end
    return sorted((start, end + 1 - start, period) for (start, period), end in ends.items())


def repeating_stretches(codes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of stretches of words outside of which there are no runs, for the texts of a block."""
    shingles, bounds = shingle_codes(codes, offsets, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    at = offsets[owner] + np.arange(len(shingles)) - bounds[owner]
    order = np.argsort(shingles, kind="stable")
    same = np.flatnonzero((shingles[order][1:] == shingles[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    apart = at[order[same + 1]] - at[order[same]]
    nearest = np.full(len(shingles), len(codes) + 1)
    np.minimum.at(nearest, order[same], apart)
    np.minimum.at(nearest, order[same + 1], apart)
    at, nearest, owner = at[nearest <= len(codes)], nearest[nearest <= len(codes)], owner[nearest <= len(codes)]
    while len(at):
        new = np.concatenate(([True], (at[1:] > at[:-1] + SHINGLE_WORDS) | (owner[1:] != owner[:-1])))
        first = np.flatnonzero(new)
        start, end = at[first], at[np.append(first[1:], len(at)) - 1] + SHINGLE_WORDS
        near = nearest * LEAST_PERIODS <= (end - start)[np.cumsum(new) - 1]
        if near.all():
            return list(zip(start.tolist(), end.tolist()))
        at, nearest, owner = at[near], nearest[near], owner[near]
    return []


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            starts, ends, words = split_words(data, offsets, WHITE_SPACE)
            codes = word_codes(data, starts, ends)
            runs: list[list[dict]] = [[] for _ in range(last - first)]
            keep = np.ones(len(starts), bool)
            for begin, end in repeating_stretches(codes, words):
                text = int(np.searchsorted(words, begin, side="right")) - 1
                for start, length, period in runs_of(codes[begin:end].tolist()):
                    keep[begin + start + period:begin + start + length] = False
                    runs[text].append({"start": int(begin + start - words[text]), "length": length, "period": period})
            kept = np.concatenate(([0], np.cumsum(keep)))[words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(runs, _RUNS),
                 pa.array(joined_words(data, starts[keep], ends[keep], kept), pa.string())], ["doc_id", "runs", "collapsed"])


def word_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs and the text without the repetitions.

    Words are what white space separates; the case counts. ``runs`` lists
    (start, length, period) by start and period, in words from 0.
    ``collapsed`` joins by one space the words that no run repeats: of each
    run, the words of its first period stay. A null text is empty, and a text
    without words has no runs. Repeated rows give repeated rows; other
    columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_repetitions(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the run's length in thousandths of its period. Of
    runs with equally many periods the first counts, then the one with the
    shorter period; without runs there is none, and its columns are null.
    """
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = word_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                                   F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                                   F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
                        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

