"""Near-duplicate documents by circulant MinHash, confirmed on full sets.

A document is the set of its five-word shingles. Two permutations give its
whole signature: the first places every shingle on a ring, the second numbers
the ring, and coordinate k is the least number found k steps further round.
Bands of the signature put documents into buckets (C-MinHash, Li and Li 2021).

Documents with equal sets form one class and are compared once. Exact
intersections of full sets decide on every link, in two steps. First each
document meets only the smallest id of its buckets, which connects most groups
of copies with work that grows with their size. Then whatever a bucket holds
besides its largest connected part meets the rest of the bucket. Only links
that connect something are passed on, never all pairs, and both steps split
large groups into blocks, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.text_buffers import LOWER, WHITE_SPACE, mix, shingle_codes, split_words, text_blocks, word_codes
from rookery.operators.components import connected_components
from rookery.operators.materialize import discard, materialize

SHINGLE_WORDS = 5
#: Link at 75 shared shingles or more out of 100 in either text.
SIMILAR_PERCENT = 75
#: At that similarity, one pair in 128,000 shares no band. Of pairs with a similarity of 0.3, one in 23 does share one.
BANDS, BAND_ROWS = 60, 6
#: Shingles that one block of a bucket holds on average at most.
BLOCK_SHINGLES = 2_000_000
#: Lists of ids go to the texts or sets that they name, and not the other way round, up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000

_RING_BITS = 20
_ring: list[np.ndarray] = []


def shingle_sets(column) -> Iterator[np.ndarray]:
    """For each text of an Arrow column, the sorted codes of its distinct shingles."""
    for _, _, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, words = split_words(data, offsets, WHITE_SPACE)
        codes, bounds = shingle_codes(word_codes(data, starts, ends), words, SHINGLE_WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(codes[a:b])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if b > a else own


def _numbered_ring() -> np.ndarray:
    """At place p, the numbers at p and the following places."""
    if not _ring:
        width = BANDS * BAND_ROWS
        numbers = np.random.Generator(np.random.PCG64(7)).permutation(1 << _RING_BITS).astype(np.uint32)
        _ring.append(np.lib.stride_tricks.sliding_window_view(np.concatenate((numbers, numbers[:width])), width))
    return _ring[0]


def signature(codes: np.ndarray) -> np.ndarray:
    """All coordinates at once: the least of the shingles' stretches of the ring."""
    ring = _numbered_ring()
    places = (codes >> np.uint64(64 - _RING_BITS)).astype(np.int64)
    return np.min([ring[places[i:i + 2048]].min(0) for i in range(0, len(places), 2048)], axis=0)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for codes in shingle_sets(batch.column("text")):
            sizes.append(len(codes))
            keys.append(blake2b(codes.tobytes(), digest_size=16).digest() if len(codes) else None)
            if len(codes):
                value = number
                for row in signature(codes).reshape(BANDS, BAND_ROWS).T:
                    value = mix(value ^ row)
                bands.append(value.view(np.int64))
        filled = np.array(sizes, np.int64) > 0
        ends = np.concatenate(([0], np.cumsum(filled) * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64)))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, codes in enumerate(shingle_sets(batch.column("text"))):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, 1), pa.array([codes.tobytes()], pa.binary())],
                                             ["doc_id", "codes"])


def is_similar(shared: np.ndarray, size: np.ndarray, other_size: np.ndarray | int) -> np.ndarray:
    return 100 * shared >= SIMILAR_PERCENT * (size + other_size - shared)


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect, given that equal ``parts`` are connected already.

    Sets of different ``sides`` meet, and those of side 2 meet each other, too.
    An inverted index counts what a set shares with all others in one pass.
    The largest connected part needs no passes of its own: each set outside
    still meets all of it. The set whose shingles are the most common goes
    first, because it may connect many at once.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    codes, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    common = np.searchsorted(codes, codes, side="right") - np.searchsorted(codes, codes)
    group, links, largest = np.unique(parts, return_inverse=True)[1], [], None
    for i in (int((np.bincount(owners, common, n) / sizes).argmax()), *range(n)):
        if largest is not None and group[i] == group[largest]:
            continue
        low, high = np.searchsorted(codes, sets[i]), np.searchsorted(codes, sets[i], side="right")
        counts = high - low
        where = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[where], minlength=n)
        similar = is_similar(shared, sizes, sizes[i]) & (group != group[i]) & ((sides != sides[i]) | (sides == 2))
        for j in np.flatnonzero(similar).tolist():
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
        if largest is None:
            largest = int((group == np.bincount(group).argmax()).argmax())
    return links


_LINKS = "src long, dst long"


def _as_links(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def _sets_in(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(c.as_buffer(), np.uint64) for c in table.column("codes")]


def _link_block(table: pa.Table) -> pa.Table:
    return _as_links(spanning_links(table.column("doc_id").to_numpy(), _sets_in(table), table.column("side").to_numpy(),
                                    table.column("part").to_numpy()))


def _link_to_centre(table: pa.Table) -> pa.Table:
    ids, sets, centre = table.column("doc_id").to_pylist(), _sets_in(table), table.column("centre")[0].as_py()
    middle = sets[ids.index(centre)]
    shared = [len(np.intersect1d(own, middle, assume_unique=True)) for own in sets]
    similar = is_similar(np.array(shared), np.array([len(own) for own in sets]), len(middle))
    return _as_links([(i, centre) for i, near in zip(ids, similar) if near and i != centre])


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _sent_if_short(ids: DataFrame) -> DataFrame:
    """A stored list of ids, to be joined by broadcast if it is short enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def links_to_centres(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links between documents and the smallest id of each of their buckets."""
    # A set with far fewer shingles than the other cannot share enough of them.
    alike = F.expr(f"100 * least(n_shingles, centre_shingles) >= {SIMILAR_PERCENT} * greatest(n_shingles, centre_shingles)")
    pairs = materialize(members.filter((F.col("doc_id") != F.col("centre")) & alike).select("doc_id", "n_shingles", "centre").distinct())
    # Stored, so that Spark can split the join where one centre has a large share of the documents.
    centres = materialize(pairs.groupBy("centre").agg(_blocks(F.sum("n_shingles")).alias("blocks")))
    places = materialize(pairs.join(centres, "centre").select("doc_id", "centre", _own_block(F.col("blocks")).alias("block")).union(
        centres.select(F.col("centre").alias("doc_id"), "centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))))
    links = materialize(sets.join(_sent_if_short(places), "doc_id").groupBy("centre", "block").applyInArrow(_link_to_centre, _LINKS))
    discard(pairs, centres, places)
    return links


def links_between_parts(sets: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """Links that join different components inside a bucket, whose smallest id has met all others already."""
    members = materialize(members.filter("doc_id != centre").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                          .select("doc_id", "n_shingles", "band", F.coalesce("component", "doc_id").alias("part")))
    parts = members.groupBy("band", "part").agg(F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("shingles", "part"))
    buckets = materialize(parts.groupBy("band").agg(largest.alias("largest"), F.sum("shingles").alias("shingles")).filter("shingles > largest.shingles")
                          .select("band", F.col("largest.part").alias("largest"), _blocks(F.col("shingles") - F.col("largest.shingles")).alias("others"),
                                  _blocks(F.col("largest.shingles")).alias("blocks")))
    # Blocks of the other parts come first. They meet every block, those of the largest part only them.
    in_largest = F.col("part") == F.col("largest")
    own = F.when(in_largest, F.col("others") + _own_block(F.col("blocks"))).otherwise(_own_block(F.col("others")))
    last = F.when(in_largest, F.col("others")).otherwise(F.col("others") + F.col("blocks")) - 1
    # The other parts' documents of one block meet each other where they meet the largest part's first block.
    side = lambda block: (F.when(in_largest, 1).when(block == F.col("others"), 2)
                          .when((block < F.col("others")) & (block < F.col("own")), 1).otherwise(0))
    meetings = F.transform(F.filter(F.sequence(F.lit(0), F.col("last")), lambda block: block != F.col("own")), lambda block: F.struct(
        F.least("own", block).alias("low"), F.greatest("own", block).alias("high"), side(block).alias("side")))
    places = materialize(members.join(buckets, "band").withColumns({"own": own, "last": last})
                         .select("doc_id", "band", "part", F.inline(meetings)))
    links = materialize(sets.join(_sent_if_short(places), "doc_id").groupBy("band", "low", "high").applyInArrow(_link_block, _LINKS))
    discard(members, buckets, places)
    return links


def similar_links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (src, dst) between documents of different sets that connect all similar ones."""
    first = sketches.filter("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("d")).select("d.*")
    entries = materialize(first.select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    same = [F.count(F.lit(1)).alias("members"), F.min(F.struct("doc_id", "n_shingles")).alias("centre"),
            F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("y")]
    # Buckets with the same members count once.
    buckets = materialize(entries.groupBy("band").agg(*same).filter("members > 1")
                          .groupBy("members", "centre", "x", "y").agg(F.min("band").alias("band"))
                          .select("band", F.col("centre.doc_id").alias("centre"), F.col("centre.n_shingles").alias("centre_shingles")))
    members = materialize(entries.join(_sent_if_short(buckets), "band"))
    discard(entries, buckets)
    # Only documents that share a bucket need their full sets, but those need them several times.
    shared = materialize(members.select("doc_id").distinct())
    sets = materialize(docs.join(_sent_if_short(shared), "doc_id", "left_semi").mapInArrow(_sets_of, "doc_id long, codes binary"))
    to_centres = links_to_centres(sets, members)
    components = connected_components(to_centres)
    links = to_centres.union(links_between_parts(sets, members, components))
    discard(members, shared, sets, components)
    return links


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Words are separated by white space, A-Z lower-cased. A text of fewer than
    five words has one shingle, one without words none and no links. A
    component is named by its smallest doc_id, the one that stays. Rows
    without an id never link others; they belong to the component of an equal
    set, if there is one, and else stay. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    components = connected_components(similar_links(docs, sketches))
    classes = (sketches.filter("set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("size")))
    # Stored, so that Spark can split the join where one class has a large share of the rows.
    named = materialize(classes.join(components, "node", "left").filter("size > 1 or component is not null")
                        .select("set_key", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, with all columns; those without an id all stay."""
    copies = near_copies(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["_copy_id"], "left_anti")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other, and which one stays."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
