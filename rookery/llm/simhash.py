"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched by the general pigeonhole principle (Qin et al.,
"GPH: Similarity Search in Hamming Space"). The bits are dealt into
partitions, bits that tend to agree into the same one. Each partition gets a
threshold of its own, and thresholds plus one add up to one more than the
bits that may differ. Two similar fingerprints then keep within the threshold
of at least one partition. Dynamic programming picks the thresholds, and with
them the number of partitions, by the work that they are expected to cause.

A fingerprint is at home in one bucket of each partition and visits the
buckets within the threshold. As in a group of many copies nearly all pairs
are similar, pairs are not listed. First every fingerprint of a bucket meets
the bucket's smallest id only. What that connects forms parts, and then only
fingerprints of different parts are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookery.llm.text_buffers import LOWER, WHITE_SPACE, spaced_words, split_words, text_blocks
from rookery.operators.components import connected_components
from rookery.operators.materialize import materialize

SHINGLE_WORDS = 4
SEED = 42
DIFFERING_BITS = 4
#: A visit to a bucket takes as long as this many comparisons.
VISIT_COST = 10

_BUCKET = ["partition", "bucket"]


def fingerprints_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint for each text: the bits that are set in more than half of its shingles' hashes."""
    data = LOWER[data]
    starts, ends, words = split_words(data, offsets, WHITE_SPACE)
    text, at = spaced_words(data, starts, ends)
    counts = np.diff(words)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    first = np.arange(bounds[-1]) + np.repeat(words[:-1] - bounds[:-1], sizes)
    last = first + np.repeat(np.minimum(counts, SHINGLE_WORDS), sizes)
    spans = map(slice, at[first].tolist(), (at[last] - 1).tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(text.__getitem__, spans), repeat(SEED)), "<u8", len(first))
    found = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(sizes)
    for bit in range(32) if len(filled) else ():
        # Counts two bits at once, in the halves of a 64-bit number.
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1 << 32 | 1), bounds[filled])
        for place, count in ((bit, ones & np.uint64((1 << 32) - 1)), (bit + 32, ones >> np.uint64(32))):
            found[filled] |= (2 * count > sizes[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(place)
    return found


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(fingerprints_of(data, offsets).view(np.int64))],
                                             ["doc_id", "bits"])


def _bits_set_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    together = np.zeros((64, 64))
    for batch in batches:
        bits = np.unpackbits(batch.column("bits").to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        together += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(64 * 64)), pa.array(together.ravel().astype(np.int64))], ["cell", "count"])


def grouped_bits(together: np.ndarray, count: int, partitions: int) -> list[list[int]]:
    """Deal 64 bits into partitions of about equal size, each time the bit that agrees best with those already there."""
    share = np.diag(together) / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    agree = np.abs(together / count - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for left in range(partitions, 0, -1):
        size = -(-len(free) // left)
        group = [max(free, key=lambda bit: agree[bit, free].sum())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda bit: agree[bit, group].sum()))
        free = [b for b in free if b not in group]
        groups.append(sorted(group))
    return groups


def thresholds(groups: list[list[int]], share: np.ndarray, count: int, differing: int) -> tuple[float, list[int]]:
    """The least expected work and the partitions' thresholds that cause it; -1 leaves a partition out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        # Chances that two fingerprints differ in 0, 1, 2, ... bits of this partition.
        apart = np.ones(1)
        for p in share[group]:
            apart = np.convolve(apart, [1 - 2 * p * (1 - p), 2 * p * (1 - p)])
        work = [0.0]
        for t in range(differing + 1):
            visits = sum(comb(len(group), k) for k in range(t + 1))
            work.append(count * (VISIT_COST * visits + count * float(apart[:t + 1].sum())))
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, differing - used + 1):
                option = cost + work[t + 1], [*chosen, t]
                step[used + t + 1] = min(step.get(used + t + 1, option), option)
        best = step
    return best[differing + 1]


def search_plan(together: np.ndarray, count: int, differing: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to search."""
    share = np.diag(together) / count
    options = [grouped_bits(together, count, n) for n in range(1, differing + 2)]
    cost, chosen, groups = min((*thresholds(groups, share, count, differing), groups) for groups in options)
    return [(group, t) for group, t in zip(groups, chosen) if t >= 0]


def _as_long(bits: Iterable[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def _places(nodes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint in its home buckets and those that it visits.

    Of two fingerprints only one visits the other, the one whose own bucket has the smaller number.
    """
    found = []
    for number, (group, threshold) in enumerate(plan):
        changes = [_as_long(bits) for size in range(threshold + 1) for bits in combinations(group, size)]
        own = F.col("bits").bitwiseAND(_as_long(group))
        found.append(nodes.select(F.lit(number).alias("partition"), "node", "bits", own.alias("own"), F.explode(F.lit(changes)).alias("change"))
                     .select("partition", F.col("own").bitwiseXOR(F.col("change")).alias("bucket"), "node", "bits", (F.col("change") == 0).alias("home"), "own")
                     .filter("bucket >= own").drop("own"))
    return reduce(DataFrame.union, found)


def similar_nodes(nodes: DataFrame, differing: int = DIFFERING_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints (node, bits) with few differing bits."""
    cells = nodes.mapInArrow(_bits_set_together, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).collect()
    together = np.zeros(64 * 64)
    for cell, total in cells:
        together[cell] = total
    places = _places(nodes, search_plan(together.reshape(64, 64), max(1, nodes.count()), differing))
    near = lambda other: F.bit_count(F.col("bits").bitwiseXOR(F.col(other))) <= differing

    # Stored, so that Spark can split the joins where one bucket has a large share of the fingerprints.
    centres = materialize(places.filter("home").groupBy(*_BUCKET).agg(F.min(F.struct("node", "bits")).alias("centre"), F.count(F.lit(1)).alias("homes"))
                          .select(*_BUCKET, F.col("centre.node").alias("centre"), F.col("centre.bits").alias("centre_bits"), "homes"))
    met = materialize(places.join(centres, _BUCKET).select(*_BUCKET, "node", "bits", "home", "centre", "homes", (near("centre_bits") & (F.col("node") != F.col("centre"))).alias("linked"))
                      .filter("linked or homes > 1"))
    links = materialize(met.filter("linked").select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct())
    parts = connected_components(links)

    members = materialize(met.filter("homes > 1").join(parts, "node", "left").select(*_BUCKET, "node", "bits", "home", F.coalesce("component", "node").alias("part")))
    largest = materialize(members.groupBy(*_BUCKET, "part").agg(F.count_if("home").alias("homes")).groupBy(*_BUCKET)
                          .agg(F.max_by("part", "homes").alias("largest"), F.count(F.lit(1)).alias("parts")).filter("parts > 1").drop("parts"))
    members = members.join(largest, _BUCKET).withColumn("in_largest", F.col("part") == F.col("largest"))
    # Those of the largest part meet only the others, which meet everyone.
    meets = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    hosts = members.filter("home").select(*_BUCKET, F.col("in_largest").alias("side"), F.col("part").alias("host_part"), F.col("bits").alias("host_bits"))
    between = (members.select(*_BUCKET, "part", "bits", F.explode(meets).alias("side")).join(hosts, [*_BUCKET, "side"])
               .filter((F.col("part") != F.col("host_part")) & near("host_bits"))
               .select(F.greatest("part", "host_part").alias("src"), F.least("part", "host_part").alias("dst")).distinct())
    return links.union(between)


def similar_documents(docs: DataFrame, differing: int = DIFFERING_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Words are separated by white space, A-Z lower-cased. A text of fewer than
    four words has one shingle; without words its fingerprint is zero, which
    links like any other. A component is named by its smallest doc_id. Rows
    without an id never link others; they belong to the component of an equal
    fingerprint, if there is one. Repeated rows give repeated rows; other
    columns are ignored.
    """
    found = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, bits long"))
    classes = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("size")))
    components = connected_components(similar_nodes(classes.filter("node is not null").select("node", "bits"), differing))
    # Stored, so that Spark can split the join where one fingerprint has a large share of the documents.
    named = materialize(classes.join(components, "node", "left").filter("size > 1 or component is not null")
                        .select("bits", F.coalesce("component", "node").alias("component")))
    return found.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.coalesce("component", "doc_id").alias("component_id"))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have nearly the same fingerprint."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
