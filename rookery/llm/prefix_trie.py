"""The trie of conversations that begin alike, with what its nodes hold in common.

Conversations that share their first turns (system prompts, retries, branches
of one dialogue) share a path from the root. Each node reports how many
conversations pass through it, how it branches, and how many words a model
need not read again if every shared turn is read once.

A conversation is the list of its turns' digests, so texts do not move. The
lists are sorted and dealt into shards by splitters, paths taken from a sample.
A node that is not on a splitter's path lies in one shard with everything
below it, and one pass over the shard finishes it. Nodes on splitters' paths
are the skeleton, which every task knows. Each shard sends its part of their
figures, and one reduction combines them. So a first turn that a third of all
conversations share, or a conversation that comes again and again, is spread
over many shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.materialize import materialize

#: Turns that a shard holds on average, as long as MOST_SHARDS are enough.
SHARD_TURNS = 20_000
#: The skeleton has at most MOST_SHARDS * SPLITTER_TURNS nodes, however many conversations there are.
MOST_SHARDS = 10_000
#: Splitters are cut to this many turns. Conversations with more turns in common stay in one shard.
SPLITTER_TURNS = 64
#: Sampled conversations per shard.
SAMPLED = 8
#: Ids of one node in a row, before they go into its digest.
IDS_IN_ROW = 10_000

_DIGEST_BYTES = 16
_ROOT = 0
_FIGURES = {"conv_id": "long", "depth": "int", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long"}
#: ``node`` and ``parent_node`` name nodes of the skeleton; ``ends`` is a finished digest, or ids that still go into one.
_ROWS = _FIGURES | {"ends": "string", "node": "long", "parent_node": "long", "words": "long", "shard": "int", "part": "int"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(zip(*rows), columns.values())], list(columns))


class _Node:
    """A node on the way from the root to the conversation at hand."""

    __slots__ = ("skeleton", "words", "least", "convs", "children", "leaves", "saved", "digest", "ids", "part", "finished")

    def __init__(self, skeleton: int | None, words: int):
        self.skeleton, self.words = skeleton, words
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.digest, self.ids, self.part, self.finished = sha256() if skeleton is None else None, [], 0, []


class _Shard:
    """Walks through the sorted conversations of a shard and gives a row for each node that it leaves."""

    def __init__(self, number: int, skeleton: dict[tuple[int, bytes], int]):
        self.number, self.skeleton = number, skeleton
        self.path, self.open, self.rows = b"", [_Node(_ROOT, 0)], []

    def _partial(self, depth: int, node: _Node, figures: tuple = (None, 0, 0, 0, 0)) -> None:
        least, convs, children, leaves, saved = figures
        self.rows.append((least, depth, None, convs, children, leaves, saved, ",".join(node.ids), node.skeleton, None, node.words, self.number, node.part))
        node.ids, node.part = [], node.part + 1

    def add(self, conv_id: int, path: bytes, words: list[int]) -> None:
        depth, last = 0, min(len(path), len(self.path)) // _DIGEST_BYTES
        while depth < last and path.startswith(self.path[depth * _DIGEST_BYTES:(depth + 1) * _DIGEST_BYTES], depth * _DIGEST_BYTES):
            depth += 1
        self.leave(depth)
        for at in range(depth, len(path) // _DIGEST_BYTES):
            above = self.open[-1].skeleton
            turn = path[at * _DIGEST_BYTES:(at + 1) * _DIGEST_BYTES]
            self.open.append(_Node(None if above is None else self.skeleton.get((above, turn)), words[at]))
        self.path, node = path, self.open[-1]
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.skeleton is None:
            node.digest.update(b",%d" % conv_id if node.convs else b"%d" % conv_id)
        else:
            node.ids.append(str(conv_id))
            if len(node.ids) == IDS_IN_ROW:
                self._partial(len(self.open) - 1, node)
        node.convs += 1

    def leave(self, depth: int) -> None:
        """Finish the open nodes below a depth; -1 finishes the root, too."""
        while len(self.open) > depth + 1:
            node, above = self.open.pop(), self.open[-1] if len(self.open) else None
            at = len(self.open)
            if above is not None:
                above.convs += node.convs
                above.least = node.least if above.least is None else min(above.least, node.least)
            if node.skeleton is not None:
                self._partial(at, node, (node.least, node.convs, node.children, node.leaves, node.saved))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            self.rows += [(*row[:2], node.least, *row[3:]) for row in node.finished]
            row = (node.least, at, None, node.convs, node.children, node.leaves, node.saved, node.digest.hexdigest(), None, above.skeleton, None, None, None)
            # The smallest id above is known once that node is finished, or all shards are.
            (self.rows if above.skeleton is not None else above.finished).append(row)


def _walk(skeleton):
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, conv_id, path, words in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "words"))):
                if shard is None or shard.number != number:
                    if shard is not None:
                        shard.leave(-1)
                        yield _batch(shard.rows, _ROWS)
                    shard = _Shard(number, skeleton.value)
                shard.add(conv_id, path, words)
            if shard is not None and shard.rows:
                yield _batch(shard.rows, _ROWS)
                shard.rows = []
        if shard is not None:
            shard.leave(-1)
            yield _batch(shard.rows, _ROWS)
    return walk


def _combine(above: dict[int, int]):
    """Add what lies below to each node of the skeleton, deepest nodes first."""
    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
        for number, row in sorted(nodes.items(), key=lambda item: -item[1]["depth"]):
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
            row["parent_node"] = above.get(number)
            if number != _ROOT:
                upper = nodes[above[number]]
                upper["n_children"] += 1
                upper["n_leaves"] += row["n_leaves"]
                upper["saved_tokens"] += row["saved_tokens"]
        if nodes:
            yield pa.RecordBatch.from_pylist(list(nodes.values()), _batch([(None,) * len(_COMBINED)], _COMBINED).schema)
    return combine


_COMBINED = {name: kind for name, kind in _ROWS.items() if name not in ("parent_conv_id", "ends", "shard", "part")}


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which arrive in order and in parts."""
    rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()))
    for node, parts in groupby(rows, key=lambda row: row[0]):
        digest = sha256(next(parts)[1].encode())
        for _, ids in parts:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": [node], "ends": [digest.hexdigest()]})


def _in_shards(splitters):
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters.value, key) for key in keys], pa.int32()))
    return deal


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (digests of the turns in order) and the turns' numbers of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * _DIGEST_BYTES)
    listed = F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))))
    paths = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(listed.alias("turns"))
    if conversations is not None:
        paths = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct().join(paths, "conv_id", "full")
    return paths.select("conv_id", F.unhex(F.array_join(F.coalesce("turns.digest", F.array()), "")).alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its figures, and the digest of the ids of conversations that end there.

    ``turns`` has conv_id, turn, role and text. Turns count in the order of
    ``turn``, null first; turns with the same number in the order of their
    digests. A null role or text is empty. Rows without conv_id belong to no
    conversation and are left out. ``conversations`` may name more conv_ids;
    those without turns end at the root. Without conversations there are no
    nodes. Other columns are ignored.

    A node is known by its depth and the smallest conv_id that passes through
    it. ``saved_tokens`` adds up, over the node and all below, the words of its
    last turn for each conversation but one; ``ends_sha256`` is over the ids in
    ascending order, joined by commas.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations))
    total, count = paths.agg(F.sum(F.size("words") + 1), F.count(F.lit(1))).first()
    shards = min(MOST_SHARDS, -(-(total or 0) // SHARD_TURNS))
    every = max(1, count // max(1, SAMPLED * shards))
    sample = sorted((bytes(path), conv_id) for path, conv_id in paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
                    .select(F.substring("path", 1, SPLITTER_TURNS * _DIGEST_BYTES), "conv_id").toLocalIterator())
    splitters = [sample[len(sample) * k // shards] for k in range(1, shards)] if sample else []
    skeleton: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = _ROOT
        for at in range(0, len(path), _DIGEST_BYTES):
            node = skeleton.setdefault((node, path[at:at + _DIGEST_BYTES]), len(skeleton) + 1)

    dealt = paths.mapInArrow(_in_shards(spark.sparkContext.broadcast(splitters)), "conv_id long, path binary, words array<int>, shard int")
    rows = materialize(dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
                       .mapInArrow(_walk(spark.sparkContext.broadcast(skeleton)), _schema(_ROWS)))
    partial = rows.filter("node is not null")
    add = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    reduced = partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *add)
    above = {node: parent for (parent, _), node in skeleton.items()}
    # The skeleton's size is bounded, so one task can combine it.
    combined = materialize(reduced.withColumn("parent_node", F.lit(None).cast("long")).select(*_COMBINED).coalesce(1).mapInArrow(_combine(above), _schema(_COMBINED)))
    ends = (partial.filter("ends != ''").select("node", "shard", "part", "ends").repartition("node").sortWithinPartitions("node", "shard", "part")
            .mapInArrow(_digests, "node long, ends string"))
    parents = combined.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("skeleton_parent"))
    columns = [*_FIGURES, "ends", "parent_node"]
    nodes = rows.filter("node is null").select(*columns).union(
        combined.join(ends, "node", "left").withColumns({"parent_conv_id": F.lit(None).cast("long"), "ends": F.coalesce("ends", F.sha2(F.lit(""), 256))}).select(*columns))
    return nodes.join(parents, "parent_node", "left").select(
        "conv_id", F.col("depth").cast("long"), F.coalesce("parent_conv_id", "skeleton_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations in a folder of tables."""
    return prefix_trie(spark.read.parquet(f"{tables}/conversations.parquet"))
