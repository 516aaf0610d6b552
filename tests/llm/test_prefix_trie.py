import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rookery.llm import prefix_trie as trie
from rookery.llm.prefix_trie import prefix_trie, shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """A row per node from a dictionary of conv_id to its list of (role, text)."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        ends = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves, saved,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def plain_conversations(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {i: [t[2:] for t in sorted(turns)] for i, turns in found.items()}


@pytest.mark.parametrize("shard_turns", [20_000, 40, 5])
def test_same_as_a_dictionary_of_prefixes(spark, monkeypatch, shard_turns):
    # All turns are made up for the test.
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "SPLITTER_TURNS", 3)
    monkeypatch.setattr(trie, "IDS_IN_ROW", 7)
    rng = random.Random(6)
    rows = []
    for conv_id in rng.sample(range(1000), 150):
        length = rng.choice([1, 2, 3, 5])
        rows += [(conv_id, t, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no or  not"]) if t else "hello there", "x") for t in range(length)]
    for conv_id in range(2000, 2060):  # the same conversation again and again
        rows += [(conv_id, t, "user", f"again {t}", "x") for t in range(5)]
    rows += [(3000, t, "user", str(t), "x") for t in range(200)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == plain_trie(plain_conversations(rows))


def test_odd_rows(spark):
    # All turns are made up for the test.
    rows = [(1, None, "user", "first", None), (1, 0, "user", "second", None), (2, 0, None, "first", None), (3, 0, "user", None, None), (3, 1, "user", "", None),
            (None, 0, "user", "no conversation", None), (4, 0, "user", "copy", None), (4, 0, "user", "copy", None), (5, 0, "us", "er:first", None),
            (6, 0, "user", "word " * 100_000, None), (7, 0, "user", "word " * 100_000, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    conversations = plain_conversations(rows)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == plain_trie(conversations)
    more = spark.createDataFrame([(1,), (9,), (8,), (8,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, more).collect()), key=str) == plain_trie(conversations | {8: [], 9: []})
    assert sorted(map(tuple, prefix_trie(turns.limit(0), more).collect()), key=str) == plain_trie({1: [], 8: [], 9: []})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_sample_conversations(spark, tables):
    rows = spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert sorted(map(tuple, shared_beginnings(spark, tables).collect()), key=str) == plain_trie(plain_conversations(rows))
