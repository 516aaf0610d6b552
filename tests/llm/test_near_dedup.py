import random
import re

import numpy as np

from rookery.llm import near_dedup
from rookery.llm.near_dedup import near_copies, near_duplicates, signature, without_near_copies


def brute_force(rows):
    """Compare every pair of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i
    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


def edited(rng, words, share):
    return " ".join(rng.choice(VOCABULARY) if rng.random() < share else w for w in words)


VOCABULARY = [f"w{i}" for i in range(500)]


def test_same_as_comparing_all_pairs(spark, documents, monkeypatch):
    rng = random.Random(8)
    rows = []
    for group in range(12):
        base = [rng.choice(VOCABULARY) for _ in range(rng.choice([8, 60, 200]))]
        rows += [edited(rng, base, rng.choice([0, 0.005, 0.02, 0.04, 0.06])) for _ in range(20 if group else 80)]
    rows += [None, "", "  \n", "one", "ONE", "one two", "a\tb\nc  d", "A B C D", "é", "É", "x " * 30_000, "x " * 4, "x " * 5]
    rng.shuffle(rows)
    rows = [*enumerate(rows, 100)]
    docs = documents(rows, component="x", bands="y")
    want = brute_force(rows)
    assert sorted(map(tuple, near_copies(docs).collect())) == want
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [r[0] for r in want if r[3]]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)  # large buckets in several blocks
    monkeypatch.setattr(near_dedup, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, near_copies(docs).collect())) == want


def test_odd_ids_and_empty_table(spark, documents):
    docs = documents([(5, "same text"), (None, "same text"), (None, "alone"), (7, "same text"), (7, "same text")])
    found = sorted(map(tuple, near_copies(docs).collect()), key=str)
    assert found == sorted([(5, 1, 5, True), (None, 1, 5, False), (None, 1, None, True), (7, 1, 5, False), (7, 1, 5, False)], key=str)
    assert near_copies(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    shared, a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) for n in (600, 200, 200))
    agree = [(signature(np.concatenate((shared ^ k, a ^ k))) == signature(np.concatenate((shared ^ k, b ^ k)))).mean()
             for k in rng.integers(0, 1 << 63, 30, dtype=np.uint64)]
    assert abs(np.mean(agree) - 0.6) < 0.03


def test_sample_documents(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicates(spark, tables).collect())) == brute_force(rows)


def long_words():
    """Two words of 1,024 letters whose letters' sums of powers agree modulo 2 ** 64."""
    odd = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[o] for o in odd), "".join("ba"[o] for o in odd)


def test_different_long_words_are_different(documents):
    one, other = long_words()
    rows = [(1, f"{one} is a word"), (2, f"{other} is a word"), (3, one), (4, other)]
    assert [r.component_id for r in near_copies(documents(rows)).orderBy("doc_id").collect()] == [1, 2, 3, 4]
