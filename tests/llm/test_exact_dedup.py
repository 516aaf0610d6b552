import hashlib
import random
from collections import defaultdict

import numpy as np

from rookery.llm import exact_dedup
from rookery.llm.exact_dedup import cut_points, exact_copies, without_exact_copies

LOWER_ASCII = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER_ASCII)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def sample():
    rng = random.Random(3)
    long = "".join(rng.choice("abc dé\n") for _ in range(60_000))
    texts = [None, "", "A", "a", "É", "é", " a", long, long.upper().replace("É", "é"), long[:-1], long[1:], "x" * 50_000, "x" * 49_999,
             long[:30_000] + "!" + long[30_001:]]
    return [(i, t) for i, t in enumerate(texts + texts[3:9])] + [(None, "only"), (None, "a"), (90, "twice"), (90, "twice")]


def test_groups_equal_texts(spark, documents):
    rows = sample()
    assert sorted((tuple(r) for r in exact_copies(documents(rows, kept="x", chunks="y")).collect()), key=str) == expected(rows)
    kept = without_exact_copies(documents(rows, kept="x"))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((r[0] for r in expected(rows) if r[3] or r[0] is None), key=str)
    assert exact_copies(documents(rows).limit(0)).count() == 0


def test_clashing_identifiers_fall_back_to_digests(spark, documents, monkeypatch):
    rows = [(1, "one"), (2, "two"), (3, "ONE")]
    asked = []

    def clash(recipes):
        asked.append(True)
        return recipes
    monkeypatch.setattr(exact_dedup, "clashing_chunks", clash)
    assert sorted(tuple(r) for r in exact_copies(documents(rows)).collect()) == expected(rows)
    assert asked


def test_cuts_depend_on_content_alone():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 123, 80_000).astype(np.uint8)
    alone = cut_points(text, np.array([0, len(text)]))[0]
    moved = cut_points(np.concatenate((text[:777], text)), np.array([0, 777, 777 + len(text)]))[1]
    assert [c + 777 for c in alone] == moved and len(alone) > 10
    later = cut_points(text[5000:].copy(), np.array([0, len(text) - 5000]))[0]
    assert len({c - 5000 for c in alone} & set(later)) > len(later) * 0.7
    assert max(np.diff([0, *alone])) <= exact_dedup.LARGEST_CHUNK
