import random
import re

import numpy as np
import pytest
import xxhash

from rookery.llm import simhash
from rookery.llm.simhash import fingerprint_groups, search_plan, similar_documents, similar_nodes


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, differing=4):
    """Compare all pairs of (id, fingerprint)."""
    bits = np.array([b for _, b in values], np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= differing
    ids = np.array([i for i, _ in values])
    component = ids.copy()
    while True:
        new = np.array([component[row].min() for row in near])
        if (new == component).all():
            return dict(zip(ids.tolist(), component.tolist()))
        component = new


def spread(rng, centre, most):
    return centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(most + 1)))


@pytest.mark.parametrize("widths", [None, [(22, 1), (21, 0), (21, 1)], [(32, 1), (32, 2)], [(16, 1), (16, 0), (16, 0), (16, 0)]])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, widths):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for most in (3, 6, 9):
        centre = rng.getrandbits(64)
        values |= {spread(rng, centre, most) for _ in range(250)}
    values = list(enumerate(values))
    if widths:
        order = rng.sample(range(64), 64)
        cuts = np.cumsum([0] + [w for w, _ in widths])
        monkeypatch.setattr(simhash, "search_plan", lambda *_: [(order[a:b], t) for a, b, (_, t) in zip(cuts[:-1], cuts[1:], widths)])
    nodes = spark.createDataFrame([(i, int(np.array(b, np.uint64).view(np.int64))) for i, b in values], "node long, bits long")
    links = [tuple(r) for r in similar_nodes(nodes).collect()]
    component = {i: i for i, _ in values}
    while any(component[a] != component[b] for a, b in links):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert component == plain_components(values)


def test_thresholds_cover_every_pair():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    bits[:, 10:20] = bits[:, 9:10]  # these always agree
    for count in (1, 500, 10 ** 7, 10 ** 10):
        plan = search_plan(bits.T @ bits * count / 500, count, 4)
        assert sum(t + 1 for _, t in plan) == 5
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_fingerprints_and_odd_rows(spark, documents):
    text = "The quick brown fox jumps over the lazy dog and runs away from the old farm " * 3
    rows = [(5, text), (9, text.upper()), (2, text.replace(" ", "\t\n")), (3, None), (4, ""), (8, " \v"), (6, "one"), (7, "ONE two three"),
            (None, text), (None, "alone here"), (7, "ONE two three"), (10, "É é É é"), (11, "word " * 70_000), (12, "x" * 5000)]
    found = similar_documents(documents(rows, bits="x", node="y")).collect()
    assert sorted((str(r.doc_id), r.fingerprint) for r in found) == sorted((str(i), f"{plain_fingerprint(t):016x}") for i, t in rows)
    component = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert [component[i] for i in (5, 9, 2, 3, 4, 8, 6, 7, 10, 11, 12)] == [2, 2, 2, 3, 3, 3, 6, 7, 10, 11, 12]
    assert {r.component_id for r in found if r.doc_id is None} == {2, None}
    assert similar_documents(documents(rows).limit(0)).count() == 0


def test_sample_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    values = [(d.doc_id, plain_fingerprint(d.text)) for d in docs]
    component = plain_components(values)
    assert sorted(map(tuple, fingerprint_groups(spark, tables).collect())) == sorted((i, f"{b:016x}", component[i]) for i, b in values)
