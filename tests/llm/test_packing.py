import random
from collections import Counter, defaultdict
from itertools import combinations

from rookery.llm.packing import best_bucket_lengths, pack, pack_bytes


def padded(histogram, ends):
    return sum(n * min(e for e in ends if e >= length) for length, n in histogram.items())


def test_bucket_lengths_are_the_best_of_all_choices():
    rng = random.Random(2)
    for _ in range(30):
        histogram = {rng.randrange(1, 40): rng.randrange(1, 50) for _ in range(rng.randrange(1, 9))}
        for k in (1, 2, 3, 20):
            ends = best_bucket_lengths(histogram, k)
            assert len(ends) <= k and ends[-1] == max(histogram)
            every = (c for n in range(1, min(k, len(histogram)) + 1) for c in combinations(histogram, n) if max(histogram) in c)
            assert padded(histogram, ends) == min(padded(histogram, c) for c in every)
    assert best_bucket_lengths({}, 4) == []


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    lengths = [None, 0, 1, 100, 101, 12_345, 50, 50] + [rng.randrange(300) for _ in range(400)]
    rows = [(i, n, "x") for i, n in enumerate(lengths)] + [(6, 50, "x"), (None, 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n long, batch string")
    found = pack(docs, "n", longest=100, buckets=4, batch_tokens=1000).collect()
    covered = defaultdict(list)
    for r in found:
        covered[r.doc_id].append((r.start, r.length))
        assert 0 < r.length <= r.bucket_length <= 100 and r.slot < max(1, 1000 // r.bucket_length)
    want = defaultdict(list)
    for i, n, _ in rows:
        want[i] += [(s, min(100, n - s)) for s in range(0, n or 0, 100)]
    assert {k: sorted(v) for k, v in covered.items()} == {k: sorted(v) for k, v in want.items() if v}
    assert len({(r.bucket_length, r.batch, r.slot) for r in found}) == len(found)
    full = Counter((r.bucket_length, r.batch) for r in found)
    for length in {r.bucket_length for r in found}:
        sizes = [n for (b, _), n in sorted(full.items()) if b == length]
        assert all(n == 1000 // length for n in sizes[:-1])
    assert pack(docs.limit(0), "n").count() == 0


def test_byte_lengths(spark, documents):
    found = pack_bytes(documents([(1, "é" * 3000), (2, None), (3, "")], n_tokens="x")).orderBy("piece").collect()
    assert [(r.doc_id, r.start, r.length) for r in found] == [(1, 0, 4096), (1, 4096, 1904)]
