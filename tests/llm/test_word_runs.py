import random

import numpy as np

from rookery.llm.text_buffers import mix
from rookery.llm.word_runs import longest_repetitions, repeating_stretches, runs_of, word_runs


def plain_runs(words):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)  # the smallest period comes first
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(3)):
        words += [rng.randrange(4) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 9) + [rng.randrange(4)] * rng.randrange(9)
    return words


def test_same_as_trying_every_period():
    rng = random.Random(3)
    for _ in range(2000):
        words = random_words(rng)
        assert runs_of(words) == plain_runs(words), words


def test_all_runs_lie_in_the_stretches_searched():
    rng = random.Random(4)
    texts = [random_words(rng) for _ in range(500)]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = {i: [] for i in range(len(texts))}
    for first, end in repeating_stretches(mix(np.array([w for t in texts for w in t], np.uint64)), offsets):
        text = int(np.searchsorted(offsets, first, side="right")) - 1
        at = first - int(offsets[text])
        assert end <= offsets[text + 1]
        found[text] += [(at + s, n, p) for s, n, p in runs_of(texts[text][at:at + end - first])]
    assert [sorted(found[i]) for i in range(len(texts))] == [plain_runs(t) for t in texts]


def test_runs_and_collapsed_texts(spark, documents):
    rows = [(1, "x " * 6), (2, "a b\ta\nb a b  a b c"), (3, None), (4, ""), (5, " \n"), (6, "A a A a A a a"), (7, "x x x x x"), (7, "x x x x x"),
            (None, "é " * 7 + "end"), (8, "one two " * 50_000), (9, "start " + "l" * 3000 + " " + "go on " * 4 + "on on on on on")]
    found = word_runs(documents(rows, runs="x", collapsed="y")).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted([
        (1, [(0, 6, 1)], "x"), (2, [(0, 8, 2)], "a b c"), (3, [], ""), (4, [], ""), (5, [], ""), (6, [], "A a A a A a a"),
        (7, [], "x x x x x"), (7, [], "x x x x x"), (None, [(0, 7, 1)], "é end"), (8, [(0, 100_000, 2)], "one two"),
        (9, [(2, 8, 2), (9, 6, 1)], "start " + "l" * 3000 + " go on")], key=str)
    assert word_runs(documents(rows).limit(0)).count() == 0


def test_longest_repetition(documents):
    found = {r.doc_id: r for r in longest_repetitions(documents([(1, "a b " * 4 + "c " * 7), (2, "a " * 6 + "b b b b b b"), (3, "none"), (4, "a b c " * 4 + "a")])).collect()}
    assert tuple(found[1])[:6] == (1, 2, 8, 7, 1, 7000)
    assert tuple(found[2])[:6] == (2, 2, 0, 6, 1, 6000)
    assert tuple(found[3])[:6] == (3, 0, None, None, None, None)
    assert tuple(found[4])[:6] == (4, 1, 0, 13, 3, 4333)
    assert found[3].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
