import random
import re

from pyspark.sql import functions as F

from rookery.llm.decontamination import find_benchmark_passages, without_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_search(docs, items, window=10):
    """Brute force: compare every run of words with every window."""
    cut = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = []
    for item_id, text in items:
        w = cut(text)
        if w:
            windows += [(item_id, w[i:i + window]) for i in range(max(1, len(w) - window + 1))]
    out = []
    for doc_id, text in docs:
        w, hit, found = cut(text), set(), set()
        for item_id, own in windows:
            for i in range(len(w) - len(own) + 1):
                if w[i:i + len(own)] == own:
                    hit.update(range(i, i + len(own)))
                    found.add(item_id)
        out.append((doc_id, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def test_same_as_brute_force_in_one_and_many_blocks(spark, documents):
    rng = random.Random(5)
    vocabulary = ["a", "of", "the", "état", "x1", "Word", "longerword", "東京", "b"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30]))) for i in range(30)]
    items += [(7, items[8][1]), (None, text(12)), (100, None), (101, "... !"), (102, "")]
    docs = []
    for i in range(60):
        passage = rng.choice(items[:32])[1]
        docs.append((i, text(rng.randrange(60)) + (passage.upper() if i % 2 else passage) + text(5)))
    docs += [(61, None), (62, ""), (63, " .,"), (64, items[0][1].strip(" ,-\n")), (64, items[0][1]), (None, items[1][1])]
    docs.append((65, "filler " * 50_000 + items[2][1]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (500_000, 40):
        got = find_benchmark_passages(documents(docs, items="x", n_hit="y"), bench, block_windows=block).collect()
        # Upper-casing changes letters beyond A-Z, so those words differ there too.
        assert sorted((tuple(r) for r in got), key=str) == plain_search(docs, items)


def test_filter_keeps_clean_documents_and_all_columns(spark, documents):
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = documents([(1, "say: One two three four five six seven eight nine TEN!"), (2, "clean"), (None, "no id"), (3, None)], n_hit="z")
    kept = without_benchmark_passages(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}
    assert without_benchmark_passages(docs, bench.filter(F.lit(False))).count() == 4
    assert without_benchmark_passages(docs.limit(0), bench).count() == 0
