import collections

import numpy as np

from rookery.llm.language import _most_frequent, _ngrams, language_of, languages, learn_profiles


def test_ngrams_same_as_counting_strings():
    text = "The cat, the  CAT!\nÉt\u00e9 7 x"
    plain = b" " + b" ".join(bytes(b if b > 127 or chr(b).isalpha() else 32 for b in text.encode().lower()).split()) + b" "
    counts = collections.Counter(plain[i:i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1))
    del counts[b" "]
    codes, found = _ngrams(np.frombuffer(text.encode(), np.uint8))
    assert {int.from_bytes(k, "big"): n for k, n in counts.items()} == dict(zip(codes.tolist(), found.tolist()))
    want = sorted(counts, key=lambda k: (-counts[k], int.from_bytes(k, "big")))
    assert _most_frequent(codes, found).tolist() == [int.from_bytes(k, "big") for k in want]


def test_held_out_accuracy(spark, tables):
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, tables).join(known, "doc_id").collect()
    assert len(rows) == known.count() and all(0 <= r.score <= 1 for r in rows)
    own = [r.lang_pred == r.lang for r in rows if r.held_out]
    assert len(own) > 200 and np.mean(own) > 0.97


def test_odd_rows_and_empty_tables(spark, documents):
    texts = [None, "", "12 !", "×÷ 3", "Б", "the cat " * 100_000, "x"]
    docs = documents([*enumerate(texts), (None, "the"), (5, "the"), (5, "the"), *((i, "the dog") for i in range(7, 20))], lang="en", score="s")
    profiles = learn_profiles(docs)
    told = docs.select("doc_id", language_of(profiles, "text").alias("t")).select("doc_id", "t.*").collect()
    assert [r.lang_pred for r in told] == ["und"] * 4 + ["en"] * 19
    assert learn_profiles(docs.limit(0)) == {}
    assert {r.t.lang_pred for r in docs.select(language_of({}, "text").alias("t")).collect()} == {"und"}
