"""What each stage of the corpus pipeline keeps."""

import random

import corpus_pipeline
from rookery.operators.materialize import materialize

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_drop_copies_and_benchmark_passages_only(spark, tmp_path):
    # All texts are made up for the test.
    rng = random.Random(12)
    words = [f"word{i}" for i in range(2000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long, question = text(200), text(12)
    edited = long.split()
    edited[100] = "changed"
    rows = [(1, long), (2, long.upper()), (3, " ".join(edited)), (4, text(200)), (5, text(50) + " " + question + " " + text(50)),
            (6, text(100)), (7, None), (8, ""), (9, text(3)), (10, question.split()[0] + " " + text(80))]
    # The extra columns have names that the stages use themselves.
    docs = spark.createDataFrame([(*r, "en", 1, 2, 3) for r in rows], "doc_id long, text string, lang string, _leak_id int, _copy_id int, kept int")
    spark.createDataFrame([("q1", question), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())

    after_exact = materialize(STAGES["exact copies"](spark, docs, str(tmp_path)))
    assert ids(after_exact) == [2, 3, 4, 5, 6, 8, 9, 10]  # of equal texts the largest id stays; null and empty are equal
    after_near = materialize(STAGES["near copies"](spark, after_exact, str(tmp_path)))
    assert ids(after_near) == [2, 4, 5, 6, 8, 9, 10]
    clean = materialize(STAGES["benchmark passages"](spark, after_near, str(tmp_path)))
    assert ids(clean) == [2, 4, 6, 8, 9, 10]
    assert clean.columns == docs.columns
    packed = STAGES["packing"](spark, clean, str(tmp_path))
    assert ids(packed) == [2, 4, 6, 9, 10]  # an empty text has nothing to pack


def test_whole_pipeline_keeps_one_of_each_kind(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    good = STAGES["quality"](spark, docs, tables)
    assert good.columns == docs.columns
    passed = {r.doc_id for r in good.select("doc_id").collect()}
    assert kept and kept < passed < {r.doc_id for r in docs.select("doc_id").collect()}
