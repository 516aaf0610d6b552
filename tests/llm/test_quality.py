import numpy as np

from rookery.llm.boosted_trees import fit
from rookery.llm.quality import FEATURES, of_good_quality, quality_scores, train


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    walked = []
    for row in rows[:50]:  # one row at a time, node by node
        total = model.prior
        for feature, threshold, leaf in zip(model.features, model.thresholds, model.leaves):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        walked.append(1 / (1 + np.exp(-total)))
    assert np.allclose(walked, model.score(rows[:50]))
    assert fit(np.zeros((0, FEATURES)), np.zeros(0)).score(np.zeros((2, FEATURES))).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    scored = quality_scores(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_and_empty_tables(spark, documents, tables):
    docs = documents([(1, None), (2, ""), (3, " "), (3, " "), (None, "word " * 300_000)], score="x", quality="y")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 1), (None, 1), (9, 7)], "doc_id long, quality int")
    kept = of_good_quality(docs, labels, 0.0)
    assert kept.columns == docs.columns and kept.count() == 5
    assert of_good_quality(docs.limit(0), labels).count() == 0
    assert of_good_quality(docs, labels.limit(0)).count() == 5
    assert 0 < train(docs, labels.limit(0)).score(np.zeros((1, FEATURES)))[0] < 1
