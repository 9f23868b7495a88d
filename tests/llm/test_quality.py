"""The quality classifier on held-out labels."""

import numpy as np

from spokes.llm import quality
from spokes.llm.queries import held_out, quality_scores


def test_held_out_accuracy(spark, data_root):
    scored = quality_scores(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 500 and np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 1), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(odd_docs, labels.where(~held_out(labels.doc_id)))
    scores = quality.score_documents(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    constant = quality.train(no_docs, labels)
    assert {r.score for r in quality.score_documents(odd_docs, constant).collect()} == {0.5}
    assert quality.score_documents(no_docs, constant).count() == 0
