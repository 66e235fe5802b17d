import random

import numpy as np
from pyspark.sql import functions as F

from charweave.llm.quality_classifier import isotonic, score_documents


def test_isotonic_rises_and_pools():
    x, p = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert x.tolist() == [1, 2.5, 4] and np.allclose(p, [0.1, 0.5, 0.9])


def test_isotonic_rises_after_smoothing():
    for good, total in (([0.0, 1], [1.0, 100]), ([990.0, 1], [1000.0, 1])):
        _, p = isotonic(np.array([1.0, 2]), np.array(good), np.array(total))
        assert (np.diff(p) >= 0).all()


def test_held_out_documents_are_ranked(spark):
    rng = random.Random(7)

    def text(good):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("score", F.lit("x"))
    labels = docs.select("doc_id", F.col("good").cast("int").alias("quality"))
    odd = spark.createDataFrame([(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    scored = score_documents(docs, labels.unionByName(odd), learn_from=F.col("doc_id") % 4 != 2)
    held_out = scored.where("doc_id % 4 = 2").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in held_out)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 50_000), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in score_documents(docs, labels).collect()] == [0.5] * 4
    one = spark.createDataFrame([(3, 1)], labels.schema)
    assert all(0 <= r["score"] <= 1 for r in score_documents(docs, one).collect())
    assert score_documents(docs.limit(0), labels).count() == 0
