import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _text(rng, count=80):
    return " ".join("".join(rng.choice(["tion", "the", "ing", "er", "and"]) for _ in range(rng.randrange(1, 4))) for _ in range(count))


@pytest.fixture()
def corpus(spark, scratch_dir):
    rng = random.Random(17)
    item = _text(rng, 40)
    texts = [_text(rng) for _ in range(40)]
    # Made-up address; copies; a benchmark passage; texts without letters.
    texts[1] += " bob.ray@mail.example.com"
    texts += [texts[0], texts[0].upper(), _text(rng) + " " + item + " " + _text(rng), "", "123", None]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)] + [(2, texts[2], "en", "web", len(texts[2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("replaced", F.lit("kept"))
    docs.write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    return scratch_dir, texts


def test_pipeline(spark, corpus):
    folder, texts = corpus
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == list(range(40))
    assert all(r["decoded"] == r["text"] and r["piece_ids"] for r in rows.values())
    assert [i for i, r in rows.items() if r["text"] != texts[i]] == [1]
    assert "bob.ray" not in rows[1]["text"] and rows[1]["replaced"] == "kept"


def test_empty_table(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
