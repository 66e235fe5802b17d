import random
from itertools import combinations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from charweave.llm.pieces import Encoder, PieceModel, decode, encode_texts, encode_words, model_path

ODD = ["", " ", "  a", "a  b   c ", "x\n\ty", "日本語テキスト🙂 é", "<s> <0x0A> </s>", "a" * 300, "ab" * 200 + " " * 40 + "z", "\x00  q"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(model_path())


def test_ids_equal_the_library(model):
    rng = random.Random(13)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    texts = ODD + ["".join(rng.choice("ab  e\nthin.é日") for _ in range(rng.randrange(80))) for _ in range(500)]
    got = [ids.tolist() for ids in Encoder(model).encode(texts)]
    assert got == [library.encode(t) for t in texts]
    assert [decode(ids, model) for ids in got] == texts


def test_viterbi_finds_the_best_sum():
    rng = random.Random(14)
    pieces = ["a", "b", "c", "ab", "bc", "abc", "ca", "aab", "cc"]
    model = PieceModel(["?", *pieces], [0.0, *(-rng.uniform(1, 5) for _ in pieces)], "-" + "n" * len(pieces))
    assert not model.merges
    score = dict(zip(model.pieces, model.scores, strict=True))
    for _ in range(100):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))
        cuts = (c for n in range(len(word)) for c in combinations(range(1, len(word)), n))
        splits = ([word[i:j] for i, j in zip((0, *c), (*c, len(word)), strict=True)] for c in cuts)
        best = max(sum(score[p] for p in s) for s in splits if all(p in score for p in s))
        got = [model.pieces[i] for i in encode_words([word], model)[0]]
        assert "".join(got) == word and sum(score[p] for p in got) == pytest.approx(best)
    assert encode_words(["axb"], model)[0].tolist() == [1, 0, 2]


def test_documents(spark, model):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    rows = encode_texts(docs.withColumn("decoded", F.lit(1)), model).collect()
    assert [r["decoded"] for r in rows] == [*ODD, ""] and [r["doc_id"] for r in rows] == list(range(len(ODD) + 1))
    assert rows[-1]["piece_ids"] == [] and rows[2]["piece_ids"] == Encoder(model).encode([ODD[2]])[0].tolist()
    assert encode_texts(docs.limit(0), model).count() == 0
