import random

from pyspark.sql import functions as F

from charweave.llm.language_id import predict_language, train_language_model, words_of

# Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "ein", "sch", "keit"], "cc": ["eau", "que", "oi", "é"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randrange(3, 60)), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    extra = docs.unionByName(spark.createDataFrame([(900, None, "aa"), (901, "123 !", "bb"), (902, "the", None)], docs.schema))
    model = train_language_model(extra.where("doc_id % 4 <> 2"))
    assert model.languages == list(SYLLABLES)
    judged = docs.where("doc_id % 4 = 2").select("lang", predict_language(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in judged) >= 0.98 * len(judged)
    assert all(0 <= r["p"]["score"] <= 1 for r in judged)
    assert sum(r["p"]["rejected"] for r in judged) <= 0.05 * len(judged)


def test_texts_without_letters_and_tables_without_labels(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, _text(rng, "aa", 9), "aa") for i in range(20)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!\n",), ("eau " * 100_000,)], "text string")
    got = [tuple(r["p"]) for r in odd.select(predict_language(F.col("text"), model).alias("p")).collect()]
    assert got[:3] == [("und", 0.0, True)] * 3 and got[3][0] == "aa"
    assert train_language_model(docs.limit(0)) is None
    unknown = docs.limit(1).select(predict_language(F.col("text"), None).alias("p")).first()["p"]
    assert tuple(unknown) == ("und", 0.0, True)


def test_only_letters_make_words():
    assert words_of("\u00bd \u2461 x\u00b2y \u2167 3 _ \u00e9t\u00e9 \u65e5") == ["x", "y", "\u00e9t\u00e9", "\u65e5"]
