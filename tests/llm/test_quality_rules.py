import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from charweave.llm.quality_rules import allowed_rejections, document_counts, judge_quality, with_ranks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(c.isupper() for c in text),
        len(lines),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["", None, " \n\t ", "a", "a b", "a a a a", "x y z\nx y z\n", "# a|b\r\n\x0b É\u00a0é", "w " * 3000]
    texts += ["".join(rng.choice("ab  \n#É") for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in document_counts(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_binomial_bound(spark):
    sizes, limit, error = [1, 50, 90, 299, 1000, 4000], 0.05, 0.01

    def largest(n):
        total, k = 0.0, -1
        for i in range(n + 1):
            total += comb(n, i) * limit**i * (1 - limit) ** (n - i)
            if total > error:
                return k
            k = i

    rows = spark.createDataFrame([(n,) for n in sizes], "n long")
    got = {r["n"]: r["k"] for r in rows.withColumn("k", allowed_rejections(F.col("n"), limit, F.lit(error))).collect()}
    assert got == {n: largest(n) for n in sizes}


def _sentence(rng):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(60))


def test_rules_drop_symbols_and_keep_good_documents(spark):
    rng = random.Random(2)
    good = [(i, _sentence(rng), "en") for i in range(1500)]
    bad = [(2000 + i, _sentence(rng).replace(" ", "### "), "en") for i in range(50)]
    few = [(3000, _sentence(rng).replace(" ", "### "), None), (3001, None, "en")]
    docs = spark.createDataFrame([*good, *bad, *few], "doc_id long, text string, lang string").withColumn("kept", F.lit("x"))
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(1, 1), (2000, 0)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    assert not any(rows[i]["kept"] for i, *_ in bad)
    assert sum(rows[i]["kept"] for i, *_ in good) >= 1500 * 0.95
    # A stratum without labels has only the base rules.
    assert rows[3000]["kept"] and rows[3001]["base_failed"]
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 1551
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_large_ratios_are_told_apart(spark):
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long"
    # Average word lengths of 120, 5,000 and 5,010 letters, and shares of symbols far below a hundredth.
    rows = [(0, 100, 12_000, 0, 0, 1, 0, 0), (1, 100, 500_000, 0, 0, 1, 0, 0), (2, 100, 501_000, 0, 0, 1, 0, 0)]
    rows += [(3, 10**6, 10**6, 1, 0, 1, 0, 0), (4, 10**6, 10**6, 2, 0, 1, 0, 0)]
    ranks = {r["doc_id"]: r["ranks"] for r in with_ranks(spark.createDataFrame(rows, columns)).collect()}
    assert [ranks[i]["word_length"] for i in range(5)] == [3, 2, 1, 5, 5]
    assert [ranks[i]["symbols"] for i in range(5)] == [5, 5, 5, 2, 1]


def test_a_hundred_labels_are_enough_for_a_language(spark):
    rng = random.Random(3)
    good = [(i, _sentence(rng), "en" if i < 400 else "de") for i in range(500)]
    bad = [(1000 + i, _sentence(rng).replace(" ", "### "), "de") for i in range(10)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r for r in judge_quality(docs, docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))).collect()}
    assert not any(rows[i]["kept"] for i, *_ in bad) and all("symbols" in rows[i]["failed_rules"] for i, *_ in bad)
    assert sum(rows[i]["kept"] for i, *_ in good[400:]) >= 95
