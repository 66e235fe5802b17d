import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from charweave.llm import collocations as C


def _model(rows, min_count, top):
    """The same by plain counting."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {
            p[i : i + n]
            for p, a in candidates.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * a >= 80 * f[p[i : i + n]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def _texts(rng, count):
    words = ["new", "York", "the", "of", "big", "Apple", "ÉTÉ", " x", "a"]
    fixed = ["New York city", "the big apple of", "one two three four"]
    for _ in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        yield "".join(p + rng.choice([" ", "  ", "\t", ". ", "\r\n", " "]) for p in parts)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "en", "de", None]), t) for t in _texts(rng, 400)] + [("en", None), ("fr", ""), ("en", "a b " * 20_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).withColumn("n", F.lit(1))
    got = C.collocations(docs, min_count=5, top=20)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _model(rows, 5, 20)
    # With too many frequent words and pairs, all phrases are counted.
    monkeypatch.setattr(C, "FILTER_HASHES", 0)
    monkeypatch.setattr(C, "MAX_WORDS", 5)
    assert sorted(map(tuple, C.collocations(docs, min_count=5, top=20).collect())) == _model(rows, 5, 20)
    assert C.collocations(docs.limit(0)).count() == 0


def test_frequent_words_and_pairs_are_held_compactly(spark):
    rows = spark.range(200_000).selectExpr("'en' lang", "concat('a', id) word", "concat('a', id, ' b') pair")
    for read, column in ((C._vocabulary, "word"), (C._pairs, "pair")):
        tracemalloc.start()
        found = read(rows.select("lang", F.col(column).alias("phrase")))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == 200_000
        # A Python object per row would take over 100 bytes each.
        assert peak < 60 * 200_000


def test_full_containers_burst_and_spill(monkeypatch):
    monkeypatch.setattr(C, "CONTAINER_ENTRIES", 50)
    rng = np.random.default_rng(4)
    trie, spilled, expected = C.PhraseTrie(), Counter(), Counter()
    for _ in range(30):
        rows = np.minimum(rng.integers(1, 40, (200, 4)), rng.integers(1, 40, (200, 4)))
        expected.update(map(tuple, rows.tolist()))
        trie.add(rows)
        for container in trie.spill(1000):
            spilled.update(container)
        assert sum(map(len, trie.containers)) <= 1000
    assert len(trie.containers) > 10 and trie.first == sorted(trie.first)
    for container in trie.spill(0):
        spilled.update(container)
    assert {tuple(np.frombuffer(k, ">u4").tolist()): n for k, n in spilled.items()} == expected


def test_all_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{data}/documents.parquet").collect()]
    assert sorted(map(tuple, C.document_collocations(spark, data).collect())) == _model(rows, 30, 2000)
