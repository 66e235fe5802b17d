import random
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from charweave.llm.decontamination import banded_edits, benchmark_matches, find_passages, index_items, letters_of


def _words(rng, count):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(count))


def _edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_full_table():
    rng = np.random.default_rng(8)
    for _ in range(200):
        pattern, text = (rng.integers(0, 4, n).astype(np.uint16) for n in (20, rng.integers(0, 30)))
        assert banded_edits(pattern, text, -25, len(text) + 5)[0] == _edits(pattern.tolist(), text.tolist())


def test_passages_are_found_with_small_edits(spark):
    rng = random.Random(9)
    items = [_words(rng, 40) for _ in range(20)]
    passage = items[0][30:190]
    slips = passage[:40] + "x" + passage[41:90] + passage[92:]
    holding = [items[3], items[4].upper().replace(" ", ",\n"), passage, slips]
    docs = [(i, _words(rng, 300) + " " + text + " " + _words(rng, 50)) for i, text in enumerate(holding)]
    docs += [(10 + i, _words(rng, 400)) for i in range(50)] + [(80, items[5][:60]), (90, None), (91, ""), (92, "x" * 200_000)]
    docs += [docs[0]]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit("clash"))
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "short"), (3, items[3])], "item_id long, text string")
    found = benchmark_matches(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item"]) for r in found) == [(0, 3), (1, 4), (2, 0), (3, 0)]
    assert {r["doc_id"]: r["edits"] > 0 for r in found} == {0: False, 1: False, 2: False, 3: True}
    assert benchmark_matches(table, benchmark.limit(0)).count() == 0
    assert benchmark_matches(table.limit(0), benchmark).count() == 0


def _found(items, text):
    codes = letters_of(text)
    return find_passages(np.r_[codes, np.uint16(0)], index_items(list(enumerate(items))), np.array([0, len(codes) + 1]))


def test_passages_are_found_at_every_offset():
    rng = random.Random(10)
    items = [_words(rng, 60) for _ in range(3)]
    around = _words(rng, 30), _words(rng, 30)
    for start in range(len(items[1]) - 120):
        passage = items[1][start : start + 120]
        # Six edits, the most that are allowed, spread over the passage.
        slips = "".join("x" if i % 20 == 10 else c for i, c in enumerate(passage))
        for text, edits in ((passage, 0), (slips, 6)):
            found = _found(items, f"{around[0]} {text} {around[1]}")
            assert {item for _, item, *_ in found} == {1} and min(m[4] for m in found) == edits
            begin = len(around[0]) + 1
            assert abs(min(m[2] for m in found) - begin) <= 12 and abs(max(m[3] for m in found) - begin - 120) <= 12
        assert _found(items, passage)


def test_short_items_are_found():
    rng = random.Random(11)
    for length in range(1, 60):
        item = "".join(rng.choice("abcdefghij") for _ in range(length))
        assert [m[1:] for m in _found([item], f"Xy, {item}! Zz")[:1]] == [(0, 3, 3 + length, 0)]
        assert _found([item + "?"], item)
        assert not _found([item], "xyz " * 20)
        for place in range(length if length >= 20 else 0):
            assert _found([item], f"xy {item[:place]}x{item[place + 1:]} zz")
    assert not _found(["art"], "start arts") and _found(["art"], "art") and _found(["\u4e2d\u6587"], "\u5b66\u4e2d\u6587\u597d")


def test_results_equal_comparing_all_windows():
    rng = random.Random(12)
    hits = 0
    for _ in range(60):
        # Few letters, so that there are many chance matches and repeats.
        items = ["".join(rng.choice("ab c") for _ in range(rng.choice([30, 45, 130]))) for _ in range(3)]
        text = "".join(rng.choice("ab c") for _ in range(150))
        source = rng.choice(items)
        slips = "".join("c" if rng.random() < 0.04 else c for c in source)
        text = text[:60] + slips + text[60:]
        found = {}
        for _, item, _, _, edits in _found(items, text):
            found[item] = min(edits, found.get(item, 99))
        expected = {}
        letters = letters_of(text).tolist()
        for i, item in enumerate(items):
            codes = letters_of(item.strip() + " ").tolist()[:-1]
            window = min(len(codes), 120)
            best = min(_edits(codes[a : a + window], letters) for a in range(len(codes) - window + 1))
            if best <= int(0.05 * window):
                expected[i] = best
        assert found == expected
        hits += len(expected)
    assert hits > 20


def test_shared_openings_and_repetition_take_little():
    rng = random.Random(13)
    opening = "which of the following statements is correct about the "
    items = [opening + _words(rng, 30) for _ in range(400)]
    text = " ".join(opening + _words(rng, 25) for _ in range(480))[:100_000]
    start = time.time()
    assert not _found(items, text)
    assert {m[1] for m in _found(items, text + items[7])} == {7}
    assert time.time() - start < 60
    tracemalloc.start()
    assert {m[1:] for m in _found(["ha " * 2700], "ha " * 27_000)} == {(0, 0, 81_000, 0)}
    # Nearly the same, but no window is unchanged.
    assert _found([("ha " * 30 + "hi ") * 20], ("ha " * 30 + "ho ") * 60)
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
