"""Paths, personal ranks and misspelt names, compared with plain-Python models on small random input."""

import glob
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from charweave.operators.pagerank import pagerank, personal_ranks
from charweave.operators.spelling import _probes, likely_words
from charweave.session import cut_lineage


def _ties(rng, vertices, count):
    pairs = {tuple(rng.sample(vertices, 2)) for _ in range(count)}
    return pairs | {(b, a) for a, b in pairs}


def _steps(ties, start):
    near = defaultdict(list)
    for a, b in ties:
        near[a].append(b)
    steps, paths, queue = {start: 0}, {start: 1}, [start]
    for v in queue:
        for w in near[v]:
            if w not in steps:
                steps[w], paths[w] = steps[v] + 1, 0
                queue.append(w)
            if steps[w] == steps[v] + 1:
                paths[w] += paths[v]
    return steps, paths


@pytest.fixture(scope="module")
def graphs():
    rng = random.Random(6)
    chain = {e for a, b in pairwise("abcdefg") for e in ((a, b), (b, a))}
    return {1: _ties(rng, "abcdefghijkl", 14), 2: _ties(rng, "abcdefgh", 20), 3: chain, 4: {("a", "b"), ("b", "a")}}


def test_personal_ranks_average_to_the_ranking(spark, graphs):
    ties = graphs[1]
    degree = defaultdict(int)
    for a, _ in ties:
        degree[a] += 1
    edges = spark.createDataFrame([(a, b, 1 / degree[a]) for a, b in ties], "src string, dst string, weight double")
    got = {(r["viewpoint"], r["id"]): r["rank"] for r in personal_ranks(edges, 5).collect()}
    assert set(got) == {(v, w) for v in degree for w, d in _steps(ties, v)[0].items() if d <= 5}
    for v in degree:
        assert sum(r for (s, _), r in got.items() if s == v) == pytest.approx(1)
    for r in pagerank(edges, 5).collect():
        assert sum(rank for (_, v), rank in got.items() if v == r["id"]) / len(degree) == pytest.approx(r["rank"])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_likely_words_equal_comparing_all(spark):
    rng = random.Random(7)

    def word(letters):
        return "".join(rng.choice(letters) for _ in range(rng.randrange(1, 11)))

    words = {(g, word("abé")) for g in (1, 2) for _ in range(60)} | {(1, "x" * 3000)}
    spellings = {(g, word("abc")) for g in (1, 2) for _ in range(200)} | {(1, "x" * 1500 + "y" + "x" * 1500), (1, "")}
    spellings -= words
    expected = set()
    for g, s in spellings:
        near = [(e, w) for h, w in words if g == h and abs(len(w) - len(s)) < 3 and (e := _edits(s, w)) <= min(2, len(w) // 3)]
        expected |= {(g, s, w, e) for e, w in near if e == min(near)[0]}
    got = likely_words(spark.createDataFrame([*spellings], "book_id long, spelling string"), spark.createDataFrame([*words], "book_id long, word string"))
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 50


def test_spellings_are_looked_up_in_few_places(spark):
    # Three, four, five, four and three segments for words of 10 to 14 letters.
    spelling = spark.createDataFrame([(1, "abcdefghijkl")], "book_id long, spelling string")
    assert _probes(spelling, "book_id").count() == 19


def test_searches_leave_the_session_as_it_was(spark):
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before, seen = spark.conf.get(setting), []

    class Watched:
        sparkSession = spark

        @property
        def write(self):
            seen.append(spark.conf.get(setting))
            raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        cut_lineage(Watched(), in_place=True)
    assert seen == ["false"] and spark.conf.get(setting) == before
