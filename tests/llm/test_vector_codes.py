import hashlib
import os
from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from charweave.llm.vector_codes import compress_vectors, compressed_embeddings, nearest_entries


def _model(rows, parts=16, entries=64, rounds=2):
    """The codes and codebooks by comparing every part with every entry."""
    rows = sorted((i, [floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest():
        for v in cut:
            yield [min((sum((a - b) ** 2 for a, b in zip(v[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)]

    for _ in range(rounds):
        codes = list(nearest())
        for p in range(parts):
            for k in range(len(books[p])):
                if own := [v[p] for v, c in zip(cut, codes, strict=True) if c[p][1] == k]:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, bytes(k for _, k in c), sum(d for d, _ in c)) for (i, _), c in zip(rows, nearest(), strict=True)], books


@pytest.mark.parametrize("spread", [1, 3, 40])
def test_rings_leave_out_no_nearer_entry(spread):
    rng = np.random.default_rng(spread)
    # Few different values, so that there are equal entries and ties.
    books = rng.integers(-spread, spread + 1, (3, 20, 2))
    points = rng.integers(-spread, spread + 1, (500, 6))
    distances = ((points.reshape(500, 3, 1, 2) - books) ** 2).sum(axis=3)
    for before in (np.zeros((500, 3), np.uint8), rng.integers(0, 20, (500, 3)).astype(np.uint8)):
        codes, error = nearest_entries(points, books, before)
        assert (codes == distances.argmin(axis=2)).all() and (error == distances.min(axis=2)).all()


def test_codes_equal_comparing_with_all_entries(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.choice([-0.5, 0.1, 0.25, 1.0], 8).tolist()) for i in range(300)]
    odd = [(-1, None), (-2, []), (-3, [None] * 8), (-4, [float("nan")] * 8), (-5, [float("inf")] + [0.0] * 7), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("codes", F.lit("clash"))
    got, books = compress_vectors(table, parts=4, entries=10)
    expected, expected_books = _model(rows + odd, parts=4, entries=10)
    assert Counter((r["vec_id"], bytes(r["codes"]), r["error"]) for r in got.collect()) == Counter(expected)
    assert books.tolist() == expected_books
    few, books = compress_vectors(table.where("vec_id between 0 and 2"), parts=4, entries=10)
    assert few.count() == 3 and books.shape == (4, 3, 2) and not few.where("error > 0").count()
    assert compress_vectors(table.limit(0), parts=4)[0].count() == 0


def test_all_embeddings(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{data}/embeddings.parquet").collect()
    label = {r["vec_id"]: r["label"] for r in rows}
    expected, books = _model([(r["vec_id"], r["embedding"]) for r in rows])
    errors = Counter()
    for i, _, error in expected:
        errors[label[i]] += error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    got = compressed_embeddings(spark, data).collect()
    assert {tuple(r) for r in got} == {(i, c.hex(), e, errors[label[i]], digest) for i, c, e in expected} and len(got) == len(expected)
