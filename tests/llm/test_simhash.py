import random

import numpy as np
from xxhash import xxh64_intdigest

from charweave.llm import simhash
from charweave.llm.simhash import fingerprint, fingerprint_links, links_within_runs, near_duplicates
from charweave.operators.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint():
    texts = ["", None, " \n", "One", "a b c", "a b c d", "A b C d e", "é É\u00a0x " * 9, "x " * 500]
    for text in texts:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)
    assert fingerprint("A B c d e") == fingerprint("a b\nC\tD e")


def _near(rng, count, far):
    """Values around a few centres, up to ``far`` bits away."""
    centres = [rng.getrandbits(64) for _ in range(8)]
    return sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(far + 1))) for c in centres for _ in range(count)})


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    values = _near(rng, 40, 5)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = connected_components(fingerprint_links(spark.createDataFrame([(v,) for v in signed], "value long")))
    component = dict(found.collect())
    groups = plain_groups(values, 4)
    for i, v in enumerate(signed):
        for j in range(i):
            assert (groups[i] == groups[j]) == (component.get(v, v) == component.get(signed[j], signed[j]))


def test_large_keys_are_dealt_out_whole(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 10)
    test_links_connect_what_brute_force_connects(spark)


def test_long_runs_give_a_forest():
    rng = random.Random(4)
    values = np.array(_near(rng, 60, 3), np.uint64)
    links = links_within_runs(np.zeros(len(values), np.int64), values, 4)
    assert len(links) < len(values)
    assert all(int(a ^ b).bit_count() <= 4 for a, b in links)


def test_near_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (7, "something else entirely here now"), (2, None), (1, ""), (5, text)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, value string")
    got = {r["doc_id"]: (r["component_id"], r["fingerprint"]) for r in near_duplicates(docs).collect()}
    assert {i: c for i, (c, _) in got.items()} == {5: 3, 3: 3, 9: 3, 7: 7, 2: 1, 1: 1}
    assert got[1][1] == "0" * 16 and len(got[7][1]) == 16
    assert near_duplicates(docs).count() == len(rows) and near_duplicates(docs.limit(0)).count() == 0
