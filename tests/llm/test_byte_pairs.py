import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from charweave.llm.byte_pairs import BytePairs, Encoder, PerfectHash, decode_ids, encode_texts, encoded_document_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    "", " ", "  ", "\n", " \n ", "a  b", "a \t\n b", " x", "don't 'still' ''s 's's !'re 'll'll x'd", "'", "' s", "\t's",
    "a" * 5000, "ab" * 3000 + "c", "=" * 3000, " " * 3000 + "x", "日本語テキスト🙂 é½²Ⅷ ٣٤", "\x00\x00 a\x00", "<|endoftext|>", "'r", "'v", "'l", "é's",
]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.load()


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(5000))


def test_ids_equal_the_library(pairs, library):
    rng = random.Random(2)
    signs = "abst  '\n\t.é日1² lrevmd́🙂"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(chr(c) for c in range(start, start + 500)) for start in range(0, 0xD800 - 500, 500)]
    texts += [" ".join(chr(c) for c in range(start, start + 500)) for start in range(0x10000, 0x20000, 500)]
    encoder = Encoder(pairs)
    got = [ids.tolist() for part in range(0, len(texts), 100) for ids in encoder.encode(texts[part : part + 100])]
    assert got == [library.encode_ordinary(t) for t in texts]
    assert [pairs.decode(np.array(ids, int)) for ids in got] == [t.encode() for t in texts]


def test_encoded_table(spark, pairs):
    rows = [(1, "Ada's book"), (2, None), (3, ""), (1, "Ada's book"), (None, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Token_ids", F.lit("clash")).withColumn("decoded", F.lit(1))
    got = decode_ids(encode_texts(docs, pairs), pairs).collect()
    assert sorted(bytes(r["decoded"]).decode() for r in got) == sorted(t or "" for _, t in rows)
    assert all(len(r["token_ids"]) == 0 for r in got if r["doc_id"] in (2, 3))
    assert decode_ids(encode_texts(docs.limit(0), pairs), pairs).count() == 0


def test_digests_of_documents(spark, data_root, library):
    data = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    got = encoded_document_digests(spark, data).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode_ordinary(texts[row["doc_id"]])
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), digest)
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
