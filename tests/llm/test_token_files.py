import random
import zlib

import numpy as np
import pytest

from charweave.llm.token_files import Code, WordTokenizer, code_lengths, read_token_files, save_corpus, tokenizer_definition

TEXTS = ["", "a b", None, "  two  spaces \n x\t", "<|endoftext|> it's 12", "日本語 🙂", " \n", "word " * 40_000, "a b", "a\n b  c"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_definition())


def test_words_are_encoded_as_in_their_text(tokenizer):
    rng = random.Random(10)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice("ab  e\n\t\x1c\x85 é's1") for _ in range(rng.randrange(40))) for _ in range(500)]
    got = WordTokenizer(tokenizer_definition()).encode(texts)
    assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_code_is_complete_limited_and_reversible():
    rng = random.Random(11)
    for limit in (5, 8, 20):
        counts = np.array([rng.randrange(40) ** 4 for _ in range(30)])
        lengths = code_lengths(counts, limit)
        used = np.flatnonzero(counts)
        assert lengths.max() <= limit and np.ldexp(1.0, -lengths[used].astype(int)).sum() == 1
        ids = np.array([rng.choice(used) for _ in range(900)])
        code, runs = Code(lengths), np.array([1, 600, 299])
        data, sizes, _ = code.encode(ids, runs)
        assert (code.decode(data, 8 * (np.cumsum(sizes) - sizes), runs) == ids).all()
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9), 3)


def test_best_code_without_a_tight_limit():
    # Counts of powers of two have codes as long as their rank.
    assert code_lengths(np.array([8, 4, 2, 1, 1])).tolist() == [1, 2, 3, 4, 4]


def test_round_trip(spark, scratch_dir, tokenizer):
    order = list(range(len(TEXTS)))
    random.Random(12).shuffle(order)
    docs = spark.createDataFrame([(10 * i - 30, TEXTS[i], i) for i in order], "doc_id long, text string, length int").repartition(3)
    save_corpus(docs, tokenizer_definition(), scratch_dir + "/files")
    start, want = 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((10 * i - 30, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, scratch_dir + "/files").collect())) == want


def test_empty_corpus(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    save_corpus(docs, tokenizer_definition(), scratch_dir + "/files")
    assert read_token_files(spark, scratch_dir + "/files").count() == 0
