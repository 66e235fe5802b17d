"""Byte-level BPE ids of texts, from a rank file, and the bytes that ids stand for.

Texts are cut into pre-tokens, and most of these are tokens already: a minimal perfect
hash over the vocabulary finds them, many at once, and a comparison of their bytes
confirms them.  The others are merged pair by pair, lowest rank first, with a heap over
linked bytes, so a pre-token of any length takes little more than linear time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charweave.llm.vocabulary import TokenLists, WordNumbers, slices
from charweave.sources.tables import read_table

# Kinds of characters.  A text ends with END, which is no character.
OTHER, LETTER, NUMBER, SPACE, END = range(5)
END_CODE = 0x110000
# English endings that are pre-tokens of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
ROWS = 256
# Cells per key at each level of the hash.
SPARSENESS = 2
BASE = 0x9E3779B97F4A7C15


def character_kinds() -> np.ndarray:
    """The kind of every code point, as the Unicode version of the tiktoken library has it."""
    import tiktoken

    kinds = np.full(END_CODE + 1, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, END_CODE)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # Characters outside the pattern are no pre-tokens and get no ids.
        found = tiktoken.Encoding(f"kind {kind}", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        kinds[[ord(c) for c in bytes(found.encode_ordinary(every)).decode()]] = kind
    kinds[END_CODE] = END
    return kinds


def pretoken_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin among code points; each text ends with ``END_CODE``, a pre-token of its own.

    A pre-token is an English ending after an apostrophe, or a run of letters, of numbers or of other
    signs, with the blank before it, or else white space.
    """
    kind = kinds[codes]
    before = np.append(np.uint8(END), kind[:-1])
    after = np.append(kind[1:], np.uint8(END))
    blank_before = np.append(False, codes[:-1] == ord(" "))
    starts = ((kind != before) & ~(blank_before & (kind < SPACE))) | (kind == END)
    # The last white space before a word is apart from the white space before it.
    starts |= (kind == SPACE) & (before == SPACE) & (after < SPACE)
    marks = np.flatnonzero((codes == ord("'")) & starts)
    padded = np.append(codes, [END_CODE, END_CODE])
    for ending in ENDINGS:
        found = marks[np.all([padded[marks + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
    return starts


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all spans, one span after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    inverse = pow(BASE, -1, 1 << 64)
    powers, inverses = (np.full(len(data) + 1, b, np.uint64) for b in (BASE, inverse))
    powers[0] = inverses[0] = 1
    values = (data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1]
    sums = np.append(np.uint64(0), np.cumsum(values))
    hashes = (sums[starts + lengths] - sums[starts]) * np.cumprod(inverses)[starts]
    return hashes ^ (hashes >> np.uint64(32))


class PerfectHash:
    """A minimal perfect hash: each of n different keys gets its own number below n.

    Keys that are alone in a cell of the first level are settled there, the others go on to the next
    level.  A key's number is the number of taken cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            cells = self._cells(keys, len(self.levels), SPARSENESS * len(keys))
            taken = np.bincount(cells, minlength=SPARSENESS * len(keys)) == 1
            self.levels.append((taken, placed + np.cumsum(taken) - 1))
            placed += int(taken.sum())
            keys = keys[~taken[cells]]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level)) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers.  A key outside the set gets any number, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (taken, number) in enumerate(self.levels):
            cells = self._cells(keys[left], level, len(taken))
            here = taken[cells]
            found[left[here]] = number[cells[here]]
            left = left[~here]
        return found


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: the neighbours whose joined bytes have the lowest rank merge first, the leftmost of equals."""
    size = len(word)
    # Each part is known by its first byte; ``after`` and ``before`` link the parts.
    after, before, alive = list(range(1, size + 2)), list(range(-1, size)), [True] * size
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, first, stop = heappop(heap)
        second = after[first]
        # The pair may be gone: one of its parts was merged with another.
        if not alive[first] or second >= size or after[second] != stop:
            continue
        alive[second], after[first], before[stop] = False, stop, first
        for a, b in ((before[first], stop), (first, after[stop] if stop < size else size + 1)):
            if a >= 0 and b <= size and (rank := ranks.get(word[a:b])) is not None:
                heappush(heap, (rank, a, b))
    return [ranks[word[i : after[i]]] for i in range(size) if alive[i]]


class BytePairs:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = list(ranks)
        sizes = np.array([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        keys = span_hashes(data, np.cumsum(sizes) - sizes, sizes)
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two tokens have the same hash")
        self.hash = PerfectHash(keys)
        # Tokens in the order of their hash numbers.
        order = np.argsort(self.hash.numbers(keys))
        self.sizes = sizes[order]
        self.data = data[spans((np.cumsum(sizes) - sizes)[order], self.sizes)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.array([ranks[tokens[i]] for i in order])
        self.number_of_id = np.full(self.ids.max() + 1, -1)
        self.number_of_id[self.ids] = np.arange(len(self.ids))
        self.kinds = character_kinds()

    @classmethod
    def load(cls, path: str | None = None) -> BytePairs:
        """Read the rank file ``path``, or the multilingual one in the folder that ``TOKENIZER_DIR`` names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def ranks(self) -> dict[bytes, int]:
        data = self.data.tobytes()
        return {data[a : a + n]: i for a, n, i in zip(self.starts.tolist(), self.sizes.tolist(), self.ids.tolist(), strict=True)}

    def whole(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Numbers of the tokens that equal these spans of ``data``, or -1."""
        numbers = self.hash.numbers(span_hashes(data, starts, lengths))
        numbers[self.sizes[numbers] != lengths] = -1
        likely = np.flatnonzero(numbers >= 0)
        sizes = lengths[likely]
        if len(likely):
            differ = data[spans(starts[likely], sizes)] != self.data[spans(self.starts[numbers[likely]], sizes)]
            numbers[likely[np.logical_or.reduceat(differ, np.cumsum(sizes) - sizes)]] = -1
        return numbers

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        numbers = self.number_of_id[ids]
        return self.data[spans(self.starts[numbers], self.sizes[numbers])].tobytes()


class Encoder:
    """Encodes texts and remembers the pre-tokens that had to be merged."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.ranks, self.merged = pairs, pairs.ranks(), WordNumbers()
        self._forget()

    def _forget(self) -> None:
        self.merged.clear()
        self.tokens = TokenLists()
        self.tokens.append(self.pairs.ids, np.ones(len(self.pairs.ids), np.int64))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.merged.number) > self.merged.max_words:
            self._forget()
        joined = "".join([t + "\0" for t in texts])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes[ends] = END_CODE
        begin = np.flatnonzero(pretoken_starts(codes, self.pairs.kinds))
        # The end of a text takes one byte, like all characters below 128.
        widths = np.where(codes == END_CODE, 1, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64))
        places = np.append(0, np.cumsum(widths))
        starts = places[begin]
        lengths = np.diff(np.append(starts, places[-1]))
        is_text = codes[begin] != END_CODE
        raw = joined.encode()
        starts, lengths = starts[is_text], lengths[is_text]
        numbers = self.pairs.whole(np.frombuffer(raw, np.uint8), starts, lengths)
        others = np.flatnonzero(numbers < 0)
        cuts = zip(starts[others].tolist(), (starts + lengths)[others].tolist(), strict=True)
        numbers[others] = len(self.pairs.ids) + self.merged.numbers([raw[a:b] for a, b in cuts])
        new = [merge_bytes(word, self.ranks) for word in self.merged.new_words()]
        self.tokens.append(np.array([i for ids in new for i in ids], np.int32), np.array([len(ids) for ids in new], np.int64))
        ids = self.tokens.of(numbers)
        # How many ids there are before the end of each text.
        before = np.append(0, np.cumsum(self.tokens.lengths[numbers]))
        return np.split(ids, before[np.cumsum(is_text)[~is_text]])[: len(texts)]


def _with_column(docs: DataFrame, name: str, column: str, values) -> DataFrame:
    """``docs`` with the binary column ``name``, made from ``column`` in Python; one of that name is replaced."""
    kept = [c for c in docs.columns if c.lower() != name]
    schema = T.StructType([*docs.select(kept).schema, T.StructField(name, T.BinaryType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = values()
        for batch in batches:
            # Few rows at a time, as texts and ids are held together.
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                made = pa.array(make(rows[column].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, made], names=[*kept, name])

    return docs.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, pairs: BytePairs, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  A column that already has the name is replaced.
    """

    def values():
        encoder = Encoder(pairs)
        return lambda texts: [
            ids.astype("<u4").tobytes() for some in slices([t or "" for t in texts]) for ids in encoder.encode(some)
        ]

    return _with_column(docs, "token_ids", text_col, values)


def decode_ids(docs: DataFrame, pairs: BytePairs, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the ids stand for, as UTF-8 text.  Null ids give no bytes."""
    return _with_column(
        docs, "decoded", ids_col, lambda: lambda rows: [pairs.decode(np.frombuffer(ids or b"", "<u4")) for ids in rows]
    )


def encoded_document_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How many ids each document has, and digests of the ids and of the text decoded from them."""
    pairs = BytePairs.load(path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, pairs).drop("text"), pairs)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
