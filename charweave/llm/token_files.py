"""Token ids of a corpus in compressed files, in document order.

Ids are written with a canonical Huffman code made from their counts over the whole
corpus, with a limited code length so that one table decodes it.  A file is a Parquet
table of blocks.  Each block holds whole documents and can be decoded alone; it notes
the bit offset of every 128th id, from where decoding can start too.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charweave.llm.vocabulary import WordCache, slices
from charweave.session import cut_lineage, new_run_dir
from charweave.sources.tables import read_table

MAX_BITS = 20
CHECKPOINT = 128
BLOCK_IDS = 1 << 17
COUNTED_IDS = 1 << 20
END_ID = 0
BLOCK_SCHEMA = (
    "file int, first long, doc_ids array<long>, lengths array<int>, sizes array<int>, offsets array<int>, data binary"
)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code with at most ``limit`` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(float)
    packages, leaves = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(order < len(weights)))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for below in reversed(leaves):
        chosen = int(below[take - 1]) if take else 0
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


@dataclass
class Code:
    """A canonical Huffman code: shorter codes first, then by id."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.bits = int(self.lengths.max(initial=1))
        # Each code covers all numbers of ``bits`` bits that start with it.
        cover = np.left_shift(1, self.bits - self.lengths[order].astype(np.int64))
        start = np.cumsum(cover) - cover
        self.codes = np.zeros(len(self.lengths), np.int64)
        self.codes[order] = start >> (self.bits - self.lengths[order].astype(np.int64))
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[: cover.sum()] = np.repeat(order, cover)

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequences of ``lengths`` ids, each from a new byte on: bytes, bytes of each, and bit place of each id."""
        bits = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(bits)
        last = np.cumsum(lengths)
        before = np.r_[0, ends[last[:-1] - 1]] if len(last) else np.empty(0, np.int64)
        sizes = (ends[last - 1] - before + 7) // 8
        begin = np.cumsum(sizes) - sizes
        place = ends - bits + np.repeat(8 * begin - before, lengths)
        # A code and its place in the first byte take at most four bytes.
        value = self.codes[ids] << (32 - bits - (place & 7))
        out = np.zeros(int(sizes.sum()) + 4)
        for i in range(4):
            part = np.bincount((place >> 3) + i, (value >> (24 - 8 * i)) & 255)
            out[: len(part)] += part
        return out[:-4].astype(np.uint8), sizes, place

    def decode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Ids of runs that start at the bits ``starts``, one run after the other; all runs advance together."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        order = np.argsort(-lengths, kind="stable")
        place, left = starts[order].astype(np.int64), lengths[order]
        target = (np.cumsum(lengths) - lengths)[order]
        out = np.empty(int(lengths.sum()), np.int32)
        for step in range(int(lengths.max(initial=0))):
            going = int(np.searchsorted(-left, -step, "left"))
            place, at = place[:going], place[:going] >> 3
            word = padded[at].astype(np.int64) << 24 | padded[at + 1].astype(np.int64) << 16
            word |= padded[at + 2].astype(np.int64) << 8 | padded[at + 3]
            ids = self.table[word >> (32 - self.bits - (place & 7)) & ((1 << self.bits) - 1)]
            out[target[:going] + step] = ids
            place = place + self.lengths[ids]
        return out


# Kinds of bytes in UTF-8 text, as bits.
SPACE, LINE_END, WHITE_SPACE, LETTER, PUNCTUATION, FIRST_C3, NO_LETTER_AFTER_C3, BEYOND_ASCII = (1 << i for i in range(8))


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    groups = {
        SPACE: b" ",
        LINE_END: b"\n",
        WHITE_SPACE: b" \t\n\x0b\x0c\r",
        LETTER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        # Without the apostrophe, which can begin an English ending such as 's.
        PUNCTUATION: b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~',
        FIRST_C3: b"\xc3",
        # The signs for times and divided by are the only characters from C3 80 on that are no letters.
        NO_LETTER_AFTER_C3: b"\x97\xb7",
        BEYOND_ASCII: bytes(range(128, 256)),
    }
    for kind, members in groups.items():
        kinds[np.frombuffer(members, np.uint8)] |= kind
    # First bytes of characters that may be white space beyond ASCII.
    kinds[np.frombuffer(b"\xc2\xe1\xe2\xe3", np.uint8)] |= WHITE_SPACE
    return kinds


KINDS = _kinds()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text across which a byte-level BPE tokenizer never joins anything.

    These are the last space before a word, punctuation after a letter, and a letter after
    a single line end.  There are more such places, but these suffice to find most words again.
    """
    kinds = np.zeros(len(data) + 3, np.uint8)
    np.take(KINDS, data, out=kinds[2:-1])
    kinds[-1] = WHITE_SPACE
    before_last, before, here, after = kinds[:-3], kinds[1:-2], kinds[2:-1], kinds[3:]
    accented = ((before_last & FIRST_C3) != 0) & ((before & NO_LETTER_AFTER_C3) == 0)
    after_letter = ((before & LETTER) != 0) | accented
    after_line = ((before & LINE_END) != 0) & ((before_last & (WHITE_SPACE | BEYOND_ASCII)) == 0)
    return (
        (((here & SPACE) != 0) & ((after & WHITE_SPACE) == 0))
        | (((here & PUNCTUATION) != 0) & after_letter)
        | (((here & LETTER) != 0) & after_line)
    )


class WordTokenizer(WordCache):
    """Encodes texts with a byte-level BPE tokenizer, each different word once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.to_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        super().__init__(word_starts, self.new_words)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        # Tokens that were added to the vocabulary may span words, so texts that hold one are encoded whole.
        whole = {i: t for i, t in enumerate(texts) if any(a in t for a in self.added)}
        found = super().encode(["" if i in whole else t for i, t in enumerate(texts)])
        for i, encoding in zip(whole, self.tokenizer.encode_batch_fast([*whole.values()], add_special_tokens=False), strict=True):
            found[i] = np.array(encoding.ids, np.int32)
        return found

    def new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A word of letters only needs the tokenizer's model; others go through all its steps."""
        found: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w.removeprefix(" ").isalpha()]
        # The tokenizer has a letter of its own for every byte; those of ASCII letters are the same.
        space, line_end = (self.to_letters.pre_tokenize_str(c)[0][0] for c in " \n")
        letters = {i: words[i].replace(" ", space) for i in plain if words[i].isascii()}
        if others := [i for i in plain if i not in letters]:
            joined = self.to_letters.pre_tokenize_str("\n".join([words[i] for i in others]))[0][0]
            letters.update(zip(others, joined.split(line_end), strict=True))
        tokenize = self.tokenizer.model.tokenize
        for i, word in letters.items():
            found[i] = [t.id for t in tokenize(word)]
        other = [i for i, ids in enumerate(found) if ids is None]
        for i, encoding in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False), strict=True):
            found[i] = encoding.ids
        return np.array(list(chain.from_iterable(found)), np.int32), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python process, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def encode_ids(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``width`` (bytes of each id) and ``ids``, the text's token ids and the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        for batch in batches:
            texts, at = [t or "" for t in batch["text"].to_pylist()], 0
            for some in slices(texts):
                ids = [np.append(i, END_ID) for i in tokenizer.encode(some)]
                widths = [2 if i.max() < 1 << 16 else 4 for i in ids]
                data = [i.astype(f"<u{w}").tobytes() for i, w in zip(ids, widths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(some)), pa.array(widths, pa.int32()), pa.array(data, pa.binary())],
                    names=["doc_id", "width", "ids"],
                )
                at += len(some)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, width int, ids binary")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    pairs = zip(batch["width"].to_pylist(), batch["ids"].to_pylist(), strict=True)
    return [np.frombuffer(data, f"<u{width}") for width, data in pairs]


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; at most one row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            # Counted together: a count per text would fill an array of all ids each time.
            every = _ids(batch)
            for start, stop in _groups([len(i) for i in every], COUNTED_IDS):
                part = np.bincount(np.concatenate(every[start:stop]), minlength=len(total))
                part[: len(total)] += total
                total = part
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counted = encoded.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(encoded: DataFrame, code: Code, path: str) -> None:
    """Write blocks in ascending order of ``doc_id``; ``encoded`` is as from ``encode_ids``.

    Documents are compressed before they are sorted, so the shuffle moves compressed ids.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = _ids(batch)
            for start, stop in _groups([len(i) for i in every], BLOCK_IDS):
                ids = every[start:stop]
                lengths = np.array([len(i) for i in ids])
                data, sizes, place = code.encode(np.concatenate(ids).astype(np.int64), lengths)
                ends, first = np.cumsum(sizes), np.cumsum(lengths) - lengths
                raw = data.tobytes()
                cuts = [(int(e - s), int(e)) for e, s in zip(ends, sizes, strict=True)]
                offsets = [place[f : f + n : CHECKPOINT] - 8 * a for f, n, (a, _) in zip(first, lengths, cuts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, stop - start),
                        pa.array(lengths, pa.int32()),
                        pa.array(offsets, pa.list_(pa.int64())),
                        pa.array([raw[a:b] for a, b in cuts], pa.binary()),
                    ],
                    names=["doc_id", "length", "offsets", "data"],
                )

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = batch["length"].to_pylist()
            for start, stop in _groups(lengths, BLOCK_IDS):
                rows = batch.slice(start, stop - start)
                data = rows["data"].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file": file,
                            "first": first,
                            "doc_ids": rows["doc_id"].to_pylist(),
                            "lengths": lengths[start:stop],
                            "sizes": [len(d) for d in data],
                            "offsets": [o for part in rows["offsets"].to_pylist() for o in part],
                            "data": b"".join(data),
                        }
                    ],
                    schema=_BLOCKS,
                )
                first += sum(lengths[start:stop])

    compressed = encoded.mapInArrow(compress, "doc_id long, length int, offsets array<long>, data binary")
    ordered = compressed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The data are compressed already.
    ordered.mapInArrow(block, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


_BLOCKS = pa.schema(
    [
        ("file", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("sizes", pa.list_(pa.int32())),
        ("offsets", pa.list_(pa.int32())),
        ("data", pa.binary()),
    ]
)


def _groups(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours with at most ``most`` ids together, or one that is longer."""
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and total + length > most:
            yield start, i
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


def decode_block(code: Code, lengths: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, data: bytes) -> np.ndarray:
    """All ids of a block, decoded from all its checkpoints at once."""
    runs = -(-lengths // CHECKPOINT)
    begin = np.cumsum(sizes) - sizes
    starts = offsets + np.repeat(8 * begin, runs)
    run_lengths = np.full(len(starts), CHECKPOINT)
    run_lengths[np.cumsum(runs) - 1] = lengths - CHECKPOINT * (runs - 1)
    return code.decode(np.frombuffer(data, np.uint8), starts, run_lengths)


def read_code(spark: SparkSession, path: str) -> Code:
    """The code with which the token files in ``path`` were written."""
    rows = spark.read.parquet(path + "/code").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1, np.uint8)
    lengths[rows["id"]] = rows["bits"]
    return Code(lengths)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of the ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ids = decode_block(code, lengths, np.array(row["sizes"], np.int64), np.array(row["offsets"], np.int64), row["data"])
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(len(ends), row["file"]), pa.int32()),
                        pa.array(row["first"] + ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "file", "start", "n_tokens", "ids_crc32"],
                )

    code = read_code(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path + "/blocks")
    docs = blocks.mapInArrow(decode, "doc_id long, file int, start long, n_tokens long, ids_crc32 long")
    # One row per file, to find how many ids lie in the files before it.
    per_file = blocks.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = per_file.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file ``path``, or the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def save_corpus(docs: DataFrame, definition: str, path: str) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs``, and write the files with the code that reads them.

    Null texts are empty: only the end id is written.  Repeated rows are written once each.
    """
    encoded = cut_lineage(encode_ids(docs, definition))
    code = Code(code_lengths(count_ids(encoded)))
    # One row per id that occurs.
    bits = pd.DataFrame({"id": np.arange(len(code.lengths)), "bits": code.lengths.astype(int)})
    kept = bits[(bits["bits"] > 0) | (bits["id"] == 0)]
    docs.sparkSession.createDataFrame(kept, "id int, bits int").coalesce(1).write.parquet(path + "/code")
    write_token_files(encoded, code, path + "/blocks")


def corpus_token_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = new_run_dir(spark, "token_files")
    save_corpus(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer), path)
    return read_token_files(spark, path)
