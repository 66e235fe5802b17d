"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the document's word shingles.  Two documents are linked if their
fingerprints differ in few bits.

To find those pairs without comparing all, the fingerprint is cut into so few
segments that in any linked pair some segment differs by at most one bit.  Every
fingerprint is indexed under each segment with each bit in turn left out; linked
fingerprints then meet under an equal key, and their distance is verified.  Of the
links under one key only a spanning forest is returned, so a key shared by
thousands of near copies gives thousands of links, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from charweave.operators.components import connected_components
from charweave.session import broadcast_if_small, cut_lineage
from charweave.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BROADCAST_BYTES = 32 * 1024 * 1024
# A key with more fingerprints than this is dealt out as pairs of blocks of this size.
BLOCK = 4096
# Runs up to this length are compared at all distances at once; longer ones are searched one by one.
SHORT_RUN = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 if the text has no word.

    A-Z are lower-cased and words are runs without ASCII white space.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - k] + 1).tolist()]
    digests = b"".join([xxh64_digest(joined[i:j], SEED) for i, j in zip(starts, ends[k - 1 :].tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def segment_widths(max_bits: int) -> list[int]:
    """Widths of so few segments that any linked pair has one that differs by at most one bit."""
    count = max_bits // 2 + 1
    return [64 // count + (i < 64 % count) for i in range(count)]


def variant_keys(value: Column, max_bits: int) -> Column:
    """All keys of a fingerprint: for each bit, the other bits of its segment, and the bit's place."""
    keys, low = [], 0
    for width in segment_widths(max_bits):
        segment = F.shiftrightunsigned(value, low).bitwiseAND((1 << width) - 1)
        keys += [F.shiftleft(segment.bitwiseAND(~(1 << i)), 6).bitwiseOR(low + i) for i in range(width)]
        low += width
    return F.array(*keys)


def _forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all values linked with each other, directly or through others."""
    links, rest = [], np.arange(len(values))
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            # Compare some reached values with all that are not reached yet.
            some, reached = reached[:64], reached[64:]
            near = np.bitwise_count(values[some][:, None] ^ values[rest][None, :]) <= max_bits
            hit = near.any(axis=0)
            links += zip(some[near.argmax(axis=0)[hit]].tolist(), rest[hit].tolist(), strict=True)
            reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]
    return links


def links_within_runs(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Linked pairs of values whose keys are equal, as rows; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    lengths = np.diff(np.r_[starts, len(keys)])
    found = []
    length_at = np.repeat(lengths, lengths)
    left = np.flatnonzero(length_at <= SHORT_RUN)
    for step in range(1, min(SHORT_RUN, lengths.max(initial=0))):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        near = left[np.bitwise_count(values[left] ^ values[left + step]) <= max_bits]
        found.append(np.stack([values[near], values[near + step]], axis=1))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        run = values[start : start + length]
        if pairs := _forest(run, max_bits):
            found.append(run[np.array(pairs)])
    return np.concatenate(found) if found else np.empty((0, 2), values.dtype)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all linked ones.

    ``distinct`` has one column ``value`` without repeats.  Fingerprints under one key are
    compared in one task, up to two blocks of them; the blocks of a larger key are dealt
    out in all pairs, so no task holds more and no link is missed.
    """
    keyed = distinct.select("value", F.explode(variant_keys(F.col("value"), max_bits)).alias("key"))
    large = cut_lineage(keyed.groupBy("key").count().where(F.col("count") > 2 * BLOCK)).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    # There are at most 64 / BLOCK large keys for each fingerprint.
    dealt = keyed.join(broadcast_if_small(large, BROADCAST_BYTES), "key", "left")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    pair = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(other, lambda o: F.least(o, own) * F.col("blocks") + F.greatest(o, own))
    )
    dealt = dealt.select("key", F.explode(pair).alias("part"), "value")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch["run"].to_numpy()]
            values = np.r_[values, batch["value"].to_numpy().view(np.uint64)]
            # The last key may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _as_batch(links_within_runs(keys[:done], values[:done], max_bits))
            keys, values = keys[done:], values[done:]
        yield _as_batch(links_within_runs(keys, values, max_bits))

    # A hash of key and part that is equal by chance only compares more pairs.
    runs = dealt.select(F.xxhash64("key", "part").alias("run"), "value")
    found = runs.repartition("run").sortWithinPartitions("run").mapInArrow(search, "a long, b long")
    return found.distinct()


def _as_batch(pairs: np.ndarray) -> pa.RecordBatch:
    pairs = np.ascontiguousarray(pairs.T).view(np.int64).reshape(2, -1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    A component holds all documents linked with each other, directly or through others;
    its id is the smallest document id.  Null and empty texts have the fingerprint zero
    and are linked like any other.  Repeated rows get equal results.  Other columns of
    ``docs`` are ignored.
    """
    prints = cut_lineage(docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle_words).alias("value")))
    first = cut_lineage(prints.groupBy("value").agg(F.min(id_col).alias("first")))
    links = fingerprint_links(first.select("value"), max_bits)
    groups = connected_components(links)
    # The component's smallest document, for every fingerprint.
    named = first.join(
        broadcast_if_small(groups.withColumnRenamed("vertex", "value"), BROADCAST_BYTES), "value", "left"
    ).withColumn("component", F.coalesce("component", "value"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = cut_lineage(
        named.join(broadcast_if_small(smallest, BROADCAST_BYTES), "component").select("value", "component_id")
    )
    return prints.join(broadcast_if_small(named, BROADCAST_BYTES), "value").select(
        id_col, F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
