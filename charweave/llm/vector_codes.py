"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by exact k-means over all vectors.  From one round to the next a
part stays with its entry unless another one lies near enough.  An entry and its parts form a
ball; entries more than twice its radius away can be ignored.  Within the ball, a part at
distance d from the entry needs comparing only with entries at most 2 d away, so parts in the
core need no work, and those in outer rings are compared with more entries.  All numbers are
integers, so the result does not depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charweave.session import broadcast_if_small, cut_lineage, discard
from charweave.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Vector components are rounded down to multiples of 1 / SCALE.
SCALE = 256
# Components handled at once.
BATCH = 1 << 20


def whole_components(vectors: DataFrame, vector_col: str, parts: int) -> DataFrame:
    """``vectors`` with the array ``components`` of integers; vectors that cannot be compressed are left out.

    These are null vectors, those with a null, infinite or NaN component, those too long to have
    distances in 64 bits, and those of a length that ``parts`` does not divide.
    """
    size = F.size(vector_col)
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    # The squared distance of two vectors stays below 2 ** 62.
    bounds = [(1 << n, isqrt((1 << 60) >> n) / SCALE) for n in range(0, 33, 4)]
    most = F.lit(0.0)
    for longest, bound in reversed(bounds):
        most = F.when(size <= longest, bound).otherwise(most)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    return vectors.where(F.col(vector_col).isNotNull() & (size > 0) & (size % parts == 0) & usable).withColumn("components", numbers)


def nearest_entries(components: np.ndarray, books: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, ties to the lower number, and the squared distance to it.

    ``components`` has a row for each vector, ``books`` the axes part, entry and component, and
    ``before`` any entry of each part; the nearer these are, the less there is to compare.
    """
    parts, entries, width = books.shape
    points = components.reshape(-1, width)
    flat = books.reshape(-1, width)
    gaps = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    # Each entry's neighbours by distance, after the entry itself.
    gaps[:, np.arange(entries), np.arange(entries)] = -1
    order = np.argsort(gaps, axis=2, kind="stable").reshape(-1, entries)
    borders = np.sort(gaps, axis=2).reshape(-1, entries)
    base = np.tile(np.arange(parts) * entries, len(components))
    ball = base + before.ravel()
    own = ((points - flat[ball]) ** 2).sum(axis=1)
    radius = np.zeros(parts * entries, np.int64)
    np.maximum.at(radius, ball, own)
    neighbours = (borders <= 4 * radius[:, None]).sum(axis=1)
    best, found = own.copy(), before.ravel().astype(np.int64)
    left = np.arange(len(points))
    for ring in range(1, int(neighbours.max(initial=1))):
        left = left[borders[ball[left], ring] <= 4 * own[left]]
        other = order[ball[left], ring]
        distance = ((points[left] - flat[base[left] + other]) ** 2).sum(axis=1)
        nearer = (distance < best[left]) | ((distance == best[left]) & (other < found[left]))
        best[left[nearer]], found[left[nearer]] = distance[nearer], other[nearer]
    return found.reshape(-1, parts), best.reshape(-1, parts)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def assign(vectors: DataFrame, books: np.ndarray, kept: Sequence[str]) -> DataFrame:
    """``vectors`` with ``codes``, one byte for each part, and ``error``, the summed squared distance."""
    parts, _, width = books.shape
    columns = [*kept, "components"]
    schema = T.StructType([*vectors.select(columns).schema, *T.StructType.fromDDL("codes binary, error long")])
    names, known = schema.names, "codes" in vectors.columns

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, BATCH // (parts * width))):
                rows = batch.slice(start, max(1, BATCH // (parts * width)))
                before = np.zeros((rows.num_rows, parts), np.uint8)
                if known:
                    before = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                codes, distances = nearest_entries(_matrix(rows["components"], parts * width), books, before)
                made = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distances.sum(axis=1), pa.int64())]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), *made], names=names)

    return vectors.mapInArrow(code, schema)


def moved_entries(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay.

    Every task sums its own vectors, so one row per task and entry is shuffled.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            entry = (codes + np.arange(parts) * entries).ravel()
            np.add.at(total, entry, _matrix(batch["components"], parts * width).reshape(-1, width))
            count += np.bincount(entry, minlength=parts * entries)
        used = np.flatnonzero(count)
        sums = pa.array(total[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), sums], names=["entry", "n", "sums"])

    summed = assigned.select("components", "codes").mapInArrow(add, "entry int, n long, sums array<long>")
    # Sums may take more than 64 bits in all.
    place = summed.select("entry", "n", F.posexplode("sums").alias("place", "value"))
    rows = place.groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    moved = books.copy().reshape(-1, width)
    for r in rows:
        moved[r["entry"], r["place"]] = int(r["value"]) // r["n"]
    return moved.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    kept: Sequence[str] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (axes: part, entry, component).

    The table has the id, the columns ``kept``, ``codes`` (a byte for each part) and ``error``, the
    summed squared distance of the parts to their entries.  Codebooks start as the vectors with the
    smallest ids, of repeated ids the smaller vectors first.  There are fewer entries than asked for if
    there are fewer vectors.  Vectors that :func:`whole_components` leaves out, and those of another
    length than the first one's, have no row.  Repeated rows have a row each.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    columns = [id_col, *kept]
    usable = whole_components(vectors, vector_col, parts).select(*columns, "components")
    # At most ``entries`` rows reach the driver.
    first = [r["components"] for r in usable.orderBy(F.col(id_col).asc_nulls_last(), "components").select("components").limit(entries).collect()]
    width = len(first[0]) // parts if first else 1
    first = [c for c in first if len(c) == width * parts]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        return usable.select(*columns, F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books
    current, written = usable.where(F.size("components") == width * parts), None
    for _ in range(rounds):
        before, written = written, cut_lineage(assign(current, books, columns))
        if before is not None:
            discard(before)
        books, current = moved_entries(written, books), written
    return assign(current, books, columns).select(*columns, "codes", "error"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the summed errors of the vectors with the same label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), kept=["label"])
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # One row per label.
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
