"""Find phrases whose words belong together, per language, from exact counts over a whole corpus.

Phrases are counted in rising length.  A phrase cannot be more frequent than its parts, so
hashes of the frequent shorter ones tell which longer ones are worth counting.  Each task
counts in a trie over word numbers: containers are hash tables that own a range of first
words and burst into two when they fill up.  When the trie holds too much, its largest
containers leave it as sorted runs.  Runs are merged per range of phrases, that is per
prefix, and ranges are chosen to be of equal size, so a frequent first word spreads over several.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.llm.vocabulary import slices
from charweave.operators.ordering import positions
from charweave.session import broadcast_if_small, cut_lineage, discard
from charweave.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
SCORE_SCALE = 2_000_000
# A phrase is left out if a longer one has at least this share of its occurrences, in percent.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"

# Entries of one container before it bursts, and of all containers of a task before some are spilled.
CONTAINER_ENTRIES = 1 << 17
TRIE_ENTRIES = 1 << 20
# Different words that a task holds.  If more are frequent, phrases of all words are counted.
MAX_WORDS = 1 << 20
# Hashes of frequent phrases that tasks may hold, 8 bytes each.  If there are more, longer phrases are all counted.
FILTER_HASHES = 8_000_000
SEED = 42
MIX = np.uint64(0x9E3779B97F4A7C15)
# Characters that end a piece of text, within which phrases lie.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"


def _letters() -> bytes:
    table = bytearray(bytes(range(256)).lower())
    for end in PIECE_ENDS:
        table[end] = ord("\n")
    table[ord("\t")] = ord(" ")
    return bytes(table)


LETTERS = _letters()


def split_words(text: str) -> list[bytes]:
    """The lower-case words of a text, with a line end after each piece and empty strings between some."""
    return (text.encode().translate(LETTERS).replace(b"\n", b" \n ") + b" \n").split(b" ")


class Words:
    """Numbers the words of each language from 1 on: those of the ``vocabulary``, or without one every word it meets.

    0 stands between pieces, and for words outside the vocabulary.
    """

    def __init__(self, vocabulary: dict[str, list[bytes]] | None):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.next, self.languages, self.of, self.sizes = count(1), [], {}, {}
        self.text: list[bytes | None] = [None]
        self.language = [0]
        self.hashes = np.zeros(1, np.uint64)
        for language, words in (self.vocabulary or {}).items():
            deque(map(self._known(language).__getitem__, words), 0)
        self._learn()

    def _known(self, language: str) -> defaultdict[bytes, int]:
        if language not in self.of:
            self.of[language] = defaultdict(self.next.__next__, {b"\n": 0, b"": -1})
            self.sizes[language] = 2
            self.languages.append(language)
        return self.of[language]

    def numbers(self, languages: Sequence[str], texts: Sequence[str]) -> np.ndarray:
        """The words of all ``texts``, one text after the other."""
        found = []
        for language, text in zip(languages, texts, strict=True):
            known, words = self._known(language), split_words(text)
            numbers = map(known.__getitem__, words) if self.vocabulary is None else map(known.get, words, repeat(0))
            found.append(np.fromiter(numbers, np.int64, len(words)))
        self._learn()
        every = np.concatenate(found)
        return every[every >= 0]

    def _learn(self) -> None:
        """Note text and hash of the words that were numbered since the last call."""
        new: dict[int, tuple[bytes, int, int]] = {}
        for place, language in enumerate(self.languages):
            known, size = self.of[language], self.sizes[language]
            if len(known) > size:
                seed = xxhash.xxh64_intdigest(language.encode(), SEED)
                new.update((i, (word, place, xxhash.xxh64_intdigest(word, seed))) for word, i in islice(known.items(), size, None))
                self.sizes[language] = len(known)
        if new:
            words, languages, hashes = zip(*(new[i] for i in range(len(self.text), len(self.text) + len(new))), strict=True)
            self.text += words
            self.language += languages
            self.hashes = np.concatenate([self.hashes, np.array(hashes, np.uint64)])


def contains(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are among the sorted ``hashes``."""
    at = np.searchsorted(hashes, wanted)
    found = at < len(hashes)
    found[found] = hashes[at[found]] == wanted[found]
    return found


class PhraseTrie:
    """Counts phrases given as rows of word numbers."""

    def __init__(self) -> None:
        # The first word of each container's range.
        self.first, self.containers = [0], [Counter()]

    def add(self, phrases: np.ndarray) -> None:
        """``phrases``: ``LONGEST`` numbers each, zeros after the last word."""
        owner = np.searchsorted(self.first, phrases[:, 0], "right") - 1
        order = np.argsort(owner, kind="stable")
        keys = np.ascontiguousarray(phrases[order].astype(">u4")).view(f"V{4 * LONGEST}").ravel().tolist()
        cuts = np.searchsorted(owner[order], np.arange(len(self.containers) + 1)).tolist()
        for i in range(len(self.containers) - 1, -1, -1):
            if cuts[i] < cuts[i + 1]:
                self.containers[i].update(keys[cuts[i] : cuts[i + 1]])
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a full container between two of its first words; one with a single first word stays."""
        if len(self.containers[i]) <= CONTAINER_ENTRIES:
            return
        firsts = _rows(self.containers[i])[:, 0]
        middle = int(np.median(firsts))
        middle += int(middle == firsts.min())
        if middle > firsts.max():
            return
        border, low, high = middle.to_bytes(4, "big"), Counter(), Counter()
        for key, n in self.containers[i].items():
            (low if key < border else high)[key] = n
        self.first.insert(i + 1, middle)
        self.containers[i : i + 1] = [low, high]
        self._burst(i + 1)
        self._burst(i)

    def spill(self, most: int) -> Iterator[Counter]:
        """Take out the largest containers until at most ``most`` entries are left."""
        left = sum(map(len, self.containers))
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if left <= most:
                return
            left -= len(self.containers[i])
            full, self.containers[i] = self.containers[i], Counter()
            if full:
                yield full


def _rows(container: Counter) -> np.ndarray:
    return np.frombuffer(b"".join(container), ">u4").reshape(-1, LONGEST)


def _run(container: Counter, words: Words) -> pa.RecordBatch:
    """The phrases of a container as text, sorted."""
    rows, counts = _rows(container).astype(np.int64), np.fromiter(container.values(), np.int64, len(container))
    # Only words of this container are looked up.
    used, place = np.unique(rows, return_inverse=True)
    place = place.reshape(rows.shape)
    text = pa.array([words.text[i] for i in used.tolist()], pa.binary())
    parts = [text.take(pa.array(place[:, i])) for i in range(LONGEST)]
    phrases = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string())
    languages = np.array([words.languages[words.language[i]] for i in used.tolist()], object)[place[:, 0]]
    run = pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), phrases, pa.array(counts)], names=["lang", "phrase", "n"])
    return run.sort_by([("lang", "ascending"), ("phrase", "ascending")])


def phrase_rows(numbers: np.ndarray, lengths: Sequence[int], words: Words, pairs: np.ndarray | None) -> np.ndarray:
    """All phrases of the given ``lengths`` in a row of word numbers, those with a pair of words outside ``pairs`` left out."""
    together = (numbers[:-1] > 0) & (numbers[1:] > 0)
    if pairs is not None:
        near = np.flatnonzero(together)
        together[near] = contains(pairs, pair_hashes(words.hashes[numbers[near]], words.hashes[numbers[near + 1]]))
    found = []
    for length in lengths:
        starts = np.arange(max(0, len(numbers) - length + 1))
        for i in range(length - 1):
            starts = starts[together[starts + i]]
        rows = np.zeros((len(starts), LONGEST), np.int64)
        rows[:, :length] = numbers[starts[:, None] + np.arange(length)]
        found.append(rows)
    return np.concatenate(found)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * MIX) ^ second


def count_phrases(docs: DataFrame, lengths: Sequence[int], vocabulary: pa.Table | None = None, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` as sorted runs; a phrase has several rows, whose ``n`` add up to its count.

    ``docs`` has ``lang`` and ``text``.  Phrases with a word outside the ``vocabulary`` (``lang, phrase``) or
    a pair of neighbours outside the sorted hashes ``pairs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, pairs))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known_pairs = shared.value
        known = None if table is None else _by_language(table)
        words, trie = Words(known), PhraseTrie()
        for batch in batches:
            texts, at = [t or "" for t in batch["text"].to_pylist()], 0
            languages = batch["lang"].to_pylist()
            for some in slices(texts):
                if known is None and len(words.text) > MAX_WORDS:
                    yield from (_run(c, words) for c in trie.spill(0))
                    words.clear()
                numbers = words.numbers(languages[at : at + len(some)], some)
                at += len(some)
                trie.add(phrase_rows(numbers, lengths, words, known_pairs))
                yield from (_run(c, words) for c in trie.spill(TRIE_ENTRIES))
        yield from (_run(c, words) for c in trie.spill(0))

    return docs.select("lang", "text").mapInArrow(runs, "lang string, phrase string, n long")


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of single words, as from :func:`count_phrases`."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def spill() -> Iterator[pa.RecordBatch]:
            for language, found in counts.items():
                words = [w for w in sorted(found) if w not in (b"", b"\n")]
                columns = [pa.repeat(language, len(words)), pa.array(words, pa.binary()).cast(pa.string()), pa.array([found[w] for w in words], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])
            counts.clear()

        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts[language].update(split_words(text or ""))
                if sum(map(len, counts.values())) > MAX_WORDS:
                    yield from spill()
        yield from spill()

    return docs.select("lang", "text").mapInArrow(runs, "lang string, phrase string, n long")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Add up the runs.  Phrases are dealt out by ranges of equal size, each merged by one task."""
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = runs.repartitionByRange(tasks, "lang", "phrase")
    return ordered.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _by_language(words: pa.Table) -> dict[str, list[bytes]]:
    found = defaultdict(list)
    for batch in words.to_batches(max_chunksize=1 << 16):
        for language, word in zip(batch["lang"].to_pylist(), batch["phrase"].cast(pa.binary()).to_pylist(), strict=True):
            found[language].append(word)
    return dict(found)


def _vocabulary(words: DataFrame) -> pa.Table | None:
    """``lang, phrase`` of all words, or None if there are too many for the tasks to hold."""
    return None if words.count() > MAX_WORDS else words.select("lang", "phrase").toArrow()


def _pairs(phrases: DataFrame) -> np.ndarray | None:
    """Sorted hashes of pairs of words, or None if there are too many for the tasks to hold."""
    if phrases.count() > FILTER_HASHES:
        return None

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pair_hashes(*(batch[c].to_numpy().view(np.uint64) for c in "ab"))
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64))], names=["pair"])

    words = F.split("phrase", " ")
    ends = phrases.select(F.xxhash64("lang", words[0]).alias("a"), F.xxhash64("lang", words[1]).alias("b"))
    # One number per pair leaves the tasks, and none becomes a Python object.
    found = ends.mapInArrow(hashes, "pair long").toArrow()["pair"].to_numpy().view(np.uint64)
    return np.sort(found)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``min_count`` times (``lang, phrase, words, f``), and the
    number of words in each language (``lang, n``)."""

    def merged(runs: DataFrame) -> DataFrame:
        frequent = merge_runs(runs).where(F.col("n") >= min_count)
        table = cut_lineage(frequent.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), F.col("n").alias("f")))
        discard(runs)
        return table

    runs = cut_lineage(count_words(docs))
    totals = cut_lineage(runs.groupBy("lang").agg(F.sum("n").alias("n")))
    words = merged(runs)
    vocabulary = _vocabulary(words)
    pairs = merged(cut_lineage(count_phrases(docs, [2], vocabulary)))
    longer = merged(cut_lineage(count_phrases(docs, range(3, LONGEST + 1), vocabulary, _pairs(pairs))))
    return words.unionByName(pairs).unionByName(longer), totals


def _part(first, size):
    """``size`` words of the phrase from the place ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to 4 words that occurs ``a`` times is cut in two; with ``l`` and ``r`` the counts of the
    parts, its score is ``2 a / (l + r)`` in millionths, for the cut where that is lowest.  Phrases
    that mostly occur as a part of a longer one are left out.

    Columns: ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the language.  A null
    language is ``und``, null and empty texts have no phrases, and repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    found, totals = frequent_phrases(texts, min_count)
    candidates = found.where("words > 1")

    # Every part of a frequent phrase is frequent too, so its count is known.
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part(F.lit(1), F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("words") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        counts = found.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
        cuts = cuts.join(counts, ["lang", side])
    # Products may need more than 64 bits.
    wide = "cast({} as decimal(20, 0))"
    score = F.expr(f"cast({SCORE_SCALE} * {wide.format('f')} div ({wide.format('l')} + {wide.format('r')}) as long)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "f")).alias("cut"))

    shorter = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = candidates.where("words > 2").select("lang", "phrase", "words", "f", shorter)
    inner = inner.select("lang", "phrase", "size", "f", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    longer = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = F.expr(f"100 * {wide.format('longer')} >= {COVERED_PERCENT} * {wide.format('cut.f')}")
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    flat = kept.select("lang", "phrase", F.col("cut.f").alias("a"), "cut.l", "cut.r", "cut.score")
    ranked = positions(flat, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], "rank").where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
