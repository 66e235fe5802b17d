"""SentencePiece encoding and decoding in numpy, many words at a time.

A text is cut before its spaces, and every different word is encoded once.  Words of
equal length advance together: the hashes of their substrings are probed in the
sorted hashes of the model's pieces, and vectorised maxima decide.

Models come in two kinds.  A unigram model wants the segmentation with the highest
sum of scores, which a Viterbi pass finds with stored backpointers.  A BPE model's
scores are merge ranks: its result is whatever is left after merging the best
neighbours again and again, which is not the highest sum.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from charweave.llm.vocabulary import TokenLists, WordCache
from charweave.sources.tables import read_table

SPACE = "▁"
ROWS = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
# Longer words are cut where no piece can span before they are encoded.
LONG_WORD = 64
NEVER = -np.inf


class PieceModel:
    """Pieces with scores; ``kinds`` has ``n`` (normal), ``b`` (byte) or ``-`` (never matched) for each."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: str):
        self.pieces, self.scores, self.kinds = pieces, np.array(scores, float), kinds
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if kinds[i] == "b"}
        normal = [i for i, k in enumerate(kinds) if k == "n"]
        #: Merge ranks are whole numbers, log probabilities are not.
        self.merges = bool(np.all(self.scores[normal] == np.round(self.scores[normal])))
        hashes = np.array([hash_of(pieces[i]) for i in normal], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(normal, np.int32)[order]
        self.longest = max((len(pieces[i]) for i in normal), default=1)
        self.lowest = float(self.scores[normal].min(initial=0)) - 10

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        kinds = "".join("b" if model.is_byte(i) else "-" if model.is_control(i) or model.is_unknown(i) else "n" for i in every)
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], kinds)

    @cached_property
    def neighbours(self) -> set[str]:
        """All pairs of characters that stand side by side in a piece."""
        return {p[i : i + 2] for p, k in zip(self.pieces, self.kinds, strict=True) if k == "n" for i in range(len(p) - 1)}

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """What each id stands for; control pieces for nothing."""
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        return [
            values.get(i, b"" if k == "-" else p.replace(SPACE, " ").encode())
            for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True))
        ]

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes; -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids[at], -1)

    def score(self, hashes: np.ndarray) -> np.ndarray:
        ids = self.probe(hashes)
        return np.where(ids >= 0, self.scores[ids], NEVER)


def hash_of(piece: str) -> int:
    h = 0
    for c in piece:
        h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
    return h


class Substrings:
    """Hashes of any substring of words of one length; ``codes`` has a row for each word."""

    def __init__(self, codes: np.ndarray):
        words, length = codes.shape
        self.prefix = np.zeros((words, length + 1), np.uint64)
        self.power = np.ones(length + 1, np.uint64)
        for i in range(length):
            self.prefix[:, i + 1] = self.prefix[:, i] * BASE + codes[:, i] + np.uint64(1)
            self.power[i + 1 : i + 2] = self.power[i : i + 1] * BASE

    def hashes(self, rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.prefix[rows, last] - self.prefix[rows, first] * self.power[last - first]


def merge_words(codes: np.ndarray, model: PieceModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length as merged by a BPE model: rows, and the bounds of their pieces.

    Each step merges one pair in every unfinished word, the leftmost of the best, so
    unfinished words always have equally many parts.
    """
    words, length = codes.shape
    text, rows = Substrings(codes), np.arange(words)
    bounds = np.tile(np.arange(length + 1), (words, 1))
    scores = model.score(text.hashes(rows[:, None], bounds[:, :-2], bounds[:, 2:]))
    while scores.shape[1]:
        best = scores.argmax(axis=1)
        going = scores[np.arange(len(rows)), best] > NEVER
        if not going.all():
            yield rows[~going], bounds[~going]
            rows, bounds, scores, best = rows[going], bounds[going], scores[going], best[going]
        if not len(rows):
            return
        # Drop the bound inside the merged pair, and the pair's own score.
        parts = bounds.shape[1]
        kept = np.arange(parts - 1)
        bounds = np.take_along_axis(bounds, kept + (kept > best[:, None]), axis=1)
        kept = np.arange(parts - 3)
        scores = np.take_along_axis(scores, kept + (kept >= best[:, None]), axis=1)
        # The pairs that the merged part now forms with its neighbours.
        for pair in (best - 1, best):
            at = np.flatnonzero((pair >= 0) & (pair < scores.shape[1]))
            scores[at, pair[at]] = model.score(text.hashes(rows[at], bounds[at, pair[at]], bounds[at, pair[at] + 2]))
    yield rows, bounds


def viterbi_words(codes: np.ndarray, model: PieceModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length in the segmentation with the highest sum of scores."""
    words, length = codes.shape
    text, rows = Substrings(codes), np.arange(words)
    best = np.full((words, length + 1), NEVER)
    back = np.zeros((words, length + 1), np.int64)
    best[:, 0] = 0
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - model.longest), end)
        scores = model.score(text.hashes(rows[:, None], starts[None, :], np.full((1, len(starts)), end)))
        # A character without a piece costs more than any piece.
        scores[:, -1] = np.maximum(scores[:, -1], model.lowest)
        sums = best[:, starts] + scores
        choice = sums.argmax(axis=1)
        best[:, end], back[:, end] = sums[rows, choice], starts[choice]
    cuts = np.zeros((words, length + 1), bool)
    at = np.full(words, length)
    while at.any():
        cuts[rows, at] = True
        at = back[rows, at]
    cuts[:, 0] = True
    parts = cuts.sum(axis=1)
    for count in np.unique(parts):
        same = np.flatnonzero(parts == count)
        yield same, np.nonzero(cuts[same])[1].reshape(len(same), count)


def cut_long(word: str, model: PieceModel) -> list[str]:
    """The word in parts that no piece can span; short words stay whole."""
    if len(word) <= LONG_WORD:
        return [word]
    cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in model.neighbours]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]


def encode_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after the other, and how many each word has.

    Characters without a piece become byte pieces, or the unknown id 0 if the model has none.
    """
    parts = [cut_long(w, model) for w in words]
    flat = [p for ps in parts for p in ps]
    owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
    by_length = defaultdict(list)
    for i, part in enumerate(flat):
        by_length[len(part)].append(i)
    segment = merge_words if model.merges else viterbi_words
    found = []
    for length, members in by_length.items():
        joined = "".join([flat[i] for i in members]).encode("utf-32-le", "surrogatepass")
        codes, members = np.frombuffer(joined, np.uint32).reshape(-1, length).astype(np.uint64), np.array(members)
        text = Substrings(codes)
        for rows, bounds in segment(codes, model):
            ids = model.probe(text.hashes(rows[:, None], bounds[:, :-1], bounds[:, 1:]))
            letters = codes[rows[:, None], bounds[:, :-1]]
            # Negative numbers stand for characters until all are in order.
            ids = np.where(ids >= 0, ids, -1 - letters.astype(np.int64))
            found.append((np.repeat(members[rows], ids.shape[1]), ids.ravel()))
    place = np.concatenate([p for p, _ in found]) if found else np.empty(0, np.int64)
    ids = np.concatenate([i for _, i in found]) if found else np.empty(0, np.int64)
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], owner[place[order]]
    unknown = np.unique(ids[ids < 0])
    table = TokenLists()
    table.append(np.arange(len(model.pieces)), np.ones(len(model.pieces), np.int64))
    for code in unknown:
        letter = chr(-1 - code).encode("utf-8", "surrogatepass")
        as_bytes = [model.bytes[b] for b in letter] if model.bytes else [0]
        table.append(np.array(as_bytes), np.array([len(as_bytes)]))
    numbers = np.where(ids < 0, len(model.pieces) + np.searchsorted(unknown, ids), ids)
    lengths = np.bincount(place, table.lengths[numbers], len(words)).astype(np.int64)
    return table.of(numbers), lengths


def decode(ids: np.ndarray, model: PieceModel) -> str:
    """The text that ``ids`` stand for."""
    return b"".join(map(model.piece_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def word_starts(data: np.ndarray) -> np.ndarray:
    """The first space of every run of spaces: no piece has a space behind another character."""
    return (data == 32) & np.append(True, data[:-1] != 32)


class Encoder(WordCache):
    """Encodes texts, each different word once."""

    def __init__(self, model: PieceModel):
        super().__init__(word_starts, lambda words: encode_words([w.replace(" ", SPACE) for w in words], model))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        # Every text that is not empty starts with a space.
        return super().encode([" " + t if t else "" for t in texts])


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded``, the text that these stand for.

    The ids equal SentencePiece's for models without normalisation rules that put a
    space before each text.  Null and empty texts have no ids and decode to an empty text.
    Columns that already have one of these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("piece_ids", "decoded")]
    schema = T.StructType([*docs.select(kept).schema, *T.StructType.fromDDL("piece_ids array<int>, decoded string")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            # Few rows at a time, as texts, ids and decoded texts are held together.
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = encoder.encode([t or "" for t in rows[text_col].to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                decoded = pa.array([decode(i.tolist(), model) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, lists, decoded], names=[*kept, "piece_ids", "decoded"])

    return docs.mapInArrow(encode, schema)


def model_path(path: str | None = None) -> str:
    """``path``, or the BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = PieceModel.load(model_path(path))
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs.select("doc_id", "text"), model).drop("text")
