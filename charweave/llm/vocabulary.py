"""Work done once for each different word instead of once for each word.

Texts repeat their words, so a task numbers the words it meets, computes what it
needs for each new number, and looks the results up by number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

# Characters handled at once, which bounds the memory of numpy's intermediate arrays.
SLICE_CHARS = 1_000_000


def slices(texts: Sequence[str], max_chars: int = SLICE_CHARS) -> Iterator[Sequence[str]]:
    """Consecutive texts of about ``max_chars`` together; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


class WordNumbers:
    """Numbers words in the order of their first sight.  Users clear it when it holds more than ``max_words``."""

    def __init__(self, max_words: int = 400_000):
        self.max_words = max_words
        self.clear()

    def clear(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.known = 0

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def new_words(self) -> list[str]:
        """Words numbered since the last call, in the order of their numbers."""
        new = list(islice(self.number, self.known, None))
        self.known = len(self.number)
        return new


class TokenLists:
    """The list of token ids of each numbered word."""

    def __init__(self) -> None:
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of a sequence of words, one list after the other."""
        lengths = self.lengths[numbers]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[numbers] - before, lengths) + np.arange(lengths.sum())]


class WordCache:
    """Token ids of texts, worked out once for each different word.

    Words are told apart by 64-bit hashes that numpy computes for a whole slice of texts, so
    no string is made for a word that was seen before.  Among a million words, two share a
    hash with a probability of about 3 in 10^8.

    ``word_starts`` marks the bytes of a text at which words begin; ``encode_words`` gives the ids of
    words one after the other, and how many each has.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_words: int = 1_000_000,
    ):
        self.word_starts, self.encode_words, self.max_words = word_starts, encode_words, max_words
        rng = np.random.default_rng(20)
        self.value = rng.integers(0, 1 << 64, 256, np.uint64)
        self.base = int(rng.integers(0, 1 << 63)) * 2 + 1
        self.power = self.inverse = np.empty(0, np.uint64)
        self.clear()

    def clear(self) -> None:
        self.keys, self.numbers, self.tokens = np.empty(0, np.uint64), np.empty(0, np.int64), TokenLists()

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sum of every byte's value times a power of the base that counts from the word's start."""
        if len(self.power) <= len(data):
            size = max(len(data), 2 * SLICE_CHARS) + 1
            for name, base in (("power", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.inverse[starts]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self.keys) > self.max_words:
            self.clear()
        parts = [t.encode("utf-8", "surrogatepass") for t in texts]
        raw, sizes = b"".join(parts), np.array([len(p) for p in parts], np.int64)
        data, begins = np.frombuffer(raw, np.uint8), np.cumsum(sizes) - sizes
        if not len(data):
            return [np.empty(0, np.int32) for _ in texts]
        at_start = self.word_starts(data)
        at_start[begins[sizes > 0]] = True
        starts = np.flatnonzero(at_start)
        ends = np.append(starts[1:], len(data))
        words, first, place = np.unique(self._hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, words)
        known = np.zeros(len(words), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == words[at < len(self.keys)]
        if not known.all():
            spans = zip(starts[first[~known]].tolist(), ends[first[~known]].tolist(), strict=True)
            new = np.arange(len(self.keys), len(self.keys) + int((~known).sum()))
            self.tokens.append(*self.encode_words([raw[a:b].decode("utf-8", "surrogatepass") for a, b in spans]))
            self.keys, self.numbers = np.insert(self.keys, at[~known], words[~known]), np.insert(self.numbers, at[~known], new)
            at = np.searchsorted(self.keys, words)
        numbers = self.numbers[at][place]
        # All ids of the slice, cut where a text begins.
        ids, counts = self.tokens.of(numbers), np.cumsum(self.tokens.lengths[numbers])
        last = np.searchsorted(starts, begins + sizes)
        bounds = np.concatenate([[0], counts])[last]
        return np.split(ids, bounds[:-1])
