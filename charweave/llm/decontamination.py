"""Find passages of benchmark items in a corpus, small edits included.

A passage is a window of a benchmark item, and a window starts at every character.  By
the q-gram lemma, a place in a document that matches a window of ``w`` characters with at
most ``k`` edits shares at least ``w + 1 - q * (k + 1)`` character q-grams with it, all on
neighbouring diagonals.  This is used three times, each time on what is left:

1. places with enough q-grams of an item, wherever the item has them;
2. the same with q-grams of half the length, which a phrase that many items share does not pass;
3. shared q-grams within overlapping bands of diagonals, by their place in the item.

Only windows that hold enough of them are aligned, and the alignment decides.  The q-grams
of short items are shorter where the bound would not be above zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.llm.byte_pairs import span_hashes, spans
from charweave.llm.vocabulary import slices
from charweave.sources.tables import read_table

Q = 12
WINDOW = 120
# Edits allowed, as a share of the window's characters.
EDIT_RATE = 0.05
# Scripts from this code unit on may write words without spaces (Thai is the first).
UNSPACED = 0x0E00
# Benchmark text searched for in one pass over the corpus; a larger benchmark takes several.
PASS_CHARS = 20_000_000
FILTER_BITS = 22
# Windows aligned at once.
ALIGNED = 4096
# Longer items are searched for in overlapping pieces of so many characters.
PIECE = 4096
# Shared q-grams looked at together, and characters of a text compared with an item by diagonals.
SHARED = 2_000_000
STRETCH = 1024
# Odd numbers without pattern.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _letter_table() -> np.ndarray:
    """For each code unit its lower-case letter or digit, or a space."""
    table = np.full(1 << 16, ord(" "), np.uint16)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalnum():
            lower = c.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


LETTERS = _letter_table()


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters and digits as code units; any other run is one space."""
    codes = LETTERS[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)]
    space = codes == ord(" ")
    return codes[~(space & np.r_[True, space[:-1]])] if len(codes) else codes


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash of the ``q`` (under 16) characters from each place on."""
    count = len(codes) - q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, size, done = codes.astype(np.uint64), 1, 0
    hashes = np.zeros(count, np.uint64)
    for multiplier in MULTIPLIERS:
        if q & size:
            hashes = hashes * MULTIPLIERS[2] + power[done : done + count]
            done += size
        if q < 2 * size:
            break
        power = power[:-size] * multiplier + power[size:]
        size *= 2
    return hashes * MULTIPLIERS[3]


@dataclass
class Items:
    """Letters of the items, what their windows need, and each item's different q-grams sorted by hash.

    Items of fewer than ``Q`` letters are ``words``: each is a single q-gram.
    """

    q: int
    words: bool
    number: list[int]
    codes: list[np.ndarray]
    window: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    present: np.ndarray
    short_grams: list[np.ndarray]

    def needed(self, q: int) -> np.ndarray:
        """How many q-grams a match shares at least with a window of each item."""
        return self.window + 1 - q * (self.edits + 1)


def index_items(items: list[tuple[int, str]]) -> list[Items]:
    """Index items for windows of ``WINDOW`` characters; shorter items are one window.

    Items whose q-grams differ in length are indexed apart.
    """
    kinds: dict[tuple[int, bool], list[tuple[int, np.ndarray]]] = {}
    for number, text in items:
        codes = letters_of(text)
        codes = codes[:-1] if len(codes) and codes[-1] == ord(" ") else codes
        if len(codes):
            window = min(len(codes), WINDOW)
            # The longest q-grams of which some are left after all edits.
            q = min(Q, window // (int(EDIT_RATE * window) + 1))
            # Every window lies within one of the pieces.
            pieces = [codes[i : i + PIECE] for i in range(0, max(1, len(codes) - WINDOW + 1), PIECE - WINDOW + 1)]
            kinds.setdefault((q, window < Q), []).extend((number, piece) for piece in pieces)
    return [_indexed(q, words, known) for (q, words), known in kinds.items()]


def _indexed(q: int, words: bool, known: list[tuple[int, np.ndarray]]) -> Items:
    codes = [c for _, c in known]
    window = np.minimum([len(c) for c in codes], WINDOW)
    grams = [np.unique(qgrams(c, q)) for c in codes]
    flat = np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[flat >> np.uint64(64 - FILTER_BITS)] = True
    item = np.repeat(np.arange(len(codes), dtype=np.int32), [len(g) for g in grams])[order]
    short = [] if words else [np.unique(qgrams(c, half(q))) for c in codes]
    return Items(q, words, [n for n, _ in known], codes, window, (EDIT_RATE * window).astype(int), flat[order], item, present, short)


def half(q: int) -> int:
    return (q + 1) // 2


def places_of(grams: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``wanted`` of q-grams that the sorted ``grams`` hold, where in ``grams``, and how often."""
    first = np.searchsorted(grams, wanted, "left")
    times = np.searchsorted(grams, wanted, "right") - first
    at = np.flatnonzero(times)
    return at, first[at], times[at]


def _expanded(at: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(at, times), np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())


def shared_qgrams(grams: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of ``grams`` that items share, and the items, a bounded number at a time.

    Neighbouring results overlap by more than a window.
    """
    likely = np.flatnonzero(items.present[grams >> np.uint64(64 - FILTER_BITS)])
    at, first, times = places_of(items.grams, grams[likely])
    at, total, start = likely[at], np.cumsum(times), 0
    while start < len(at):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + SHARED)))
        end = int(np.searchsorted(at, at[stop - 1] + 2 * WINDOW))
        where, entry = _expanded(at[start:end], first[start:end], times[start:end])
        yield where, items.item[entry]
        start = stop


def _joined(low: np.ndarray, high: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping ranges of one kind as a single range; both ends rise within a kind."""
    new = np.flatnonzero(np.r_[True, (low[1:] > high[:-1]) | (kind[1:] != kind[:-1])][: len(low)])
    return low[new], high[np.r_[new[1:] - 1, len(high) - 1][: len(new)]], kind[new]


def likely_places(codes: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """Item, begin and end of each part of the text with enough q-grams of an item, short ones included."""
    q, short = items.q, half(items.q)
    grams, needed, needed_short = qgrams(codes, short), items.needed(q), items.needed(short)
    for at, item in shared_qgrams(qgrams(codes, q), items):
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        last = np.arange(len(at)) + needed[item] - 1
        left = np.flatnonzero(last < len(at))
        left = left[item[last[left]] == item[left]]
        reach = items.window[item] + items.edits[item]
        left = left[at[last[left]] - at[left] <= reach[left] - q]
        # A match lies within its reach of its first and its last q-gram.
        low = np.maximum(at[last[left]] + q - reach[left], 0)
        low, high, found = _joined(low, np.minimum(at[left] + reach[left], len(grams)), item[left])
        for i in np.unique(found):
            mine = found == i
            begin, size = low[mine], np.maximum(high[mine] - low[mine], 0)
            places = spans(begin, size)
            held = np.append(0, np.cumsum(np.isin(grams[places], items.short_grams[i])))
            ends = np.repeat(np.cumsum(size), size)
            far = int(items.window[i] + items.edits[i])
            here = np.arange(len(places))
            start = places[held[np.minimum(here + far - short + 1, ends)] - held[here] >= needed_short[i]]
            for a, b, _ in zip(*_joined(start, start + far, np.zeros(len(start))), strict=True):
                yield int(i), int(a), int(b)


def candidates(text: np.ndarray, item: np.ndarray, q: int, window: int, edits: int) -> Iterator[tuple[int, np.ndarray]]:
    """First diagonal of a band, and the starts of the item's windows that share enough q-grams there.

    Bands start every ``k + 1`` diagonals and are twice as wide, so any ``k + 1``
    neighbouring diagonals lie within one of them.
    """
    grams = qgrams(item, q)
    by_hash = np.argsort(grams, kind="stable")
    at, entry = _expanded(*places_of(grams[by_hash], qgrams(text, q)))
    place = by_hash[entry]
    band = (at - place) // (edits + 1)
    # Each diagonal is in the band that starts at or before it, and in the one before that.
    place, band = np.tile(place, 2), np.r_[band, band - 1]
    order = np.lexsort((place, band))
    place, band = place[order], band[order]
    left = np.arange(len(place) - (window - q * (edits + 1)))
    right = left + window - q * (edits + 1)
    enough = (band[left] == band[right]) & (place[right] - place[left] <= window - q)
    left, right = left[enough], right[enough]
    for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(band[left])) + 1) if len(left) else []:
        low = np.maximum(place[right[part]] - (window - q), 0)
        high = np.minimum(place[left[part]], len(item) - window)
        # How many of the ranges from low to high hold each start.
        change = np.zeros(high.max() - low.min() + 2, int)
        np.add.at(change, low - low.min(), 1)
        np.add.at(change, high + 1 - low.min(), -1)
        yield int(band[left[part[0]]] * (edits + 1)), np.flatnonzero(np.cumsum(change)) + low.min()


def banded_edits(
    patterns: np.ndarray, text: np.ndarray, low: int | np.ndarray, high: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``patterns`` (rows of equal length, or a single one), the fewest edits that turn
    it into a part of ``text`` that starts at its ``low`` to ``high``, and where that part ends.

    The alignment stays on those diagonals, of which there are as many for every pattern.
    """
    patterns, low = np.atleast_2d(patterns), np.atleast_1d(low)
    length = patterns.shape[1]
    width = int(np.max(high - low)) + 1
    far = length + 1
    steps = np.arange(width)
    places = low[:, None] + steps
    before = max(0, -int(low.min()))
    after = max(0, int(low.max()) + width + length - len(text))
    padded = np.concatenate([np.zeros(before, text.dtype), text, np.zeros(after, text.dtype)])
    costs = np.where((places >= 0) & (places <= len(text)), 0, far)
    best = np.full_like(costs, far)
    for row in range(length):
        # A letter of the pattern is kept or exchanged, or else left out.
        best[:, :-1] = costs[:, 1:] + 1
        best[:, -1] = far
        np.minimum(best, costs + (padded[places + (before + row)] != patterns[:, row, None]), out=best)
        # Letters inserted in the text move right along the row.
        costs = np.minimum.accumulate(best - steps, axis=1) + steps
        costs[(places < -row - 1) | (places > len(text) - row - 1)] = far
    end = costs.argmin(axis=1)
    return costs[np.arange(len(costs)), end], low + length + end


def find_words(codes: np.ndarray, items: Items, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """As ``find_passages``, for items of a few letters: they count only as whole words."""

    def inside_word(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a > ord(" ")) & (a < UNSPACED) & (b > ord(" ")) & (b < UNSPACED)

    found = []
    for at, item in shared_qgrams(qgrams(codes, items.q), items):
        end = at + items.q
        whole = ~inside_word(np.where(at > 0, codes[at - 1], 0), codes[at]) & ~inside_word(codes[end - 1], codes[end])
        at, item = at[whole], item[whole]
        text = np.searchsorted(starts, at, "right") - 1
        places = pd.DataFrame({"text": text, "item": item, "at": at - starts[text]}).groupby(["text", "item"])["at"].agg(["min", "max"])
        found += [(t, items.number[i], a, b + items.q, 0) for (t, i), a, b in places.itertuples()]
    return found


def find_passages(codes: np.ndarray, indexes: list[Items], starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Matches in joined texts: text, item, first and last place within the text, and edits.

    ``starts`` holds where each text begins, and the end of the last.  A zero ends each text.  A text and
    an item can have several rows.
    """
    return [m for items in indexes for m in (find_words if items.words else find_windows)(codes, items, starts)]


def find_windows(codes: np.ndarray, items: Items, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """As ``find_passages``, for items of at least ``Q`` letters."""
    found = []
    for i, begin, end in likely_places(codes, items):
        for number in range(int(np.searchsorted(starts, begin, "right")) - 1, int(np.searchsorted(starts, min(end, int(starts[-1]))))):
            # Where the place reaches into several texts, each is looked at alone.
            first, last = max(begin, int(starts[number])), min(end, int(starts[number + 1]) - 1)
            match = compare(codes[first:last], items.codes[i], items.q, int(items.window[i]), int(items.edits[i])) if last > first else None
            if match:
                offset = first - int(starts[number])
                found.append((number, items.number[i], match[0] + offset, match[1] + offset, match[2]))
    return found


def compare(text: np.ndarray, item: np.ndarray, q: int, window: int, edits: int) -> tuple[int, int, int] | None:
    """Where the first window of ``item`` begins in ``text`` and the last one ends, and the edits of the best; or None."""
    found = []
    parts = [(0, len(text))]
    if len(text) >= window:
        hashes = [span_hashes(c, np.arange(len(c) - window + 1), np.full(len(c) - window + 1, window)) for c in (text, item)]
        same = np.flatnonzero(np.isin(*hashes))
        if len(same):
            first, last = int(same[0]), int(same[-1]) + window
            found.append((first, last, 0))
            # Windows between unchanged ones neither widen the passage nor have fewer edits.
            parts = [(0, min(len(text), first + window + edits)), (max(0, last - window - edits), len(text))]
    for begin, end in parts:
        for start in range(begin, max(begin + 1, end - window - edits), STRETCH):
            part = text[start : min(end, start + STRETCH + window + edits)]
            found += [(a + start, b + start, cost) for a, b, cost in aligned(part, item, q, window, edits)]
    return (min(f[0] for f in found), max(f[1] for f in found), min(f[2] for f in found)) if found else None


def aligned(text: np.ndarray, item: np.ndarray, q: int, window: int, edits: int) -> Iterator[tuple[int, int, int]]:
    """Begin, end and edits of the matches that the alignment confirms, many together."""
    found = [(windows, windows + diagonal) for diagonal, windows in candidates(text, item, q, window, edits)]
    if not found:
        return
    windows, low = (np.concatenate(part) for part in zip(*found, strict=True))
    # Repetitive items have equal windows, which need comparing with the same place of the text only once.
    content = span_hashes(item, windows, np.full(len(windows), window)) * MULTIPLIERS[0] + low.astype(np.uint64)
    _, different = np.unique(content, return_index=True)
    for part in range(0, len(different), ALIGNED):
        chosen = different[part : part + ALIGNED]
        patterns = item[windows[chosen][:, None] + np.arange(window)]
        cost, end = banded_edits(patterns, text, low[chosen], low[chosen] + 2 * edits + 1)
        end, cost = end[cost <= edits], cost[cost <= edits]
        if len(cost):
            yield max(0, int(end.min()) - window), int(end.max()), int(cost.min())


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item with a common passage.

    Columns: the document's id, ``item`` (its id), ``first`` and ``last`` (where the first and
    the last common window begin and end, counted in the letters, digits and single spaces of
    the text) and ``edits`` (of the best window).  Case, punctuation and white space do not
    matter.  Items under 120 letters are found as a whole, and those under 12 only where they are
    whole words.  Null and empty texts match nothing, repeated rows give one result, and other
    columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(-(-total // PASS_CHARS))
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, first long, last long, edits int"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).distinct().collect()
        indexes = index_items([(i, r["text"]) for i, r in enumerate(chosen)])
        if indexes:
            search = _search([r["item"] for r in chosen], docs.sparkSession.sparkContext.broadcast(indexes))
            found = found.unionByName(texts.mapInPandas(search, schema))
    return (
        found.groupBy(F.col("id").alias(id_col), "item")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("edits").alias("edits"))
    )


def _search(names: list, shared):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = shared.value
        for batch in batches:
            ids, rows, done = batch["id"].tolist(), [], 0
            for texts in slices(batch["text"].tolist()):
                codes = [letters_of(t) for t in texts]
                # A zero ends each text, so no q-gram of an item spans two.
                starts = np.cumsum([0, *(len(c) + 1 for c in codes)])
                joined = np.zeros(starts[-1], np.uint16)
                for c, s in zip(codes, starts, strict=False):
                    joined[s : s + len(c)] = c
                rows += [(ids[done + t], names[i], a, b, e) for t, i, a, b, e in find_passages(joined, indexes, starts)]
                done += len(texts)
            yield pd.DataFrame(rows, columns=["id", "item", "first", "last", "edits"])

    return search


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
