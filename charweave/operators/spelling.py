"""Find misspelt words: spellings within one or two edits of a known word.

A word with ``k`` allowed edits is cut into ``k + 1`` segments.  An edit can change only one
of them, so a spelling within ``k`` edits holds some segment unchanged.  The first segment ``i``
(from 0) up to which there are at most ``i`` edits has exactly ``i`` before it, none in it and at most
``k - i`` after it, which leaves few places where it can be: ``k + 1`` to five for each length.
Segments are joined by equality and the edits counted only for what they find.
The number of segments a spelling is looked up with does not depend on its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small

MAX_EDITS = 2
# A word of so many characters may have an edit.
CHARACTERS_PER_EDIT = 3


def allowed_edits(length: Column) -> Column:
    return F.least(F.lit(MAX_EDITS), F.floor(length / CHARACTERS_PER_EDIT).cast("int"))


def _segment(length: Column, part: Column) -> tuple[Column, Column]:
    """Where a segment of a word of this length begins, counted from 0, and its size."""
    parts = allowed_edits(length) + 1
    begin, end = (F.floor(p * length / parts).cast("int") for p in (part, part + 1))
    return begin, end - begin


def _probes(spellings: DataFrame, group: str) -> DataFrame:
    """``group, spelling, length, part, segment``: what a spelling shares with the words of each length that it can mean."""
    own = F.length("spelling")
    lengths = F.sequence(F.greatest(own - MAX_EDITS, F.lit(CHARACTERS_PER_EDIT)), own + MAX_EDITS)
    probes = spellings.select(group, "spelling").distinct().where(own >= CHARACTERS_PER_EDIT - 1)
    probes = probes.select("*", F.explode(lengths).alias("length")).where(F.abs(own - F.col("length")) <= allowed_edits(F.col("length")))
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), allowed_edits(F.col("length")))).alias("part"))
    # Places that the edits before and after the segment can have moved it by.
    after, longer = allowed_edits(F.col("length")) - F.col("part"), own - F.col("length")
    first, last = F.greatest(-F.col("part"), longer - after), F.least(F.col("part"), longer + after)
    probes = probes.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("shift"))
    begin, count = _segment(F.col("length"), F.col("part"))
    place = begin + F.col("shift")
    return probes.where((place >= 0) & (place + count <= own)).select(
        group, "spelling", "length", "part", F.substring(F.col("spelling"), place + 1, count).alias("segment")
    )


def likely_words(spellings: DataFrame, words: DataFrame, group: str = "book_id") -> DataFrame:
    """``group, spelling, word, edits``: the words of the same group that the fewest edits turn into a spelling.

    At most two edits count, and at most a third of the word's length.  Ties each give a row.  A spelling
    that is a word itself belongs to no other, so leave such spellings out.
    """
    size = F.length("word")
    parts = words.select(group, "word", size.cast("int").alias("length")).where(size >= CHARACTERS_PER_EDIT).distinct()
    parts = parts.select("*", F.explode(F.sequence(F.lit(0), allowed_edits(F.col("length")))).alias("part"))
    begin, count = _segment(F.col("length"), F.col("part"))
    parts = parts.select(group, "word", "length", "part", F.substring(F.col("word"), begin + 1, count).alias("segment"))

    found = _probes(spellings, group).join(broadcast_if_small(parts), [group, "length", "part", "segment"]).select(group, "spelling", "word")
    near = found.withColumn("edits", F.levenshtein("spelling", "word", MAX_EDITS)).where(F.col("edits").between(0, allowed_edits(F.length("word"))))
    best = near.groupBy(group, "spelling").agg(F.min("edits").alias("edits"), F.collect_set(F.struct("edits", "word")).alias("found"))
    fitting = F.filter("found", lambda f: f["edits"] == F.col("edits"))
    return best.select(group, "spelling", F.explode(fitting).alias("f"), "edits").select(group, "spelling", "f.word", "edits")
