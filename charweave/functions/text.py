"""Tokenising and name-splitting expressions (all JVM-side, no Python UDF).

Text is cut into pieces on runs of white space and the five characters
``. , " ? !``; every other character that is not an ASCII letter or a hyphen is
then deleted from its piece.  A piece emptied that way keeps its position, so
``Ada 42 Stone`` has three pieces and ``Ada`` and ``Stone`` are not adjacent.
A leading separator yields an empty first piece; trailing separators yield
none, and empty or blank text yields no pieces at all.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Piece separators: white space (space, tab, newline, vertical tab, form feed,
# carriage return) and the characters . , " ? !
SEPARATORS = ' \t\n\x0b\f\r.,"?!'
# Java looks a character up in a table if its class lists single characters, which is
# ten times as fast as ranges or \\s.  Possessive runs (++) save it from stepping back.
SEPARATOR_RUN = f"[{SEPARATORS}]++"
WHITE_SPACE_RUN = r"\s+"


def _without_end(text: Column) -> Column:
    return F.rtrim(text, F.lit(SEPARATORS))


def _unless_blank(text: Column, pieces: Column) -> Column:
    return F.when(text.isNull() | (_without_end(text) == ""), F.array().cast("array<string>")).otherwise(pieces)


def raw_pieces(text: Column) -> Column:
    """Pieces of ``text`` before cleaning; empty array for null, empty or blank text."""
    return _unless_blank(text, F.split(_without_end(text), SEPARATOR_RUN, -1))


# Marks a piece that cleaning empties; it cannot equal a dictionary word.
EMPTIED = "\u0001"
KEPT = ascii_letters + r"\-" + SEPARATORS
# A whole piece of characters that cleaning deletes (neither a name character nor
# a separator), preceded and followed by a separator or an end of the text.
DELETED_PIECE = f"(?<![^{SEPARATORS}])[^{KEPT}]++(?![^{SEPARATORS}])"
# Deleted characters other than the marker.
DELETED_UNMARKED = f"[^{KEPT}{EMPTIED}]++"


def _cleaned(text: Column) -> Column:
    """``text`` without deleted characters and separators at its end, emptied pieces marked.

    Cleans the whole text with two regular expressions before splitting, rather
    than each piece after it: pieces made only of deleted characters are first
    replaced by the marker (so they keep their position), then every other
    deleted character is removed.
    """
    # A marker already in the text is an ordinary deleted character.
    unmarked = F.replace(text, F.lit(EMPTIED), F.lit("#"))
    marked = F.regexp_replace(unmarked, DELETED_PIECE, EMPTIED)
    return _without_end(F.regexp_replace(marked, DELETED_UNMARKED, ""))


def match_tokens(text: Column) -> Column:
    """Cleaned tokens of ``text`` in order, a piece emptied by cleaning given as
    :data:`EMPTIED`."""
    # Every piece leaves a token, so the text itself tells whether there are any.
    return _unless_blank(text, F.split(_cleaned(text), SEPARATOR_RUN, -1))


def tokens(text: Column) -> Column:
    """Cleaned tokens of ``text`` in order, emptied pieces kept in place as ''."""
    spaced = F.regexp_replace(_cleaned(text), SEPARATOR_RUN, " ")
    return _unless_blank(text, F.split(F.replace(spaced, F.lit(EMPTIED), F.lit("")), " ", -1))


def name_words(name: Column) -> Column:
    """Words of a name entry: trimmed, split on runs of white space."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+\z", "")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN, -1)
    )


def is_name_word(word: Column) -> Column:
    """True when a dictionary word can equal a cleaned token."""
    return word.rlike(r"^[A-Za-z-]+\z")
