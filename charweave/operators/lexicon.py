"""Per-book name dictionary: clean entries, full names versus aliases, alias candidates.

A book's name list mixes full names (``Ada Stone``) and short names (``Ada``,
``Stone``).  A one-word entry is an *alias* when some longer entry of the same
book has it as one of its words; every other entry is a *full name*.  An alias
credits one of its *candidates*, the full names containing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.functions.text import is_name_word, name_words

BOOK = "book_id"


def clean_names(entries: DataFrame, name_col: str = "name") -> DataFrame:
    """``book_id, name`` entries -> one row per distinct ``(book_id, name)``.

    Names are trimmed, null and blank ones dropped, and inner runs of white
    space collapsed, so ``' Ada  Stone '`` and ``'Ada Stone'`` are one name.
    Case, accents and punctuation are kept.
    """
    words = name_words(F.col(name_col))
    return (
        entries.select(F.col(BOOK), words.alias("words"))
        .where(F.col("words").isNotNull())
        .select(BOOK, F.array_join("words", " ").alias("name"), "words")
        .dropDuplicates([BOOK, "name"])
    )


def classify_names(names: DataFrame) -> DataFrame:
    """Mark each distinct name as alias or full name.

    Written as an equi-join on ``(book_id, word)`` against the words of the
    multi-word names, rather than a containment test per pair of names.
    """
    multi_words = (
        names.where(F.size("words") > 1)
        .select(BOOK, F.explode(F.array_distinct("words")).alias("name"))
        .distinct()
        .withColumn("in_longer", F.lit(True))
    )
    return (
        names.join(multi_words, [BOOK, "name"], "left")
        .select(
            BOOK,
            "name",
            "words",
            F.size("words").alias("n_words"),
            (F.coalesce(F.col("in_longer"), F.lit(False)) & (F.size("words") == 1)).alias("is_alias"),
        )
    )


def _names_of_aliases(lexicon: DataFrame) -> DataFrame:
    """``book_id, alias, name``: every full name that has the alias as a word."""
    aliases = lexicon.where("is_alias").select(BOOK, F.col("name").alias("alias"))
    full_words = lexicon.where(~F.col("is_alias")).select(
        BOOK, "name", F.explode(F.array_distinct("words")).alias("alias")
    )
    return aliases.join(full_words, [BOOK, "alias"])


def alias_candidates(lexicon: DataFrame) -> DataFrame:
    """One row per alias: the sorted distinct full names having it as a word."""
    return (
        _names_of_aliases(lexicon)
        .groupBy(BOOK, "alias")
        .agg(F.array_sort(F.collect_set("name")).alias("candidates"))
        .withColumn("n_candidates", F.size("candidates"))
    )


def match_index(lexicon: DataFrame, every_word: bool = False) -> DataFrame:
    """Lookup table keyed by ``(book_id, first word)`` for the matcher.

    One row per matchable entry: full names of one to three words (``w2`` and
    ``w3`` are the following words, or null) and aliases.  ``prio`` orders the
    entries starting at one position: longest full name first, alias last.
    ``entity`` is the credited full name, known up front except for aliases
    with several candidates, of which only the number is kept: in a long list, thousands
    of names may share a word.  Entries with a word that no cleaned token can
    equal are left out, as they can never match, unless ``every_word`` is asked for.
    """
    can_match = (lambda word: F.lit(True)) if every_word else is_name_word
    full = lexicon.where(~F.col("is_alias") & (F.col("n_words") <= 3) & F.forall("words", can_match)).select(
        BOOK,
        F.col("words")[0].alias("first"),
        F.get("words", 1).alias("w2"),
        F.get("words", 2).alias("w3"),
        F.col("n_words").alias("len"),
        (F.lit(3) - F.col("n_words")).alias("prio"),
        F.lit("full").alias("kind"),
        F.col("name").alias("entity"),
        F.lit(0).alias("n_candidates"),
    )
    candidates = _names_of_aliases(lexicon).where(can_match(F.col("alias"))).groupBy(BOOK, "alias")
    alias = candidates.agg(F.count(F.lit(1)).cast("int").alias("n_candidates"), F.min("name").alias("name")).select(
        BOOK,
        F.col("alias").alias("first"),
        F.lit(None).cast("string").alias("w2"),
        F.lit(None).cast("string").alias("w3"),
        F.lit(1).alias("len"),
        F.lit(3).alias("prio"),
        F.lit("alias").alias("kind"),
        F.when(F.col("n_candidates") == 1, F.col("name")).alias("entity"),
        "n_candidates",
    )
    return full.unionByName(alias)


def dictionary_report(entries: DataFrame) -> DataFrame:
    """Per book: raw entries, blank ones, distinct names, full names, aliases,
    ambiguous aliases and full names that can never match whole."""
    raw = entries.groupBy(BOOK).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(name_words(F.col("name")).isNull(), 1)).alias("blank"),
    )
    lex = classify_names(clean_names(entries))
    counts = lex.groupBy(BOOK).agg(
        F.count(F.lit(1)).alias("names"),
        F.count(F.when(~F.col("is_alias"), 1)).alias("full_names"),
        F.count(F.when(F.col("is_alias"), 1)).alias("aliases"),
        F.count(
            F.when(
                ~F.col("is_alias") & ((F.col("n_words") >= 4) | ~F.forall("words", is_name_word)),
                1,
            )
        ).alias("unmatchable"),
    )
    ambiguous = (
        alias_candidates(lex).where(F.col("n_candidates") >= 2).groupBy(BOOK).agg(F.count(F.lit(1)).alias("ambiguous"))
    )
    return (
        raw.join(counts, BOOK, "left")
        .join(ambiguous, BOOK, "left")
        .select(
            BOOK,
            "raw",
            "blank",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["names", "full_names", "aliases"]],
            F.coalesce(F.col("ambiguous"), F.lit(0)).cast("long").alias("ambiguous"),
            F.coalesce(F.col("unmatchable"), F.lit(0)).cast("long").alias("unmatchable"),
        )
    )
