"""Find who is mentioned in each paragraph.

Scanning a paragraph left to right, the longest full name of one to three
consecutive tokens starting at the current position matches and the scan jumps
past it; otherwise an alias at that position is a hit and the scan moves on by
one token.  An alias with one candidate credits it.  An alias with several
candidates is settled after the scan: it credits the single candidate that is
otherwise credited in the paragraph, or nothing when none or several are.

Plan, chosen so that the text itself is never shuffled:

1. Per text row (narrow): tokenise, ``posexplode``, keep the tokens that begin an
   entry of any book, and look the one to three words from there on up in the
   dictionary index by equality, so that a token costs the same however many names
   begin with it.  The index is broadcast after a size check; beyond the limit the
   phrases go through a shuffle join.
2. Only the resulting *hits* are shuffled, grouped by paragraph.  Collecting
   them as a set also removes the hits of repeated copies of a line.
3. Per paragraph, a fold over the hits sorted by (position, priority) applies
   the greedy scan; an alias is settled by looking for its word in the names
   credited in the paragraph, so hits need not carry their candidates.

A paragraph's hits are bounded by its length, so no group grows with the
corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charweave.functions.text import match_tokens, tokens
from charweave.operators.lexicon import classify_names, clean_names, match_index
from charweave.session import broadcast_limit, cut_lineage, estimated_bytes, spread_rows

PARAGRAPH = ["line_id", "book_id"]


def build_index(entries: DataFrame, every_word: bool = False) -> DataFrame:
    """Dictionary index from raw ``book_id, name`` entries."""
    return match_index(classify_names(clean_names(entries)), every_word)


def token_table(lines: DataFrame) -> DataFrame:
    """``line_id, book_id, text`` -> one row per token with its 0-based position."""
    return lines.select(*PARAGRAPH, F.posexplode(tokens(F.col("text"))).alias("pos", "token"))


def find_hits(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Every dictionary entry that matches at some token position.

    Rows of repeated line copies give repeated hits; :func:`accept_hits`
    removes them.  Where ``lines`` has an array ``corrected``, its tokens replace the text's.
    """
    found = match_tokens(F.col("text"))
    pieces = F.coalesce("corrected", found) if "corrected" in lines.columns else found
    # Each token row carries only the two tokens after it, so a row's size does
    # not grow with the length of its line.
    toks = F.col("toks")
    windows = F.arrays_zip(
        toks.alias("token"), F.slice(toks, 2, F.size(toks)).alias("next1"), F.slice(toks, 3, F.size(toks)).alias("next2")
    )
    exploded = (
        spread_rows(lines.select(*PARAGRAPH, "text", *({"corrected"} & {*lines.columns})), "line_id")
        .select(*PARAGRAPH, pieces.alias("toks"))
        .select(*PARAGRAPH, F.posexplode(windows).alias("pos", "t"))
        .select(*PARAGRAPH, "pos", "t.token", "t.next1", "t.next2")
    )
    # A full name is credited as it stands, so it is kept once.
    probe = index.select(
        "book_id", F.concat_ws(" ", "first", "w2", "w3").alias("phrase"), "prio", "kind", F.when(F.col("kind") != "full", F.col("entity")).alias("owner"), "n_candidates"
    )
    if estimated_bytes(probe) <= broadcast_limit(lines.sparkSession):
        probe = F.broadcast(probe)
    # Without a following token the longer phrases are null, which equals no entry.
    two = F.concat("token", F.lit(" "), "next1")
    phrases = F.array(F.col("token"), two, F.concat(two, F.lit(" "), "next2"))
    begun = _that_begin_entries(exploded, index.select(F.col("first").alias("token")))
    joined = begun.select(*PARAGRAPH, "pos", F.posexplode(phrases).alias("more", "phrase")).where("phrase is not null").join(probe, ["book_id", "phrase"])
    return joined.select(
        *PARAGRAPH,
        F.struct(
            F.col("pos"),
            F.col("prio"),
            (F.col("more") + 1).alias("len"),
            F.col("kind"),
            F.substring_index("phrase", " ", 1).alias("word"),
            F.when(F.col("kind") == "full", F.col("phrase")).otherwise(F.col("owner")).alias("entity"),
            F.col("n_candidates"),
        ).alias("hit"),
    )


def _that_begin_entries(found: DataFrame, index: DataFrame) -> DataFrame:
    """Tokens that are the first word of an entry of any book, without moving the others.

    The different first words of all lists are far fewer than the entries; if even they are
    too many to broadcast, all tokens are kept.
    """
    words = index.select("token").distinct()
    if estimated_bytes(words) > broadcast_limit(found.sparkSession):
        return found
    return found.join(F.broadcast(words), "token", "left_semi")


# Hits that can overlap a later one: at most three entries match at each of the three positions before its end.
OVERLAPPING = 9
# So few hits are scanned as one run, which takes less than finding the runs.
ONE_RUN = 64


def _run_starts(hits: Column) -> Column:
    """Places in ``hits`` (sorted by position) from which they can be scanned apart: no earlier hit reaches into these."""

    def free(i: Column) -> Column:
        near = F.slice(hits, F.greatest(i - OVERLAPPING, F.lit(0)) + 1, F.least(i, F.lit(OVERLAPPING)))
        return ~F.exists(near, lambda h: h["pos"] + h["len"] > F.get(hits, i)["pos"])

    places = F.sequence(F.lit(0), F.size(hits) - 1)
    return F.when(F.size(hits) <= ONE_RUN, F.array(F.lit(0))).otherwise(F.filter(places, free))


def _greedy_scan(hits: Column, starts: Column) -> Column:
    """Keep the hits a left-to-right scan accepts; ``hits`` sorted by (pos, prio).

    Every run of overlapping hits is scanned by itself, so a long line costs no more per
    hit than a short one.
    """

    def step(state: Column, h: Column) -> Column:
        return F.when(
            h["pos"] >= state["next_free"],
            F.struct((h["pos"] + h["len"]).alias("next_free"), F.concat(state["kept"], F.array(h)).alias("kept")),
        ).otherwise(state)

    def scan(start: Column, j: Column) -> Column:
        run = F.slice(hits, start + 1, F.coalesce(F.get(starts, j + 1), F.size(hits)) - start)
        empty = F.struct(F.lit(0).alias("next_free"), F.slice(hits, 1, 0).alias("kept"))
        return F.aggregate(run, empty, step, lambda state: state["kept"])

    return F.flatten(F.transform(starts, scan))


def accept_hits(hits: DataFrame) -> DataFrame:
    """Apply the scan and alias settlement; one row per accepted hit.

    Columns: ``line_id, book_id, pos, len, kind ('full'|'alias'), word,
    entity (null when unsettled), n_candidates, present`` where ``present`` is,
    for an alias with several candidates, how many of them are otherwise
    credited in the paragraph.
    """
    per_paragraph = hits.groupBy(*PARAGRAPH).agg(F.sort_array(F.collect_set("hit")).alias("hits"))
    runs = per_paragraph.withColumn("starts", _run_starts(F.col("hits")))
    scanned = runs.select(*PARAGRAPH, _greedy_scan(F.col("hits"), F.col("starts")).alias("kept"))
    with_present = scanned.withColumn(
        "credited",
        F.array_distinct(F.transform(F.filter("kept", lambda h: h["entity"].isNotNull()), lambda h: h["entity"])),
    )

    def settle(h):
        # The candidates of an alias are the full names that have it as a word.
        word = F.concat(F.lit(" "), h["word"], F.lit(" "))
        present = F.filter("credited", lambda name: F.concat(F.lit(" "), name, F.lit(" ")).contains(word))
        ambiguous = (h["kind"] == "alias") & (h["n_candidates"] > 1)
        return F.struct(
            h["pos"].alias("pos"),
            h["len"].alias("len"),
            h["kind"].alias("kind"),
            h["word"].alias("word"),
            F.when(ambiguous & (F.size(present) == 1), present[0]).otherwise(h["entity"]).alias("entity"),
            h["n_candidates"].alias("n_candidates"),
            F.when(ambiguous, F.size(present)).alias("present"),
        )

    return with_present.select(*PARAGRAPH, F.explode(F.transform("kept", settle)).alias("m")).select(
        *PARAGRAPH, "m.*"
    )


def find_matches(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """``text_lines``-like rows and raw name entries -> accepted matches.

    The dictionary index is materialised once, so measuring it for the
    broadcast decision and probing it do not build it twice.
    """
    # Corrected tokens may be any word of a name.
    return accept_hits(find_hits(lines, cut_lineage(build_index(entries, "corrected" in lines.columns))))


def mention_counts(matches: DataFrame) -> DataFrame:
    """Accepted matches -> ``line_id, book_id, entity, n``; uncredited hits and
    paragraphs without any credit give no row."""
    return (
        matches.where(F.col("entity").isNotNull())
        .groupBy(*PARAGRAPH, "entity")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def full_name_matches(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("kind") == "full").select("line_id", "pos", "len", "entity")


def unique_alias_matches(matches: DataFrame) -> DataFrame:
    return matches.where((F.col("kind") == "alias") & (F.col("n_candidates") == 1)).select(
        "line_id", "pos", F.col("word").alias("alias"), "entity"
    )


def settled_ambiguous_aliases(matches: DataFrame) -> DataFrame:
    return matches.where(
        (F.col("kind") == "alias") & (F.col("n_candidates") > 1) & F.col("entity").isNotNull()
    ).select("line_id", "pos", F.col("word").alias("alias"), "entity")


def unsettled_aliases(matches: DataFrame) -> DataFrame:
    return matches.where(
        (F.col("kind") == "alias") & (F.col("n_candidates") > 1) & F.col("entity").isNull()
    ).select("line_id", "pos", F.col("word").alias("alias"), "present")
