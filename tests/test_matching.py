import random
import re

from pyspark.sql import functions as F

from charweave.functions.text import match_tokens, tokens
from charweave.operators import lexicon as LX
from charweave.operators import matching as M
from tests import models

LINES = "line_id long, book_id long, text string"
ENTRIES = "book_id long, name string"


def _mentions(spark, lines, entries):
    lines_df = spark.createDataFrame(lines, LINES)
    entries_df = spark.createDataFrame(entries, ENTRIES)
    rows = M.mention_counts(M.find_matches(lines_df, entries_df)).collect()
    return {(r.line_id, r.entity): r.n for r in rows}


def test_tokens_follow_the_examples(spark):
    texts = ["Ada's Ben", "Ada;Ben", "Ada--Ben", "x 42 y", ", lead", "trail. ,", "", "   ", None, "a\x0bb"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(tokens(F.col("t")).alias("k")).collect()
    assert [r.k for r in got] == [models.tokens(t) for t in texts]
    assert got[0].k == ["Adas", "Ben"]
    assert got[1].k == ["AdaBen"]
    assert got[2].k == ["Ada--Ben"]
    assert got[3].k == ["x", "", "y"]
    assert got[4].k == ["", "lead"]
    assert got[5].k == ["trail"]
    assert got[6].k == [] and got[7].k == [] and got[8].k == []
    assert got[9].k == ["a", "b"]


def test_tokens_of_random_text_match_the_model(spark):
    rng = random.Random(1)
    alphabet = ["Ada", "b", "-", " ", "  ", ".", ",", '"', "?", "!", "\t", "\r", "\x0b", "4", "'", ";", "é", "\x01", "…", "#"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tokens(F.col("t")).alias("k")).collect()
    assert {r.t: r.k for r in got} == {t: models.tokens(t) for t in texts}


def test_a_text_is_cleaned_once_for_its_tokens(spark):
    # Cleaning is most of the work on a text, so no expression may repeat it.
    for found, passes in ((tokens(F.col("t")), 3), (match_tokens(F.col("t")), 2)):
        plan = spark.range(1).selectExpr("cast(id as string) t").select(found.alias("k"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("regexp_replace(") == passes, plan


def test_classification_and_candidates(spark):
    entries = [
        (1, "Ada Stone"), (1, " Ada  Stone "), (1, "Ada"), (1, "Stone"), (1, "Ben Stone"), (1, "Pip"),
        (1, None), (1, "   "), (1, "Captain Ada Lee Moor"), (2, "Stone"),
    ]
    lex = LX.classify_names(LX.clean_names(spark.createDataFrame(entries, ENTRIES)))
    kinds = {(r.book_id, r.name): r.is_alias for r in lex.collect()}
    assert kinds == {
        (1, "Ada Stone"): False, (1, "Ada"): True, (1, "Stone"): True, (1, "Ben Stone"): False,
        (1, "Pip"): False, (1, "Captain Ada Lee Moor"): False, (2, "Stone"): False,
    }
    cands = {(r.book_id, r.alias): r.candidates for r in LX.alias_candidates(lex).collect()}
    assert cands == {(1, "Ada"): ["Ada Stone", "Captain Ada Lee Moor"], (1, "Stone"): ["Ada Stone", "Ben Stone"]}


def test_greedy_longest_leftmost(spark):
    entries = [(1, "Ada Stone"), (1, "Stone Bridge"), (1, "Bridge Gate")]
    lines = [(10, 1, "Ada Stone Bridge Gate"), (11, 1, "Ada 42 Stone"), (12, 1, "Ada. Stone")]
    got = _mentions(spark, lines, entries)
    assert got == {(10, "Ada Stone"): 1, (10, "Bridge Gate"): 1, (12, "Ada Stone"): 1}


def test_ambiguous_alias_settles_on_evidence_anywhere(spark):
    entries = [(1, "Ada Stone"), (1, "Ben Stone"), (1, "Stone"), (1, "Ben"), (1, "Ada")]
    lines = [
        (1, 1, "Stone met Ben Stone."),      # evidence after the alias
        (2, 1, "Ada Stone saw Stone"),       # evidence before
        (3, 1, "Stone alone"),               # no candidate present: dropped
        (4, 1, "Ada Stone and Ben Stone. Stone"),  # two present: dropped
        (5, 1, "Ben then Stone and Stone"),  # unique alias is evidence; both occurrences count
    ]
    got = _mentions(spark, lines, entries)
    assert got == {
        (1, "Ben Stone"): 2, (2, "Ada Stone"): 2, (4, "Ada Stone"): 1, (4, "Ben Stone"): 1, (5, "Ben Stone"): 3,
    }


def test_copies_of_a_line_count_once(spark):
    entries = [(1, "Pip"), (1, "Ada")]
    lines = [(1, 1, "Pip and Ada"), (1, 1, "Pip and Ada"), (2, 1, "Pip and Ada"), (3, 9, "Pip"), (4, 1, None)]
    got = _mentions(spark, lines, entries)
    assert got == {(1, "Pip"): 1, (1, "Ada"): 1, (2, "Pip"): 1, (2, "Ada"): 1}


def test_random_paragraphs_match_the_model(spark):
    rng = random.Random(7)
    vocab = ["Ada", "Stone", "Ben", "Lee", "Gate", "the", "42", "Ada's", ".", ","]
    books = {
        1: ["Ada Stone", "Ben Stone", "Stone", "Ada", "Ben Lee Gate", "Lee", "Gate", "Ada Lee"],
        2: ["Stone Gate", "Gate Ada", "Ada Gate Ben", "Ben", "the Stone", "Ben Ada Lee Stone", "Stone"],
    }
    entries = [(b, n) for b, names in books.items() for n in names]
    lines, expected = [], {}
    for line_id in range(400):
        book = 1 + line_id % 2
        text = " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 14)))
        lines.append((line_id, book, text))
        for e, n in models.mentions(text, books[book]).items():
            expected[(line_id, e)] = n
    assert _mentions(spark, lines, entries) == expected


def test_hits_do_not_grow_with_the_names_that_share_a_word(spark):
    entries = [(1, f"N{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]} Stone") for i in range(500)] + [(1, "Stone")]
    lines = spark.createDataFrame([(1, 1, "Naab Stone met Stone"), (2, 1, "Stone"), (3, 1, "Naaa Stone, Naab Stone, Stone")], LINES)
    entries = spark.createDataFrame(entries, ENTRIES)
    hits = M.find_hits(lines, M.build_index(entries)).select(F.length(F.to_json("hit")).alias("size")).collect()
    assert max(r.size for r in hits) < 200
    found = {r.line_id: (r.entity, r.n_candidates, r.present) for r in M.find_matches(lines, entries).where("kind = 'alias'").collect()}
    assert found == {1: ("Naab Stone", 500, 1), 2: (None, 500, 0), 3: (None, 500, 2)}


def test_tokens_are_looked_up_as_whole_phrases(spark, capsys):
    # Comparing every name that begins with a word would take longer with each further name.
    entries = spark.createDataFrame([(1, "Ada Stone"), (1, "Ada Mary Stone"), (1, "Ada")], ENTRIES)
    lines = spark.createDataFrame([(1, 1, "Ada Stone, Ada Mary Stone, Ada Mary")], LINES)
    hits = M.find_hits(lines, M.build_index(entries))
    found = sorted((r.hit.pos, r.hit.len, r.hit.kind, r.hit.word, r.hit.entity) for r in hits.collect())
    aliases = [(pos, 1, "alias", "Ada", None) for pos in (0, 2, 5)]
    assert found == sorted([*aliases, (0, 2, "full", "Ada", "Ada Stone"), (2, 3, "full", "Ada", "Ada Mary Stone")])
    hits.explain()
    assert "[book_id, phrase]" in re.sub(r"#\d+L?", "", capsys.readouterr().out)


def test_long_lines_of_hits_equal_plain_python(spark):
    names = ["Ada Stone", "Stone Ada Ben", "Ada", "Ben", "Ben Ada"]
    rng = random.Random(5)
    text = " ".join(rng.choice(["Ada", "Ben", "Stone"]) for _ in range(3 * M.ONE_RUN))
    assert _mentions(spark, [(1, 1, text)], [(1, n) for n in names]) == {(1, e): n for e, n in models.mentions(text, names).items()}
