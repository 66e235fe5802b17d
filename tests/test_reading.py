"""Reports on books, compared with results written by hand."""

import datetime as dt
import random
import re

import pytest

from charweave.operators.components import connected_components
from charweave.operators.matching import find_matches
from charweave.plans import books, maintenance
from charweave.session import BROADCAST_BYTES_CONF
from charweave.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# Made-up names and passages: line, book, file, minutes, text.
NAMES = [(1, "Ada Stone"), (1, "Bob Stone"), (1, "Ada"), (1, "Bob"), (1, "Stone"), (1, "Pip"), (1, "Old Man Of Wye"), (1, " "), (2, "Kim")]
LINES = [
    (1, 1, "f1", 0, "The Ada met Pip"),
    (2, 1, "f1", 1, "Stone and Pip left for Upper Marl"),
    (3, 1, "f2", 2, "Stone slept"),
    (4, 1, "f2", 3, "Bob and Ada met Pip, 12 Marl. the end"),
    (5, 1, "f2", 1, "Stone again"),
    (5, 1, "f2", 1, "Stone again"),
    (6, 2, "f3", 5, None),
    (7, 9, "f4", 6, "Upper Marl and Upper Marl"),
    (8, 2, "f3", 7, " \t"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("books"))
    lines = [(i, b, f, i, t, T0 + dt.timedelta(minutes=m)) for i, b, f, m, t in LINES]
    names = [(i, b, n, T0) for i, (b, n) in enumerate(NAMES)]
    shelves = [(1, "One", "en", "east", T0), (2, "Two", "en", "west", T0)]
    for name, rows in (("text_lines", lines), ("name_entries", names), ("books", shelves)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_line_reports(spark, data):
    assert _rows(books.chapter_mentions(spark, data).where("entity = 'Pip'")) == [(1, "f1", "Pip", 2, 1), (1, "f2", "Pip", 1, 4)]
    days = books.daily_mentions(spark, data).where("entity = 'Pip'").collect()
    assert [(r["day"], r["mentions"], r["paragraphs"]) for r in days] == [(T0.date(), 3, 3)]
    density = {r["book_id"]: (r["paragraphs"], r["with_mentions"], r["words"], r["mentions"]) for r in books.mention_density_by_book(spark, data).collect()}
    assert density == {1: (5, 3, 4 + 7 + 2 + 9 + 2, 6), 2: (1, 0, 0, 0), 9: (1, 0, 5, 0)}
    report = books.dictionary_report(spark, data).where("book_id = 1").first()
    assert tuple(report)[1:] == (8, 1, 7, 4, 3, 1, 1)


def test_load_checks(spark, data):
    status = {r["line_id"]: (r["status"], r["copies"]) for r in maintenance.quarantine_text_lines(spark, data).collect()}
    assert status == {1: ("ok", 1), 2: ("ok", 1), 3: ("ok", 1), 4: ("ok", 1), 5: ("ok", 2), 6: ("null_text", 1), 7: ("unknown_book", 1), 8: ("blank_text", 1)}
    # Small blocks, so that earlier blocks matter.
    for block in (1, 2, 100):
        late = _rows(maintenance.late_lines(spark, data, block=block).select("line_id", "lag_seconds"))
        assert late == [(5, 120)]


def test_late_lines_with_sparse_ids(spark, tmp_path):
    # Every id is far from the next; minutes say when a line was loaded.
    minutes = [0, 9, 3, 4, 12, 11, 13, 1]
    rows = [(i * 10**15 - 3 * 10**15, 1, "f", i, "x", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows + rows[2:4], SCHEMAS["text_lines"]).write.parquet(f"{tmp_path}/text_lines.parquet")
    want = sorted((rows[i][0], 60 * (max(minutes[:i]) - m)) for i, m in enumerate(minutes) if i and m < max(minutes[:i]))
    for block in (1, 3, 100):
        found = maintenance.late_lines(spark, str(tmp_path), block=block).select("line_id", "lag_seconds")
        assert sorted(map(tuple, found.collect())) == want


def test_estimates_are_close_to_exact_counts(spark, data):
    exact = {(r["book_id"], r["entity"]): r["mentions"] for r in books.book_mention_totals(spark, data).collect()}
    top = books.approx_top_characters(spark, data).collect()
    assert {(r["book_id"], r["entity"]): r["estimate"] for r in top} == exact
    assert _rows(books.approx_distinct_characters(spark, data)) == [("east", 3)]


def test_large_name_lists_move_only_tokens_that_begin_an_entry(spark, data, capsys):
    lines = spark.read.parquet(data + "/text_lines.parquet")
    entries = spark.read.parquet(data + "/name_entries.parquet")
    want = _rows(find_matches(lines, entries))
    # Above the size of the first words, below that of the whole list.
    spark.conf.set(BROADCAST_BYTES_CONF, "300")
    try:
        found = find_matches(lines, entries)
        found.explain()
        plan = capsys.readouterr().out
        assert _rows(found) == want and "LeftSemi" in plan
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 200)] + [(300, 301), (301, 301), (301, 300), (500, 500), (400, None)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 201)} | {301: 300}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
