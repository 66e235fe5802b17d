import os
import tempfile

import pytest
from pyspark.sql import functions as F

from charweave.sources import lines as LN

EDGE_LIST = "array<struct<id:string,weight:double>>"


def _fresh(scratch_dir, name):
    return os.path.join(tempfile.mkdtemp(dir=scratch_dir), name)


def test_mention_lines_parse_and_quarantine(spark):
    rows = [
        (1, 7, "Ada Stone,2;Pip,1;\t"),
        (2, 7, "Ada,1; Ada,2;  Ben,3"),      # repeated name adds
        (3, 7, ""),                          # empty: no row, not quarantined
        (4, 7, "Ada,1;Pip"),                 # item without a count
        (5, 7, "Ada,x;"),                    # non-numeric count
        (6, 7, "Ada, Lee,4;"),               # split at the last comma
        (7, 7, "Ada,-1;"),                   # negative count
    ]
    df = spark.createDataFrame(rows, "rec_id long, book_id long, line string")
    good, bad = LN.parse_mention_lines(df, ["rec_id", "book_id"])
    assert sorted((r.rec_id, r.entity, r.n) for r in good.collect()) == [
        (1, "Ada Stone", 2), (1, "Pip", 1), (2, "Ada", 3), (2, "Ben", 3), (6, "Ada, Lee", 4),
    ]
    assert sorted(r.rec_id for r in bad.collect()) == [4, 5, 7]


def test_mention_lines_round_trip(spark, scratch_dir):
    rows = [(1, "Ada Stone", 2), (1, "Pip", 1), (2, "Zoë", 5)]
    df = spark.createDataFrame(rows, "line_id long, entity string, n long")
    path = _fresh(scratch_dir, "mentions")
    LN.write_mention_lines(df, path)
    back, bad = LN.read_mention_lines(spark, path)
    assert sorted(tuple(r) for r in back.select("line_id", "entity", "n").collect()) == sorted(rows)
    assert bad.count() == 0
    with pytest.raises(Exception):
        LN.write_mention_lines(spark.createDataFrame([(1, "A;B", 1)], df.schema), _fresh(scratch_dir, "bad"))


def test_pair_lines_round_trip(spark, scratch_dir):
    rows = [(1, "Ada", "Pip Lee", 4), (1, "Pip Lee", "Ada", 4), (2, "X", "Y", 10)]
    df = spark.createDataFrame(rows, "book_id long, src string, dst string, cnt long")
    path = _fresh(scratch_dir, "pairs")
    LN.write_pair_lines(df, path)
    back = LN.read_pair_lines(spark, path).select("book_id", "src", "dst", "cnt")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with pytest.raises(Exception):
        LN.write_pair_lines(spark.createDataFrame([(1, "A,B", "C", 2)], df.schema), _fresh(scratch_dir, "bad"))


def test_adjacency_lines_validation(spark):
    rows = [
        (1, "Pip\t[A,0.2500000000000000|B,0.7500000000000000]"),
        (2, "Ada   [Pip,6.25E-4|Zoë,.5]"),
        (3, "   "),
        (4, "Pip\t[A,0.25"),
        (5, "Pip\t[A,0.25|B]"),
        (6, "Pip\t[A,abc]"),
        (7, "Solo\t[]"),
    ]
    df = spark.createDataFrame(rows, "rec_id long, line string")
    parsed = {r.rec_id: r for r in LN.parse_adjacency_lines(df, ["rec_id"]).collect()}
    assert {k: r.reason for k, r in parsed.items()} == {
        1: None, 2: None, 3: "empty", 4: "no_bracket", 5: "bad_item", 6: "bad_item", 7: None,
    }
    assert parsed[2].src == "Ada"
    assert [(i.id, i.weight) for i in parsed[2]["items"]] == [("Pip", 6.25e-4), ("Zoë", 0.5)]
    assert parsed[7]["items"] == []


def test_adjacency_lines_round_trip(spark, scratch_dir):
    rows = [(1, "Pip", [("A", 0.25), ("B", 0.75)]), (1, "A", [("Pip", 1.0)]), (2, "Zoë", [("Ÿ", 1.0 / 7)])]
    df = spark.createDataFrame(rows, f"graph_id long, src string, neighbors {EDGE_LIST}")
    path = _fresh(scratch_dir, "adjacency")
    LN.write_adjacency_lines(df, path, "graph_id", text=True)
    raw = spark.read.text(path).select(F.col("graph_id").cast("long"), F.col("value").alias("line"))
    assert "Pip\t[A,0.2500000000000000|B,0.7500000000000000]" in [r.line for r in raw.collect()]
    edges = LN.adjacency_edges(LN.parse_adjacency_lines(raw, ["graph_id"]), ["graph_id"]).collect()
    got = {(r.graph_id, r.src, r.dst): r.weight for r in edges}
    assert got[(1, "Pip", "B")] == 0.75
    assert got[(2, "Zoë", "Ÿ")] == pytest.approx(1.0 / 7, abs=1e-16)


@pytest.mark.parametrize("text", [False, True])
def test_rank_state_round_trip(spark, scratch_dir, text):
    rows = [(3, "Pip", 0.125, 8, [("A", 0.25), ("B", 0.75)]), (3, "A", 6.25e-4, 8, [])]
    df = spark.createDataFrame(rows, f"graph_id long, vertex string, rank double, n_vertices long, neighbors {EDGE_LIST}")
    path = _fresh(scratch_dir, "rank_state")
    LN.write_rank_state(df, path, "graph_id", text)
    back = {r.vertex: r for r in LN.read_rank_state(spark, path, "graph_id", text).collect()}
    assert back["Pip"].rank == 0.125 and back["Pip"].n_vertices == 8
    assert [(i.id, i.weight) for i in back["Pip"].neighbors] == [("A", 0.25), ("B", 0.75)]
    assert back["A"].rank == 6.25e-4 and back["A"].neighbors == []


@pytest.mark.parametrize("text", [False, True])
def test_label_state_round_trip(spark, scratch_dir, text):
    rows = [(1, "Pip", "A", [("A", 0.5), ("B", 0.2)]), (1, "Lone", "Lone", [])]
    df = spark.createDataFrame(rows, f"graph_id long, vertex string, label string, incoming {EDGE_LIST}")
    path = _fresh(scratch_dir, "labels")
    LN.write_label_state(df, path, "graph_id", text)
    back = {r.vertex: r for r in LN.read_label_state(spark, path, "graph_id", text).collect()}
    assert back["Pip"].label == "A"
    assert [(i.id, i.weight) for i in back["Pip"].incoming] == [("A", 0.5), ("B", 0.2)]
    assert back["Lone"].label == "Lone" and back["Lone"].incoming == []


def test_book_graph_survives_the_adjacency_format(spark, data_root, scratch_dir):
    from charweave.plans import books

    small = os.path.join(data_root, "sf0.001")
    original = {(r.book_id, r.src, r.dst): r.weight for r in books.edges(spark, small).collect()}
    back = {(r.book_id, r.src, r.dst): r.weight for r in books.adjacency_round_trip(spark, small, scratch_dir).collect()}
    assert back.keys() == original.keys()
    assert all(abs(back[k] - w) <= 1e-16 for k, w in original.items())
