"""Graphs with names that the line formats cannot hold, and with weights of any size."""

import glob
from decimal import Decimal

from charweave.plans import books, saved

LINES = [
    (1, 1, "A;x\t[B,1.0]"), (2, 1, "B\t[A;x,1.0]"), (3, 2, "A\t[B[x,1.0]"),
    (5, 3, "A\t[B,250000000|C,1.2345678901234567E-16]"), (6, 3, "B\t[C,1]"), (7, 3, "C\t[A,1e-31|B,1.1e-31]"),
]


def test_saved_graphs_with_odd_names_and_weights(spark, scratch_dir):
    spark.createDataFrame(LINES, "rec_id long, graph_id long, line string").write.parquet(scratch_dir + "/adjacency_lines.parquet")
    got = saved.label_propagation_job(spark, scratch_dir, scratch_dir + "/out").collect()
    vertices = {(r["graph_id"], r["vertex"]) for r in got}
    assert vertices == {(1, "A;x"), (1, "B"), (2, "A"), (2, "B[x"), (3, "A"), (3, "B"), (3, "C")} and len(got) == 7
    (run,) = glob.glob(scratch_dir + "/out/*/*")
    rest = spark.read.parquet(run + "/not_in_labelled_graph").collect()
    assert {r["graph_id"] for r in rest} == {1, 2}
    assert any(r["vertex"] == "B" and r["sources"] == ["A;x"] for r in rest)
    assert saved.lpa_until_stable(spark, scratch_dir).count() == len(got)


def test_votes_of_large_and_small_weights(spark, scratch_dir):
    lines = [(1, 1, 2, "A[x]\tU,250000000;V,1.2345678901234567E-16;"), (2, 1, 2, "B[x]\tU,0.25;V,1e-16;"), (3, 1, 2, "C[y]\tU,250000000.5;")]
    table = spark.createDataFrame(lines, "rec_id long, graph_id long, round int, line string")
    table.write.parquet(scratch_dir + "/label_state_lines.parquet")
    votes = {(r["vertex"], r["label"]): r["score"] for r in saved.lpa_votes(spark, scratch_dir).collect()}
    assert votes == {("U", "x"): Decimal("250000000.25"), ("U", "y"): Decimal("250000000.5"), ("V", "x"): Decimal("2E-16")}
    assert {r["vertex"]: r["label"] for r in saved.lpa_step(spark, scratch_dir).collect()} == {"U": "y", "V": "x", "A": "x", "B": "x", "C": "y"}


def test_books_with_brackets_in_names(spark, scratch_dir):
    names = [(1, 1, "Stone; Ada"), (2, 1, "Ada"), (3, 1, "Pip"), (4, 2, "Ada [young]"), (5, 2, "Ada"), (6, 2, "Pip")]
    spark.createDataFrame(names, "entry_id long, book_id long, name string").selectExpr("*", "timestamp'2026-01-01' added_at").write.parquet(
        scratch_dir + "/name_entries.parquet"
    )
    lines = [(1, 1, "f", 1, "Ada met Pip"), (2, 2, "f", 1, "Pip met Ada")]
    spark.createDataFrame(lines, "line_id long, book_id long, file_path string, line_no int, text string").selectExpr(
        "*", "timestamp'2026-01-01' loaded_at"
    ).write.parquet(scratch_dir + "/text_lines.parquet")
    got = {(r["book_id"], r["entity"]) for r in books.book_communities_job(spark, scratch_dir, scratch_dir + "/out").collect()}
    assert got == {(1, "Stone; Ada"), (1, "Pip"), (2, "Ada [young]"), (2, "Pip")}
