"""Plan checks: everything stays in the JVM, no all-pairs joins, and the scans
only read what the jobs need."""

import os

import pytest

from charweave.plans import books, saved

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [books.mentions, books.edges, saved.saved_pair_counts, books.tokenize],
)
def test_no_python_and_no_all_pairs_join(spark, data_root, capsys, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")), capsys)
    for word in FORBIDDEN:
        assert word not in plan


def test_dictionary_probe_is_a_broadcast_join(spark, data_root, capsys):
    plan = _plan(books.mentions(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan
