import os

import pytest
from charweave.sources import lines as LN

# Made-up text and names.
TEXTS = {
    "a.txt": "Ada Stone met Pip.\r\nPip saw Ada, and Ada ran\rBen Lee? Zed!\n",
    "more/b.txt": "Pip.\nPip saw Ada, and Ada ran\nZed and Cal\n\nCal",
}
NAMES = "Ada Stone\nAda\n Pip \nBen Lee\nZed\nCal\nKim\nOdd, Name\n\n"


@pytest.fixture()
def files(scratch_dir):
    os.makedirs(scratch_dir + "/texts/more")
    for name, text in TEXTS.items():
        with open(f"{scratch_dir}/texts/{name}", "w", newline="") as f:
            f.write(text)
    with open(scratch_dir + "/names", "w") as f:
        f.write(NAMES)
    return scratch_dir + "/texts", scratch_dir + "/names"


def test_names_with_separators_go_there_and_back(spark, scratch_dir):
    edges = "array<struct<id:string,weight:double>>"
    lists = spark.createDataFrame([("Ann", [("Lee, Ben", 0.5), ("A[b", 0.5)])], f"src string, neighbors {edges}")
    LN.write_adjacency_lines(lists, scratch_dir + "/a", None)
    parsed = LN.parse_adjacency_lines(LN.read_grouped_lines(spark, scratch_dir + "/a", None), [])
    assert sorted(r["dst"] for r in LN.adjacency_edges(parsed, []).collect()) == ["A[b", "Lee, Ben"]
    labelled = spark.createDataFrame([("A[b", "Lee, Ben", [("Lee, Ben", 1.0)])], f"vertex string, label string, incoming {edges}")
    LN.write_label_state(labelled, scratch_dir + "/l", None)
    row = LN.read_label_state(spark, scratch_dir + "/l", None).first()
    assert (row["vertex"], row["label"], row["incoming"][0]["id"]) == ("A[b", "Lee, Ben", "Lee, Ben")
    bad = lists.selectExpr("'A[b' src", "neighbors")
    with pytest.raises(Exception, match="cannot be written"):
        LN.write_adjacency_lines(bad, scratch_dir + "/bad", None)


# A made-up graph with weights that only exact sums tell apart, a source on two lines, and lines to set aside.
GRAPH = {
    "one.txt": "Ada\t[Pip,0.1|Ben,0.2|Cal,0.3]\r\nPip\t[Ada,1.2345678901234567E-16|Zed,0.5]\rBen   [Ada,250000000]\n",
    "more/two.txt": "Ada\t[Zed,.4]\n\nCal\t[Ben,1|Ada,1]\nKim\t[Odd;Name,1]\nKim\t[Ada,x]\n\t[Ada,1]\nZed\t[]\nLone\t[]",
}
EDGES = {
    ("Ada", "Pip"): "0.1", ("Ada", "Ben"): "0.2", ("Ada", "Cal"): "0.3", ("Ada", "Zed"): "0.4", ("Pip", "Ada"): "1.2345678901234567E-16",
    ("Pip", "Zed"): "0.5", ("Ben", "Ada"): "250000000", ("Cal", "Ben"): "1", ("Cal", "Ada"): "1",
}


@pytest.fixture()
def graph(scratch_dir):
    os.makedirs(scratch_dir + "/graph/more")
    for name, text in GRAPH.items():
        with open(f"{scratch_dir}/graph/{name}", "w", newline="") as f:
            f.write(text)
    return scratch_dir + "/graph"
