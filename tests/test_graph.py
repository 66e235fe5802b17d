import os
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from charweave.functions.exact import Digits, comparable_sum
from charweave.operators import graph as G
from charweave.operators.communities import label_propagation, lpa_step, voting_edges
from charweave.operators.pagerank import pagerank, pagerank_step
from charweave.operators.rounds import lay_out
from charweave.session import BROADCAST_BYTES_CONF, checkpoint_dir, cut_lineage
from tests import models

MENTIONS = "line_id long, book_id long, entity string, n long"


def _random_mentions(rng, paragraphs=300):
    rows, per_par = [], []
    for line_id in range(paragraphs):
        book = line_id % 3
        names = rng.sample(["A", "B", "C", "D", "E", "F", "G"], rng.randint(1, 4))
        m = {x: rng.randint(1, 3) for x in names}
        per_par.append((book, m))
        rows += [(line_id, book, x, n) for x, n in m.items()]
    return rows, per_par


def _book_edges(spark, rows):
    mentions = spark.createDataFrame(rows, MENTIONS)
    counts = G.cooccurrence_counts(mentions, ["line_id", "book_id"], ["book_id"])
    return G.normalize_edges(counts, ["book_id"])


def test_counts_and_weights_match_the_model(spark):
    rng = random.Random(3)
    rows, per_par = _random_mentions(rng)
    got = {(r.book_id, r.src, r.dst): (r.cnt, r.weight) for r in _book_edges(spark, rows).collect()}
    for book in range(3):
        counts = models.pair_counts(m for b, m in per_par if b == book)
        w = models.weights(counts)
        for (a, b), c in counts.items():
            assert got[(book, a, b)][0] == c
            assert got[(book, a, b)][1] == pytest.approx(w[(a, b)], abs=1e-15)
            assert c % 2 == 0 and counts[(b, a)] == c
    assert len(got) == sum(len(models.pair_counts(m for b, m in per_par if b == k)) for k in range(3))


def test_weights_sum_to_one_and_transpose_twice_is_identity(spark):
    rng = random.Random(5)
    rows, _ = _random_mentions(rng, 100)
    edges = _book_edges(spark, rows)
    sums = edges.groupBy("book_id", "src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    twice = G.transpose_graph(G.transpose_graph(edges))
    assert sorted(twice.collect()) == sorted(edges.collect())


def test_self_pairs_are_excluded_by_name(spark):
    rows = [(1, 1, "A", 2), (1, 1, "B", 3), (2, 1, "A", 1)]
    got = {(r.src, r.dst): r.cnt for r in G.paragraph_pairs(spark.createDataFrame(rows, MENTIONS), ["line_id"], ["book_id"]).collect()}
    assert got == {("A", "B"): 12, ("B", "A"): 12}


def test_pagerank_matches_the_model_and_resumes(spark):
    rng = random.Random(11)
    verts = [f"v{i}" for i in range(12)]
    edges = {}
    for u in verts[:10]:  # v10 and v11 are destination-only: their mass is lost
        for v in rng.sample(verts, 3):
            if v != u:
                edges[(u, v)] = rng.random()
    edge_df = spark.createDataFrame([(1, u, v, w) for (u, v), w in edges.items()], "g long, src string, dst string, weight double")
    vertex_df = spark.createDataFrame([(1, v) for v in verts], "g long, id string")
    five = {r.id: r.rank for r in pagerank(edge_df, 5, ["g"], vertices=vertex_df).collect()}
    expected = models.pagerank(edges, verts, 5)
    assert five.keys() == expected.keys()
    for v in verts:
        assert five[v] == pytest.approx(expected[v], abs=1e-14)
    zero = {r.id: r.rank for r in pagerank(edge_df, 0, ["g"], vertices=vertex_df).collect()}
    assert all(x == 1.0 / 12 for x in zero.values())
    two = pagerank(edge_df, 2, ["g"], vertices=vertex_df)
    resumed = {r.id: r.rank for r in pagerank(edge_df, 3, ["g"], initial=two).collect()}
    for v in verts:
        assert resumed[v] == pytest.approx(five[v], abs=1e-15)
    with pytest.raises(ValueError):
        pagerank(edge_df, -1, ["g"])


def test_label_propagation_matches_the_model(spark):
    rng = random.Random(2)
    verts = list(range(30))
    edges = {}
    for u in verts:
        for v in rng.sample(verts, 4):
            if v != u:
                edges[(u, v)] = rng.randint(1, 4)
    edge_df = spark.createDataFrame([(u, v, c) for (u, v), c in edges.items()], "src long, dst long, cnt long")
    got = {r.id: r.label for r in label_propagation(edge_df, 5, weight="cnt").collect()}
    srcs_or_dsts = sorted({x for e in edges for x in e})
    assert got == models.label_propagation(edges, srcs_or_dsts, 5)


def test_label_propagation_ties_go_to_the_smallest_label_with_exact_decimals(spark):
    # 0.1 + 0.2 versus 0.3: equal as decimals, not as doubles.
    edges = [("u", "a", "0.1"), ("u", "b", "0.2"), ("u", "c", "0.3")]
    labels = [("u", "u"), ("a", "x"), ("b", "x"), ("c", "w")]
    edge_df = _cut(spark.createDataFrame(edges, "src string, dst string, w string"))
    label_df = spark.createDataFrame(labels, "id string, label string")
    got = {r.id: r.label for r in lpa_step(voting_edges(edge_df), label_df).collect()}
    assert got == {"u": "w", "a": "x", "b": "x", "c": "w"}
    exact = {(u, v): Fraction(w) for u, v, w in edges}
    assert models.label_propagation(exact, ["u", "a", "b", "c"], 1, dict(labels))["u"] == "w"


def _cut(edge_df):
    return edge_df.withColumn("weight", Digits.of(edge_df, "w").cut(F.col("w")))


def test_weights_that_differ_in_the_last_digit_decide(spark):
    rows = [
        ("u", "a", "0.49999999999999996"), ("u", "z", "0.50000000000000004"), ("v", "z", "6.25E-4"), ("v", "a", "0.000625"),
        ("w", "a", "250000000"), ("w", "z", "250000000.00000000000000000000000000000000000000000000001"),
        ("x", "a", "1.2345678901234567E-16"), ("x", "z", "1.2345678901234568e-16"), ("y", "a", "-1e40"), ("y", "z", "-0.5"),
    ]
    got = {r.id: r.label for r in label_propagation(_cut(spark.createDataFrame(rows, "src string, dst string, w string")), 1).collect()}
    assert [got[v] for v in "uvwxy"] == ["z", "a", "z", "z", "z"]


def test_exact_sums_equal_fractions(spark):
    rng = random.Random(12)
    rows = [
        (g, f"{rng.choice(['', '-', '+'])}{rng.choice(['', '0', '00'])}{rng.randrange(10**12)}.{rng.randrange(10**9)}e{rng.randrange(-30, 30)}")
        for g in range(200)
        for _ in range(rng.randrange(1, 6))
    ] + [(300, ".5"), (300, "-1."), (301, "0"), (302, None)]
    numbers = spark.createDataFrame(rows, "g long, w string")
    digits = Digits.of(numbers, "w")
    cut = numbers.withColumn("weight", digits.cut(F.col("w")))
    sums = cut.groupBy("g").agg(comparable_sum(cut, "weight").alias("total"))
    got = sums.select("g", "total", digits.to_decimal(F.col("total"), "decimal(38, 10)").alias("d")).where("g < 302").collect()
    exact = {g: sum(Fraction(w) for h, w in rows if h == g) for g in {r.g for r in got}}
    assert sorted(exact, key=lambda g: (exact[g], g)) == [r.g for r in sorted(got, key=lambda r: (r.total, r.g))]
    assert {r.g: r.d for r in got if r.g >= 300} == {300: Decimal("-0.5"), 301: 0}


def test_hub_edges_are_dealt_out_and_rounds_move_only_states(spark, capsys):
    edge_df = spark.range(2000).selectExpr("'hub' src", "string(id) dst", "1 / 2000 weight").union(
        spark.createDataFrame([("1", "hub", 1.0)], "src string, dst string, weight double")
    )
    laid = lay_out(edge_df, [], "src", most=100)
    parts = laid.edges.where("src = 'hub'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 3
    state = spark.createDataFrame([("hub", 0.5, 2001), ("1", 0.5, 2001), ("7", 0.0, 2001)], "id string, rank double, n_vertices long")
    moved = pagerank_step(laid, state)
    got = {r.id: r.rank for r in moved.collect()}
    assert got["hub"] == pytest.approx(0.15 / 2001 + 0.85 * 0.5) and got["7"] == pytest.approx(0.15 / 2001 + 0.85 * 0.5 / 2000)
    capsys.readouterr()
    # The tables of this test are small enough to broadcast; large ones are not.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    laid.join(state).explain()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    # Nothing but the in-memory scan lies below the join on the side of the edges.
    edge_side = plan.split("Join", 1)[1].split("InMemoryTableScan", 1)[0]
    assert "Exchange" not in edge_side
    laid.release()


def test_edges_of_a_graph_lie_together_and_stay_there(spark, capsys):
    numbers = range(8)
    rows = [(g, f"v{a}", f"v{b}", 1 / 7) for g in range(20) for a in numbers for b in numbers if a != b]
    edge_df = spark.createDataFrame(rows, "g long, src string, dst string, weight double")
    laid = lay_out(edge_df, ["g"], "src")
    assert laid.edges.select("g", F.spark_partition_id().alias("p")).distinct().count() == 20
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    state = cut_lineage(edge_df.select("g", F.col("src").alias("id"), F.lit(0.125).alias("rank")).distinct())
    capsys.readouterr()
    laid.join(state).groupBy("g", "dst").agg(F.sum("rank")).explain()
    plan = capsys.readouterr().out.split("InMemoryTableScan", 1)[0]
    for name, value in before.items():
        spark.conf.set(name, value)
    # Neither the edges, which the plan lists first, nor what is sent along them is shuffled.
    assert "Exchange" not in plan
    laid.release()


def test_large_graphs_are_dealt_out_in_parts(spark):
    rng = random.Random(9)
    pairs = {(g, rng.randrange(30), rng.randrange(30)) for g in (1, 1, 1, 2) for _ in range(150)} | {(1, 0, v) for v in range(1, 30)}
    edge_df = spark.createDataFrame([(g, str(a), str(b)) for g, a, b in pairs], "g long, src string, dst string")
    state = edge_df.select("g", F.col("src").alias("id")).distinct().withColumn("sent", F.concat("g", F.lit(":"), "id"))
    for most in (20, 100, 1000):
        laid = lay_out(edge_df, ["g"], "src", most=most)
        got = sorted((r.g, int(r.src), int(r.dst)) for r in laid.join(state).where("sent = concat(g, ':', src)").collect())
        assert got == sorted(pairs)
        assert (laid.large is None) == (most == 1000)
        laid.release()


def test_rounds_leave_no_folders_behind(spark):
    folder = checkpoint_dir(spark).removeprefix("file:") + "/charweave-tables"
    edge_df = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    before = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    pagerank(edge_df, 12).collect()
    assert len(os.listdir(folder)) - before <= 4


def test_two_vertices_swap_labels(spark):
    edge_df = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "src string, dst string, cnt long")
    for k, want in [(1, {"a": "b", "b": "a"}), (2, {"a": "a", "b": "b"})]:
        got = {r.id: r.label for r in label_propagation(edge_df, k, weight="cnt").collect()}
        assert got == want


def test_iteration_until_stable_stops_each_graph_at_its_own_round(spark):
    from charweave.operators.communities import lpa_until_stable
    from charweave.operators.pagerank import pagerank_until_converged

    rng = random.Random(4)
    graphs = {}
    for g in range(3):
        verts = [f"g{g}v{i}" for i in range(6 + 3 * g)]
        edges = {}
        for u in verts:
            for v in rng.sample(verts, 2):
                if v != u:
                    edges[(u, v)] = rng.randint(1, 5)
        totals = {u: sum(c for (a, _), c in edges.items() if a == u) for u in verts}
        graphs[g] = (sorted({x for e in edges for x in e}), edges, {k: c / totals[k[0]] for k, c in edges.items()})
    graphs[3] = (["a", "b"], {("a", "b"): 1, ("b", "a"): 1}, {("a", "b"): 1.0, ("b", "a"): 1.0})  # oscillates
    rows = [(g, u, v, c, w[(u, v)]) for g, (_, e, w) in graphs.items() for (u, v), c in e.items()]
    edge_df = spark.createDataFrame(rows, "g long, src string, dst string, cnt long, weight double")

    ranks = {(r.g, r.id): (r.rank, r.rounds) for r in pagerank_until_converged(edge_df, ["g"]).collect()}
    labels = {(r.g, r.id): (r.label, r.rounds) for r in lpa_until_stable(edge_df, ["g"], weight="cnt").collect()}
    for g, (verts, counts, weights) in graphs.items():
        t, prev = 0, models.pagerank(weights, verts, 0)
        while t < 100:
            t += 1
            cur = models.pagerank(weights, verts, 1, start=prev)
            moved = max(abs(cur[v] - prev[v]) for v in verts)
            prev = cur
            if moved <= 1e-10:
                break
        for v in verts:
            assert ranks[(g, v)][1] == t
            assert ranks[(g, v)][0] == pytest.approx(prev[v], abs=1e-12)
        t, cur = 0, {v: v for v in verts}
        while t < 50:
            t += 1
            nxt = models.label_propagation(counts, verts, 1, start=cur)
            changed = nxt != cur
            cur = nxt
            if not changed:
                break
        assert all(labels[(g, v)] == (cur[v], t) for v in verts)
    assert labels[(3, "a")][1] == 50


def test_many_rounds_keep_planning_cheap(spark):
    # Each round cuts lineage; the optimizer's size estimate must not compound
    # from round to round, or planning forty rounds would take minutes.
    import time

    edges = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "a"): 1.0, ("c", "a"): 0.25, ("c", "b"): 0.75}
    edge_df = spark.createDataFrame([(u, v, w) for (u, v), w in edges.items()], "src string, dst string, weight double")
    start = time.time()
    got = {r.id: r.rank for r in pagerank(edge_df, 40).collect()}
    assert time.time() - start < 240
    expected = models.pagerank(edges, ["a", "b", "c"], 40)
    assert got.keys() == expected.keys()
    for v, r in expected.items():
        assert got[v] == pytest.approx(r, abs=1e-14)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_small_states_are_sent_to_where_messages_arrive(spark):
    rng = random.Random(3)
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(300)}
    edge_df = spark.createDataFrame([(a, b, 1 + (a * b) % 7) for a, b in sorted(pairs) if a != b], "src long, dst long, cnt long")
    edge_df = G.normalize_edges(edge_df)

    def results():
        laid = lay_out(edge_df, [], "src", small_state=True)
        laid.release()
        ranks = {r["id"]: round(r["rank"], 12) for r in pagerank(edge_df, 3).collect()}
        return laid.at_receiver, ranks, {tuple(r) for r in label_propagation(edge_df, 3, weight="cnt").collect()}

    small = results()
    spark.conf.set(BROADCAST_BYTES_CONF, "0")
    try:
        large = results()
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
    assert (small[0], large[0]) == (True, False) and small[1:] == large[1:]


def test_pairs_are_summed_once_for_both_directions(spark):
    mentions = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 1), (2, "b", 1), (2, "c", 1)], "p long, entity string, n long")
    paired = G.cooccurrence_counts(mentions, ["p"])
    want = {("a", "b"): 6, ("a", "c"): 2, ("b", "c"): 2}
    assert {(r["src"], r["dst"]): r["cnt"] for r in paired.collect()} == want | {(b, a): n for (a, b), n in want.items()}
    edges = {tuple(r) for r in G.normalize_edges(paired, merged=True).collect()}
    assert edges == {tuple(r) for r in G.normalize_edges(paired).collect()} and len(edges) == 6
