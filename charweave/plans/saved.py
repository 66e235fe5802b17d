"""Jobs over saved line files: mention lists, weighted graphs, rank and label state.

Malformed lines never fail these jobs: they are written to a quarantine table
with their record id and left out of the computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.functions.exact import Digits, sum_groups
from charweave.operators import graph as G
from charweave.operators.communities import label_propagation, label_votes, lpa_until_stable as lpa_fixpoint, voting_edges
from charweave.operators.ordering import positions
from charweave.operators.pagerank import pagerank, pagerank_until_converged as pagerank_fixpoint, rank_sort_keys
from charweave.plans.books import write_labelled_graph
from charweave.session import broadcast_if_small, cut_lineage, discard, new_run_dir
from charweave.sources import lines as LN
from charweave.sources.tables import read_table

GRAPH = ["graph_id"]
ROUNDS = 5
RESUME_ROUNDS = 3
EDGE_LIST = "array<struct<id:string,weight:double>>"


def _quarantine(df: DataFrame, run_dir: str, name: str = "quarantine") -> None:
    df.write.parquet(f"{run_dir}/{name}")


# ---------------------------------------------------------------- mention lines


def parsed_mention_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return LN.parse_mention_lines(read_table(spark, data_dir, "mention_lines"), ["rec_id", "book_id"])


def read_mention_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``rec_id, book_id, entity, n``; unparsable lines go to the quarantine table."""
    good, bad = parsed_mention_lines(spark, data_dir)
    _quarantine(bad, new_run_dir(spark, "read_mention_lines", out_dir))
    return good


def saved_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = parsed_mention_lines(spark, data_dir)
    return G.cooccurrence_counts(good, ["rec_id", "book_id"], ["book_id"])


def cooccurrence_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-book pair counts from saved mention lines, written as a table."""
    run = new_run_dir(spark, "cooccurrence_job", out_dir)
    good, bad = parsed_mention_lines(spark, data_dir)
    _quarantine(bad, run)
    G.cooccurrence_counts(good, ["rec_id", "book_id"], ["book_id"]).write.parquet(run + "/pairs")
    return spark.read.parquet(run + "/pairs")


def normalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.normalize_edges(saved_pair_counts(spark, data_dir), ["book_id"], merged=True)


def pairs_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write pair counts as ``<a,b>⇥cnt`` text (a folder per book) and read them back."""
    target = new_run_dir(spark, "pairs_round_trip", out_dir) + "/pairs"
    LN.write_pair_lines(saved_pair_counts(spark, data_dir), target, "book_id")
    return LN.read_pair_lines(spark, target, "book_id").select("book_id", "src", "dst", "cnt")


# ---------------------------------------------------------------- adjacency lines


def distinct_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``rec_id`` (copies are exact), with the number of copies."""
    return (
        read_table(spark, data_dir, "adjacency_lines")
        .groupBy("rec_id")
        .agg(F.first("graph_id").alias("graph_id"), F.first("line").alias("line"), F.count(F.lit(1)).alias("copies"))
    )


def parsed_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return LN.parse_adjacency_lines(distinct_adjacency_lines(spark, data_dir), ["rec_id", "graph_id", "copies"])


def validate_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_adjacency(spark, data_dir).select("rec_id", "graph_id", "reason", "copies")


def saved_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """-> (edges ``graph_id, src, dst, weight``, vertices ``graph_id, id``, quarantine ``rec_id, graph_id, reason``).

    Weights of a repeated (source, destination) add; vertices are the sources
    of valid lines (an empty list included) and all destinations.
    """
    parsed = parsed_adjacency(spark, data_dir)
    items = LN.adjacency_edges(parsed, GRAPH)
    edges = items.groupBy(*GRAPH, "src", "dst").agg(F.sum("weight").alias("weight"))
    bad = parsed.where(F.col("reason").isNotNull()).select("rec_id", "graph_id", "reason")
    return edges, LN.adjacency_vertices(parsed, GRAPH), bad


def with_votes(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Written edges ``keys, src, dst, weight, votes`` from items with ``weight_text``; ``votes`` are exact whatever the weights."""
    items = cut_lineage(items.select(*keys, "src", "dst", "weight", "weight_text"))
    cut = items.withColumn("votes", Digits.of(items, "weight_text").cut(F.col("weight_text")))
    edges = cut_lineage(cut.groupBy(*keys, "src", "dst").agg(F.sum("weight").alias("weight"), sum_groups(cut, "votes").alias("votes")))
    discard(items)
    return edges


def saved_voting_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As :func:`saved_graph`, the edges with exact ``votes``."""
    _, vertices, bad = saved_graph(spark, data_dir)
    return with_votes(LN.adjacency_edges(parsed_adjacency(spark, data_dir), GRAPH), GRAPH), vertices, bad


def read_adjacency_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    edges, _, bad = saved_graph(spark, data_dir)
    _quarantine(bad, new_run_dir(spark, "read_adjacency_lines", out_dir))
    return edges.select("graph_id", "src", "dst", "weight")


def transpose_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, _, _ = saved_graph(spark, data_dir)
    return G.incoming_lists(edges.select("graph_id", "src", "dst", "weight"), GRAPH).select(
        "graph_id", "vertex", "incoming"
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph: vertices, sources, edges, destination-only vertices, largest
    deviation of a source's outgoing weight sum from 1, quarantined lines."""
    parsed = parsed_adjacency(spark, data_dir)
    valid = parsed.where(F.col("reason").isNull())
    items = LN.adjacency_edges(parsed, GRAPH)
    sources = valid.select(*GRAPH, F.col("src").alias("id")).distinct().withColumn("is_src", F.lit(True))
    vertices = (
        sources.select(*GRAPH, "id")
        .unionByName(items.select(*GRAPH, F.col("dst").alias("id")))
        .distinct()
        .join(sources, [*GRAPH, "id"], "left")
    )
    v_stats = vertices.groupBy(*GRAPH).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count("is_src").alias("sources"),
        F.count(F.when(F.col("is_src").isNull(), 1)).alias("dangling"),
    )
    e_stats = items.select(*GRAPH, "src", "dst").distinct().groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("edges"))
    dev = (
        items.groupBy(*GRAPH, "src")
        .agg(F.sum("weight").alias("out"))
        .groupBy(*GRAPH)
        .agg(F.max(F.abs(F.lit(1.0) - F.col("out"))).alias("max_dev"))
    )
    bad = parsed.where(F.col("reason").isNotNull()).groupBy(*GRAPH).agg(F.countDistinct("rec_id").alias("quarantined"))
    return (
        v_stats.join(e_stats, GRAPH, "left")
        .join(dev, GRAPH, "left")
        .join(bad, GRAPH, "left")
        .select(
            *GRAPH,
            "vertices",
            "sources",
            F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
            "dangling",
            F.coalesce("max_dev", F.lit(0.0)).alias("max_dev"),
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
        )
    )


def _saved_ranking(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    edges, vertices, bad = saved_graph(spark, data_dir)
    edges = cut_lineage(edges.select(*GRAPH, "src", "dst", "weight"))
    ranks = pagerank(edges, rounds, GRAPH, vertices=vertices).select(
        *GRAPH, F.col("id").alias("vertex"), "rank", "n_vertices"
    )
    ranked = positions(ranks, GRAPH, rank_sort_keys("rank", "vertex"))
    return ranked, edges, bad


def pagerank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five rounds of weighted PageRank per saved graph; the ranking of each
    graph is written as one ``name⇥rank`` file in rank order."""
    run = new_run_dir(spark, "pagerank_job", out_dir)
    ranked, _, bad = _saved_ranking(spark, data_dir)
    _quarantine(bad, run)
    ranked = cut_lineage(ranked)
    LN.write_ranking(ranked, run + "/ranking", "graph_id")
    return ranked.select("graph_id", "vertex", "rank", "pos")


def rank_mass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph: N, the rank mass left after five rounds, vertices without an
    outgoing edge, and the top vertex."""
    ranked, edges, _ = _saved_ranking(spark, data_dir)
    senders = edges.select(*GRAPH, F.col("src").alias("vertex")).distinct().withColumn("sends", F.lit(True))
    return (
        ranked.join(senders, [*GRAPH, "vertex"], "left")
        .groupBy(*GRAPH)
        .agg(
            F.first("n_vertices").alias("n_vertices"),
            F.sum("rank").alias("total"),
            F.count(F.when(F.col("sends").isNull(), 1)).alias("dangling"),
            F.min(F.struct("pos", "vertex", "rank")).alias("top"),
        )
        .select(*GRAPH, "n_vertices", "total", "dangling", F.col("top.vertex").alias("top_vertex"), F.col("top.rank").alias("top_rank"))
    )


def pagerank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, vertices, _ = saved_graph(spark, data_dir)
    edges = cut_lineage(edges.select(*GRAPH, "src", "dst", "weight"))
    return pagerank_fixpoint(edges, GRAPH, vertices=vertices).select(
        *GRAPH, F.col("id").alias("vertex"), "rank", "rounds"
    )


def lpa_init(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vertices, _ = saved_graph(spark, data_dir)
    return vertices.select(*GRAPH, F.col("id").alias("vertex"), F.col("id").alias("label"))


def label_propagation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five rounds of label propagation per saved graph with exact decimal
    votes; the labelled graph (incoming lists) is written as a table of lines."""
    run = new_run_dir(spark, "label_propagation_job", out_dir)
    edges, vertices, bad = saved_voting_graph(spark, data_dir)
    _quarantine(bad, run)
    labels = cut_lineage(label_propagation(edges, ROUNDS, GRAPH, weight="votes", vertices=vertices))
    incoming = G.incoming_lists(edges.select(*GRAPH, "src", "dst", "weight"), GRAPH)
    state = labels.select(*GRAPH, F.col("id").alias("vertex"), "label").join(incoming, [*GRAPH, "vertex"], "left")
    state = state.select(
        *GRAPH, "vertex", "label", F.coalesce("incoming", F.array().cast(EDGE_LIST)).alias("incoming")
    )
    write_labelled_graph(state, run, "graph_id")
    return labels.select(*GRAPH, F.col("id").alias("vertex"), "label")


def saved_graph_community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of each saved graph after five rounds of label propagation
    (as in :func:`label_propagation_job`): ``graph_id, label, size, smallest``
    with the member count and the smallest member name.  Members are counted,
    not listed, because one community of a large graph can hold most of it."""
    edges, vertices, _ = saved_voting_graph(spark, data_dir)
    labels = label_propagation(edges, ROUNDS, GRAPH, weight="votes", vertices=vertices)
    return labels.groupBy(*GRAPH, "label").agg(
        F.count(F.lit(1)).alias("size"), F.min("id").alias("smallest")
    )


def lpa_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, vertices, _ = saved_voting_graph(spark, data_dir)
    return lpa_fixpoint(edges, GRAPH, weight="votes", vertices=vertices).select(
        *GRAPH, F.col("id").alias("vertex"), "label", "rounds"
    )


# ---------------------------------------------------------------- rank state


def parsed_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "rank_state_lines")
    return LN.parse_rank_state(raw, ["rec_id", "graph_id", "round"])


def read_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_rank_state(spark, data_dir).select(
        "rec_id", "graph_id", "round", "vertex", "rank", "n_vertices", "neighbors"
    )


def rank_state_graph(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed rank state -> (edges, starting ranks ``graph_id, id, rank,
    n_vertices``, saved round per graph).  A destination without a line of its
    own is a vertex that starts at rank 0."""
    edges = state.select(*GRAPH, F.col("vertex").alias("src"), F.explode("neighbors").alias("e")).select(
        *GRAPH, "src", F.col("e.id").alias("dst"), F.col("e.weight").alias("weight")
    )
    per_graph = state.groupBy(*GRAPH).agg(F.max("n_vertices").alias("n_vertices"), F.max("round").alias("round"))
    own = state.select(*GRAPH, F.col("vertex").alias("id"), "rank")
    dest_only = edges.select(*GRAPH, F.col("dst").alias("id")).distinct().join(own, [*GRAPH, "id"], "left_anti")
    start = own.unionByName(dest_only.withColumn("rank", F.lit(0.0))).join(
        broadcast_if_small(per_graph.select(*GRAPH, "n_vertices")), GRAPH
    )
    return edges, start, per_graph.select(*GRAPH, "round")


def _resume_pagerank(spark: SparkSession, data_dir: str, rounds: int) -> tuple[DataFrame, DataFrame]:
    edges, start, saved_round = rank_state_graph(parsed_rank_state(spark, data_dir))
    edges = cut_lineage(edges)
    ranks = pagerank(edges, rounds, GRAPH, initial=start)
    out = ranks.join(broadcast_if_small(saved_round), GRAPH).select(
        *GRAPH, F.col("id").alias("vertex"), "rank", "n_vertices", (F.col("round") + rounds).alias("round")
    )
    return out, edges


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one PageRank round on each saved rank state."""
    out, _ = _resume_pagerank(spark, data_dir, 1)
    return out.select(*GRAPH, "vertex", "rank", "round")


def pagerank_resume_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three more rounds from saved state; the new state is written with the
    graph so the run can be resumed again."""
    run = new_run_dir(spark, "pagerank_resume_job", out_dir)
    out, edges = _resume_pagerank(spark, data_dir, RESUME_ROUNDS)
    out = cut_lineage(out)
    neighbors = G.adjacency_lists(edges, GRAPH).select(*GRAPH, F.col("src").alias("vertex"), "neighbors")
    state = out.join(neighbors, [*GRAPH, "vertex"], "left").select(
        *GRAPH, "vertex", "rank", "n_vertices", F.coalesce("neighbors", F.array().cast(EDGE_LIST)).alias("neighbors")
    )
    LN.write_rank_state(state, run + "/rank_state", "graph_id")
    return out.select(*GRAPH, "vertex", "rank", "round")


def ranking_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each graph's saved ranks as one ``name⇥rank`` file in descending
    rank order (ties by name) and return the files read back."""
    target = new_run_dir(spark, "ranking_sink", out_dir) + "/ranking"
    ranks = parsed_rank_state(spark, data_dir).select(*GRAPH, "vertex", "rank")
    ranked = positions(ranks, GRAPH, [F.col("rank").desc(), F.col("vertex").asc()])
    LN.write_ranking(ranked, target, "graph_id")
    return LN.read_ranking(spark, target, "graph_id").select(*GRAPH, "vertex", "rank", "pos")


# ---------------------------------------------------------------- label state


def parsed_label_state(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "label_state_lines")
    return LN.parse_label_state(raw, ["rec_id", "graph_id", "round"])


def read_label_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_label_state(spark, data_dir).select("rec_id", "graph_id", "round", "vertex", "label", "incoming")


def label_state_graph(state: DataFrame, keys: Sequence[str] = GRAPH) -> tuple[DataFrame, DataFrame]:
    """Parsed labelled graph -> (edges with exact ``votes``, start labels).

    An item ``src,w`` on v's line is the edge src -> v.  Sources without a line
    of their own start labelled with their own name.
    """
    items = state.select(*keys, F.col("vertex").alias("dst"), F.explode("incoming_text").alias("e")).select(
        *keys, F.col("e.id").alias("src"), "dst", F.col("e.weight").alias("weight"), F.col("e.weight_text").alias("weight_text")
    )
    edges = with_votes(items, keys)
    own = state.select(*keys, F.col("vertex").alias("id"), "label")
    src_only = edges.select(*keys, F.col("src").alias("id")).distinct().join(own, [*keys, "id"], "left_anti")
    return edges, own.unionByName(src_only.withColumn("label", F.col("id")))


def _saved_round(state: DataFrame) -> DataFrame:
    return broadcast_if_small(state.groupBy(*GRAPH).agg(F.max("round").alias("round")))


def lpa_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    items = parsed_label_state(spark, data_dir)
    edges, start = label_state_graph(items)
    digits = Digits.of(items.select(F.explode("incoming_text.weight_text").alias("weight_text")), "weight_text")
    laid = voting_edges(edges, GRAPH, "votes")
    votes = cut_lineage(label_votes(laid, start))
    laid.release()
    return votes.select(*GRAPH, F.col("id").alias("vertex"), "label", digits.to_decimal(F.col("score"), "decimal(28,16)").alias("score"))


def lpa_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one synchronous round on each saved labelled graph."""
    state = parsed_label_state(spark, data_dir)
    edges, start = label_state_graph(state)
    labels = label_propagation(edges, 1, GRAPH, weight="votes", initial=start)
    return labels.join(_saved_round(state), GRAPH).select(
        *GRAPH, F.col("id").alias("vertex"), "label", (F.col("round") + 1).alias("round")
    )


def label_propagation_resume_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three more rounds from a saved labelled graph; the new labelled graph is
    written so the run can be resumed again."""
    run = new_run_dir(spark, "label_propagation_resume_job", out_dir)
    saved_state = parsed_label_state(spark, data_dir)
    edges, start = label_state_graph(saved_state)
    labels = label_propagation(edges, RESUME_ROUNDS, GRAPH, weight="votes", initial=start)
    out = cut_lineage(
        labels.join(_saved_round(saved_state), GRAPH).select(
            *GRAPH, F.col("id").alias("vertex"), "label", (F.col("round") + RESUME_ROUNDS).alias("round")
        )
    )
    incoming = G.incoming_lists(edges.select(*GRAPH, "src", "dst", "weight"), GRAPH)
    state = out.join(incoming, [*GRAPH, "vertex"], "left").select(
        *GRAPH, "vertex", "label", F.coalesce("incoming", F.array().cast(EDGE_LIST)).alias("incoming")
    )
    write_labelled_graph(state, run, "graph_id")
    return out
