"""Weighted label propagation (synchronous), one independent graph per group.

Round 0 labels every vertex with its own id.  In each round, all at once from
the previous labels, vertex u takes the label l maximising the sum of
``w(u->v)`` over its out-neighbours v labelled l.  u does not vote for itself;
ties go to the smallest label; a vertex without votes keeps its label.  Two
vertices linked only to each other swap labels every round; that is the
synchronous rule, not an error.

Scores must be summed exactly for ties to be found: pass integer counts, or
weights of any size cut by :class:`charweave.functions.exact.Digits`, never raw doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.functions.exact import comparable_sum, descending
from charweave.operators.graph import graph_vertices
from charweave.operators.rounds import LaidOutEdges, lay_out, run_rounds, run_until_still


def initial_labels(vertices: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    return vertices.select(*group, "id", F.col("id").alias("label"))


def label_votes(edges: LaidOutEdges, labels: DataFrame) -> DataFrame:
    """``group, id, label, score``: the summed ``weight`` of u's out-edges into
    neighbours carrying each label.  The edges are laid out by ``dst``."""
    sent = edges.join(labels.select(*edges.keys, "id", "label"))
    return sent.groupBy(*edges.keys, F.col("src").alias("id"), "label").agg(comparable_sum(sent, "weight").alias("score"))


def best_labels(votes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Arg-max per vertex: highest score, ties to the smallest label."""
    return (
        votes.groupBy(*group, "id")
        .agg(F.min(F.struct(descending(votes, "score").alias("neg"), F.col("label"))).alias("best"))
        .select(*group, "id", F.col("best.label").alias("new_label"))
    )


def lpa_step(edges: LaidOutEdges, labels: DataFrame, previous: str | None = None) -> DataFrame:
    """One synchronous round; every vertex of ``labels`` is kept.  With
    ``previous``, the input label is kept beside the new one under that name."""
    keys = edges.keys
    best = best_labels(label_votes(edges, labels), keys)
    return labels.join(best, [*keys, "id"], "left").select(
        *keys,
        "id",
        F.coalesce(F.col("new_label"), F.col("label")).alias("label"),
        *([F.col("label").alias(previous)] if previous else []),
    )


def voting_edges(edges: DataFrame, group: Sequence[str] = (), weight: str = "weight") -> LaidOutEdges:
    """``group, src, dst, weight`` laid out for :func:`lpa_step`."""
    return lay_out(edges.select(*group, "src", "dst", F.col(weight).alias("weight")), group, "dst", small_state=True)


def label_propagation(
    edges: DataFrame,
    iterations: int,
    group: Sequence[str] = (),
    weight: str = "weight",
    initial: DataFrame | None = None,
    vertices: DataFrame | None = None,
    history: bool = False,
    start_round: int = 0,
) -> DataFrame:
    """Run exactly ``iterations`` rounds from ``initial`` labels (``group, id,
    label``) or from every vertex labelled with itself."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    keys = list(group)
    laid = voting_edges(edges, keys, weight)
    if initial is None:
        labels = initial_labels(vertices if vertices is not None else graph_vertices(edges, keys), keys)
    else:
        labels = initial.select(*keys, "id", "label")
    labels = run_rounds(labels, iterations, lambda l: lpa_step(laid, l), history, start_round)
    laid.release()
    return labels


def lpa_until_stable(
    edges: DataFrame,
    group: Sequence[str] = (),
    weight: str = "weight",
    max_rounds: int = 50,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Iterate each graph until a round changes no label, or ``max_rounds``.

    Returns ``group, id, label, rounds`` with the rounds run for the graph.
    """

    def step(laid: LaidOutEdges, labels: DataFrame) -> DataFrame:
        return lpa_step(laid, labels, previous="before").withColumn("moving", F.col("label") != F.col("before"))

    start = initial_labels(vertices if vertices is not None else graph_vertices(edges, group), group)
    plain = edges.select(*group, "src", "dst", F.col(weight).alias("weight"))
    return run_until_still(plain, "dst", start, group, step, max_rounds)
