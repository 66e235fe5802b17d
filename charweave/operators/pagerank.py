"""Weighted PageRank, one independent graph per group.

``r0(v) = 1/N``; each round ``r'(v) = (1 - d)/N + d * sum over u->v of r(u) w(u,v)``
with the edge weights used as given.  A vertex with no outgoing edge sends
nothing, so its mass is lost; a vertex with no incoming edge gets ``(1-d)/N``.
There is no convergence test in :func:`pagerank`: it runs exactly K rounds.

Every round is one join of the edges with the current ranks on the source and
one partial-then-final aggregation on the destination; ranks are written
each round so the plan does not grow and a lost executor does not replay
earlier rounds.  The edges are partitioned and persisted once for all rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.operators.graph import graph_vertices
from charweave.operators.rounds import LaidOutEdges, lay_out, run_rounds, run_until_still
from charweave.session import broadcast_if_small, cut_lineage

DAMPING = 0.85


def _teleport(damping: float) -> float:
    # 1 - 0.85 is 0.15000000000000002 in binary; keep the decimal value meant.
    return float(f"{1.0 - damping:.12g}")


def vertex_counts(vertices: DataFrame, group: Sequence[str]) -> DataFrame:
    return vertices.groupBy(*group).agg(F.count(F.lit(1)).alias("n_vertices"))


def with_vertex_counts(vertices: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach N, the vertex count of each vertex's graph."""
    if not group:
        n = vertices.count()
        return vertices.withColumn("n_vertices", F.lit(n).cast("long"))
    vertices = cut_lineage(vertices)
    # One row per graph: broadcast, the vertices of a large graph stay spread over their tasks.
    return vertices.join(broadcast_if_small(vertex_counts(vertices, group)), list(group))


def initial_ranks(vertices: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group, id`` -> ``group, id, rank = 1/N, n_vertices = N``."""
    return with_vertex_counts(vertices, group).withColumn("rank", F.lit(1.0) / F.col("n_vertices")).select(
        *group, "id", "rank", "n_vertices"
    )


def pagerank_step(
    edges: LaidOutEdges, ranks: DataFrame, damping: float = DAMPING, previous: str | None = None
) -> DataFrame:
    """One synchronous round over edges laid out by ``src`` with a ``weight``, and
    ``ranks (group, id, rank, n_vertices)``; every vertex of ``ranks`` is kept.
    With ``previous``, the input rank is kept beside the new one under that name."""
    keys = edges.keys
    sent = edges.join(ranks.select(*keys, "id", "rank")).select(
        *keys, F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias("part")
    )
    received = sent.groupBy(*keys, "id").agg(F.sum("part").alias("received"))
    return ranks.join(received, [*keys, "id"], "left").select(
        *keys,
        "id",
        (
            F.lit(_teleport(damping)) / F.col("n_vertices")
            + F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0))
        ).alias("rank"),
        "n_vertices",
        *([F.col("rank").alias(previous)] if previous else []),
    )


def _weighted(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.select(*keys, "src", "dst", F.col("weight").cast("double").alias("weight"))


def pagerank(
    edges: DataFrame,
    iterations: int,
    group: Sequence[str] = (),
    damping: float = DAMPING,
    initial: DataFrame | None = None,
    vertices: DataFrame | None = None,
    history: bool = False,
    start_round: int = 0,
) -> DataFrame:
    """Run exactly ``iterations`` rounds.

    ``initial`` resumes from saved ranks (``group, id, rank, n_vertices``);
    otherwise every vertex of ``vertices`` (default: sources and destinations of
    ``edges``) starts at 1/N.  With ``history`` every round's ranks are returned
    with a ``round`` column, starting at ``start_round``.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    keys = list(group)
    laid = lay_out(_weighted(edges, keys), keys, "src", small_state=True)
    if initial is None:
        ranks = initial_ranks(vertices if vertices is not None else graph_vertices(edges, keys), keys)
    else:
        ranks = initial.select(*keys, "id", F.col("rank").cast("double"), F.col("n_vertices").cast("long"))
    ranks = run_rounds(ranks, iterations, lambda r: pagerank_step(laid, r, damping), history, start_round)
    laid.release()
    return ranks


def personal_ranks(edges: DataFrame, iterations: int, group: Sequence[str] = (), damping: float = DAMPING) -> DataFrame:
    """PageRank from every vertex's point of view: ``group, viewpoint, id, rank``.

    All rank starts at the viewpoint, and what is not passed along edges returns to it.  Only vertices
    that the viewpoint reaches within ``iterations`` edges have a row.
    """
    keys = list(group)
    laid = lay_out(_weighted(edges, keys), keys, "src")
    start = cut_lineage(graph_vertices(edges, keys).select(*keys, F.col("id").alias("viewpoint"), "id", F.lit(1.0).alias("rank")))
    returned = start.withColumn("rank", F.lit(_teleport(damping)))

    def step(ranks: DataFrame) -> DataFrame:
        sent = laid.join(ranks).select(*keys, "viewpoint", F.col("dst").alias("id"), (F.lit(damping) * F.col("rank") * F.col("weight")).alias("rank"))
        return sent.unionByName(returned).groupBy(*keys, "viewpoint", "id").agg(F.sum("rank").alias("rank"))

    ranks = run_rounds(start, iterations, step)
    laid.release()
    return ranks


def pagerank_until_converged(
    edges: DataFrame,
    group: Sequence[str] = (),
    tolerance: float = 1e-10,
    max_rounds: int = 100,
    damping: float = DAMPING,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Iterate each graph until no rank moves by more than ``tolerance``.

    A graph stops after the first round t in which every vertex moved by at
    most ``tolerance``, or after ``max_rounds``.  Returns
    ``group, id, rank, n_vertices, rounds``.
    """

    def step(laid: LaidOutEdges, ranks: DataFrame) -> DataFrame:
        moved = pagerank_step(laid, ranks, damping, previous="before")
        return moved.withColumn("moving", F.abs(F.col("rank") - F.col("before")) > tolerance)

    start = initial_ranks(vertices if vertices is not None else graph_vertices(edges, group), group)
    return run_until_still(_weighted(edges, group), "src", start, group, step, max_rounds)


def rank_sort_keys(rank: str = "rank", vertex: str = "id"):
    """Order of a ranking: rank descending, rounded to 12 decimals so that
    values equal up to floating-point noise tie, then vertex ascending."""
    return [F.round(F.col(rank), 12).desc(), F.col(vertex).asc()]
