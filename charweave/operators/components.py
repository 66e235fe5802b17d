"""Connected components of an undirected graph, by repeated contraction.

In every round each vertex joins its smallest neighbour, chains of such choices
are followed to their ends, and the edges are renamed to those ends.  Edges inside
a component vanish, so the graph shrinks quickly.  Nothing but a count reaches the
driver, and a vertex with very many edges is only ever a join key or a minimum,
which adaptive execution splits and partial aggregation combines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, cut_lineage, discard

# Renaming tables up to this size are broadcast, larger ones are joined by shuffle.
BROADCAST_BYTES = 32 * 1024 * 1024


def _follow(parents: DataFrame) -> DataFrame:
    """Replace every parent by the end of its chain.  ``parents``: ``vertex``, ``parent`` (smaller)."""
    before = None
    while True:
        up = parents.select(F.col("vertex").alias("parent"), F.col("parent").alias("above"))
        table = cut_lineage(
            parents.join(broadcast_if_small(up, BROADCAST_BYTES), "parent", "left").select(
                "vertex", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            )
        )
        if before is not None:
            discard(before)
        before, parents = table, table.drop("moved")
        if not table.where("moved").limit(1).count():
            return parents


def _rename(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace both ends of every edge and keep each edge between different ends once."""
    names = broadcast_if_small(parents, BROADCAST_BYTES)
    for end in ("a", "b"):
        edges = edges.join(names.withColumnRenamed("vertex", end), end, "left").withColumn(
            end, F.coalesce("parent", end)
        ).drop("parent")
    return _ordered(edges)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each vertex that has an edge to another, with its component's smallest vertex.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction and with
    any repeats; edges from a vertex to itself or to null are ignored.  Returns ``vertex`` and
    ``component``; the smallest vertices themselves have no row.
    """
    edges = cut_lineage(_ordered(edges.select("a", "b")))
    found = None
    while edges.limit(1).count():
        parents = _follow(edges.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("parent")))
        if found is None:
            found = parents
        else:
            up = parents.select(F.col("vertex").alias("parent"), F.col("parent").alias("above"))
            found = (
                found.join(broadcast_if_small(up, BROADCAST_BYTES), "parent", "left")
                .select("vertex", F.coalesce("above", "parent").alias("parent"))
                .unionByName(parents)
            )
            found = cut_lineage(found)
        before, edges = edges, cut_lineage(_rename(edges, parents))
        discard(before)
    if found is None:
        found = edges.select(F.col("a").alias("vertex"), F.col("b").alias("parent"))
    return found.select("vertex", F.col("parent").alias("component"))
