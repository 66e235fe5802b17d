"""Co-occurrence graph construction, generic over the grouping of graphs.

``group`` names the columns that separate independent graphs (``["book_id"]``
for one graph per book, ``[]`` for one global graph); ``paragraph`` names the
columns of the unit within which entities co-occur (a line, an order).

Every ordered pair of different entities in a paragraph scores
``2 * n(a) * n(b)``, so counts are symmetric and even.  Weights divide a
pair's count by its source's total, so each vertex's outgoing weights sum to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, cut_lineage


def _cols(names: Sequence[str]) -> list[str]:
    return list(names)


def paragraph_pairs(
    mentions: DataFrame,
    paragraph: Sequence[str],
    group: Sequence[str] = (),
    entity: str = "entity",
    n: str = "n",
) -> DataFrame:
    """Counted mentions -> one row per paragraph and ordered pair, ``cnt = 2 n(a) n(b)``.

    Joins the per-paragraph *counts* (never the individual matches) with
    themselves on the paragraph key.  A paragraph with m entities yields
    m(m-1) rows, which is the output itself.
    """
    keys = _cols(paragraph) + [g for g in group if g not in paragraph]
    a = mentions.select(*keys, F.col(entity).alias("src"), F.col(n).alias("n_src"))
    b = mentions.select(*keys, F.col(entity).alias("dst"), F.col(n).alias("n_dst"))
    return (
        a.join(b, keys)
        .where(F.col("src") != F.col("dst"))
        .select(*keys, "src", "dst", (F.lit(2) * F.col("n_src") * F.col("n_dst")).cast("long").alias("cnt"))
    )


def cooccurrence_counts(
    mentions: DataFrame,
    paragraph: Sequence[str],
    group: Sequence[str] = (),
    entity: str = "entity",
    n: str = "n",
) -> DataFrame:
    """Sum pair scores over all paragraphs of each graph -> ``group, src, dst, cnt``.

    The aggregation is partial before the shuffle, so hot pairs combine map-side.  A pair counts
    the same in both directions, so it is summed once and given twice.
    """
    pairs = paragraph_pairs(mentions, paragraph, group, entity, n).where("src < dst")
    summed = pairs.groupBy(*group, "src", "dst").agg(F.sum("cnt").cast("long").alias("cnt"))
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return summed.select(*group, F.explode(ways).alias("way"), "cnt").select(*group, "way.src", "way.dst", "cnt")


def out_strength(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Weighted out-degree: ``group, vertex, strength, degree``."""
    return pairs.groupBy(*group, F.col("src").alias("vertex")).agg(
        F.sum("cnt").cast("long").alias("strength"), F.countDistinct("dst").alias("degree")
    )


def normalize_edges(pairs: DataFrame, group: Sequence[str] = (), merged: bool = False) -> DataFrame:
    """Merge repeated ``(src, dst)`` rows, then divide by the source's total.

    If they are ``merged`` already, they are written once, and do not move again where the totals are small.

    The totals come from a partial aggregation joined back on the source,
    rather than a window over each source's edges, so a hub vertex is summed
    map-side and its edges can be split by adaptive skew handling.  A zero
    total gives a null weight.
    """
    if merged:
        pairs = cut_lineage(pairs)
    else:
        pairs = pairs.groupBy(*group, "src", "dst").agg(F.sum("cnt").cast("long").alias("cnt"))
    totals = pairs.groupBy(*group, "src").agg(F.sum("cnt").alias("total"))
    if merged:
        totals = broadcast_if_small(cut_lineage(totals))
    return (
        pairs.where(F.col("cnt") > 0)
        .join(totals, [*group, "src"])
        .select(*group, "src", "dst", "cnt", F.try_divide(F.col("cnt").cast("double"), F.col("total")).alias("weight"))
    )


def adjacency_lists(
    edges: DataFrame,
    group: Sequence[str] = (),
    vertex: str = "src",
    neighbor: str = "dst",
    weight: str = "weight",
    out_col: str = "neighbors",
) -> DataFrame:
    """Nest each vertex's ``(id, weight)`` neighbours, sorted by id, in one row.

    A row holds one vertex's list, so its size is that vertex's degree.
    """
    return (
        edges.groupBy(*group, vertex)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col(neighbor).alias("id"), F.col(weight).cast("double").alias("weight")))
            ).alias(out_col)
        )
        .withColumn("n_" + out_col, F.size(out_col))
    )


def transpose_graph(edges: DataFrame) -> DataFrame:
    """Reverse every edge, keeping its weight (no renormalisation)."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others).select(edges.columns)


def incoming_lists(edges: DataFrame, group: Sequence[str] = (), out_col: str = "incoming") -> DataFrame:
    """Each vertex's incoming ``(id, weight)`` list, sorted by source id."""
    return adjacency_lists(transpose_graph(edges), group, out_col=out_col).withColumnRenamed("src", "vertex")


def graph_vertices(edges: DataFrame, group: Sequence[str] = (), include_dst: bool = True) -> DataFrame:
    """Distinct vertices of each graph: sources, plus destinations if asked."""
    v = edges.select(*group, F.col("src").alias("id"))
    if include_dst:
        v = v.unionByName(edges.select(*group, F.col("dst").alias("id")))
    return v.distinct()
