"""Rounds of messages along the edges of graphs: edge layout and stopping.

The edges are partitioned once, so a round only moves vertex states.  All edges of one of many
graphs lie together, so that what is sent to a vertex is added up before it moves.  A large
graph is dealt out in parts by its vertices, and so are the edges of a vertex with very many;
that vertex's state is sent to each of its parts.

If the states of a single graph are few enough to broadcast, its edges lie where their messages
arrive, so that only states move and no message does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, broadcast_limit, cut_lineage, discard, estimated_bytes

EDGES_PER_PART = 200_000


@dataclass
class LaidOutEdges:
    """Persisted ``edges``, with their ``part`` if anything is dealt out in parts.

    ``large`` has the number of parts of large graphs, ``hubs`` that of vertices with very many edges.
    If ``at_receiver``, the edges lie at the other end, and the states of all vertices are broadcast.
    """

    edges: DataFrame
    keys: list[str]
    vertex: str
    large: DataFrame | None
    hubs: DataFrame | None
    at_receiver: bool = False

    def join(self, state: DataFrame) -> DataFrame:
        """Each edge with the ``state`` (``keys, id, ...``) of its vertex.

        The edges stay where they are if the result is written with ``cut_lineage(..., in_place=True)``.
        """
        sent, on = state.withColumnRenamed("id", self.vertex), [*self.keys, self.vertex]
        if self.at_receiver:
            return self.edges.join(F.broadcast(sent), on)
        if self.large is not None or self.hubs is not None:
            sent, first, parts = _placed(sent, self.keys, self.vertex, self.large, self.hubs)
            part = first if self.hubs is None else F.explode(F.sequence(first, first + parts - 1))
            sent, on = sent.withColumn("part", part).drop("graph_parts", "vertex_parts"), [*on, "part"]
        return self.edges.join(sent, on)

    def release(self) -> None:
        self.edges.unpersist()


def _placed(
    rows: DataFrame, keys: list[str], vertex: str, large: DataFrame | None, hubs: DataFrame | None
) -> tuple[DataFrame, Column, Column]:
    """``rows`` with what the first part of their ``vertex`` and its number of parts are computed from, and these two."""
    first, parts = F.lit(0), F.lit(1)
    if large is not None:
        rows = rows.join(large, keys, "left")
        first = F.pmod(F.xxhash64(vertex), F.coalesce("graph_parts", F.lit(1))).cast("int")
    if hubs is not None:
        rows = rows.join(hubs, [*keys, vertex], "left")
        parts = F.coalesce("vertex_parts", F.lit(1))
    return rows, first, parts


def lay_out(edges: DataFrame, keys: Sequence[str], vertex: str, most: int = EDGES_PER_PART, small_state: bool = False) -> LaidOutEdges:
    """Partition ``edges`` (``keys, src, dst, ...``) by graph, or a single graph by ``vertex``, at most about ``most`` together.

    With ``small_state``, a vertex's state is no larger than its id, and a single graph may be laid out by the other end.
    """
    keys, sender, other = list(keys), vertex, "dst" if vertex == "src" else "src"
    at_receiver = False
    if small_state and not keys:
        states = edges.select(vertex, F.col(vertex).alias("state")).distinct()
        at_receiver = estimated_bytes(states) <= broadcast_limit(edges.sparkSession)
    if at_receiver:
        vertex, other = other, vertex

    def above(columns: list[str], name: str) -> DataFrame | None:
        many = edges.groupBy(*columns).count().where(F.col("count") > most)
        many = cut_lineage(many.select(*columns, F.ceil(F.col("count") / most).cast("int").alias(name)))
        return broadcast_if_small(many) if many.limit(1).count() else None

    large = above(keys, "graph_parts") if keys else None
    # Only a large graph can have a vertex with so many edges.
    hubs = above([*keys, vertex], "vertex_parts") if large is not None or not keys else None
    by, tasks = keys or [vertex], int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if large is not None or hubs is not None:
        edges, first, parts = _placed(edges, keys, vertex, large, hubs)
        edges = edges.withColumn("part", (first + F.pmod(F.xxhash64(other), parts)).cast("int")).drop("graph_parts", "vertex_parts")
        by = [*by, "part"]
    edges = edges.repartition(tasks, *by).persist(StorageLevel.MEMORY_AND_DISK)
    # Its partitions are known to later plans once it is there.
    edges.count()
    return LaidOutEdges(edges, keys, sender, large, hubs, at_receiver)


def run_rounds(
    state: DataFrame, rounds: int, step: Callable[[DataFrame], DataFrame], history: bool = False, start_round: int = 0
) -> DataFrame:
    """Apply ``step`` to ``state`` so many times.

    Every round's result is written, and the one before is deleted, unless ``history``
    asks for all of them, with their ``round``.
    """
    state = cut_lineage(state)
    every = state.withColumn("round", F.lit(start_round))
    for i in range(1, rounds + 1):
        before, state = state, cut_lineage(step(state), in_place=True)
        if history:
            every = every.unionByName(state.withColumn("round", F.lit(start_round + i)))
        else:
            discard(before)
    return every if history else state


def run_until_still(
    edges: DataFrame,
    vertex: str,
    state: DataFrame,
    keys: Sequence[str],
    step: Callable[[LaidOutEdges, DataFrame], DataFrame],
    max_rounds: int,
) -> DataFrame:
    """Run each graph until no vertex moves, or ``max_rounds``; adds ``rounds``, the number run.

    ``step`` gives the new rows of ``state`` with a column ``moving``.  Finished graphs take
    no part in later rounds, and now and then their edges are dropped.
    """
    keys, columns = list(keys), state.columns
    laid = lay_out(edges, keys, vertex)
    table = cut_lineage(state.withColumn("rounds", F.lit(None).cast("int")))
    current = table
    for t in range(1, max_rounds + 1):
        moved = step(laid, current.where("rounds is null").drop("rounds")).withColumn("rounds", F.lit(None).cast("int"))
        finished = current.where("rounds is not null").withColumn("moving", F.lit(False))
        before, table = table, cut_lineage(
            moved.select(*columns, "rounds", "moving").unionByName(finished.select(*columns, "rounds", "moving")), in_place=True
        )
        discard(before)
        going = cut_lineage(table.where("moving").select(*keys or ["moving"]).distinct())
        graphs = going.count()
        if not graphs:
            current = table.drop("moving").withColumn("rounds", F.coalesce("rounds", F.lit(t)))
            break
        if keys:
            # A row of a few keys takes less than 100 bytes.
            going = F.broadcast(going) if 100 * graphs <= broadcast_limit(edges.sparkSession) else going
            marked = table.join(going.withColumn("going", F.lit(True)), keys, "left")
            ended = F.when(F.col("going").isNull(), F.lit(t))
            current = marked.withColumn("rounds", F.coalesce("rounds", ended)).select(*columns, "rounds")
            # At rounds 8, 16, 32, ...
            if t >= 8 and t & (t - 1) == 0:
                laid.release()
                laid = lay_out(edges.join(going, keys, "left_semi"), keys, vertex)
        else:
            current = table.drop("moving")
    laid.release()
    return current.withColumn("rounds", F.coalesce("rounds", F.lit(max_rounds)))
