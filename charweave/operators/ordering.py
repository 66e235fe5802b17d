"""Positions in a sorted order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on (group, order keys) and sorted within
each partition; a row's position is its index inside its partition plus the
number of rows of its group in earlier partitions.  Only a table of per
partition and group counts is aggregated, so one very large group spreads over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charweave.session import cut_lineage


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``pos_col`` per ``group`` following ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group] + list(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Range boundaries come from a sample; materialise once so that the row
    # indices and the per-partition counts below see the same partitioning.
    tagged = cut_lineage(tagged)
    stats = tagged.groupBy("_pid", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    earlier = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return tagged.join(stats, ["_pid", *group]).select(
        *df.columns, (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("long").alias(pos_col)
    )
