"""Rows that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, cut_lineage


def without_repeats(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with one row of each id.

    Repeated ids are found from the id column alone, and only their rows are shuffled; the
    others, however wide, stay where they are.  Rows without an id all stay.
    """
    ids = rows.select(id_col).where(F.col(id_col).isNotNull())
    repeated = broadcast_if_small(cut_lineage(ids.groupBy(id_col).count().where("count > 1").select(id_col)))
    single = rows.join(repeated, id_col, "left_anti")
    return single.unionByName(rows.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
