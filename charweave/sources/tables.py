"""Input tables with fixed schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with an explicit
schema keeps the column types stable whatever the files say, and lets the scan
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "books": _schema(("book_id", L), ("title", S), ("lang", S), ("collection", S), ("added_at", TS)),
    "text_lines": _schema(
        ("line_id", L), ("book_id", L), ("file_path", S), ("line_no", I), ("text", S), ("loaded_at", TS)
    ),
    "name_entries": _schema(("entry_id", L), ("book_id", L), ("name", S), ("added_at", TS)),
    "mention_lines": _schema(("rec_id", L), ("book_id", L), ("line", S)),
    "adjacency_lines": _schema(("rec_id", L), ("graph_id", L), ("line", S)),
    "rank_state_lines": _schema(("rec_id", L), ("graph_id", L), ("round", I), ("line", S)),
    "label_state_lines": _schema(("rec_id", L), ("graph_id", L), ("round", I), ("line", S)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def read_name_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_entries")


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def read_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem")
