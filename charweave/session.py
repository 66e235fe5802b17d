"""Session-level helpers: where to cut lineage, where to write, what to broadcast."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings read by the library (all optional).
OUTPUT_DIR_CONF = "charweave.output.dir"
BROADCAST_BYTES_CONF = "charweave.broadcast.maxBytes"
SCAN_TASKS_CONF = "charweave.scan.tasks"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Per thread, the tables made inside :func:`passing_tables`.
_passing = threading.local()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """The SQL warehouse, as the fallback for written tables and checkpoints.

    Unless somebody has set it, the warehouse is a folder of the driver's own disk.
    Executors on other machines would then write their parts to their disks, where
    nobody finds them, so this is refused on a cluster.
    """
    found = spark.conf.get("spark.sql.warehouse.dir")
    master = spark.sparkContext.master
    on_cluster = not master.startswith("local") or master.startswith("local-cluster")
    if on_cluster and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"on a cluster, set spark.checkpoint.dir and {OUTPUT_DIR_CONF} to folders that all machines share")
    return found


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    The cluster's own ``spark.checkpoint.dir`` (or a directory already set on
    the context) wins; else it is a folder inside the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_dir(spark), "_charweave_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@contextmanager
def _joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Inside, rows partitioned by some of a join's keys are joined without another shuffle."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it back.

    The result survives executor loss and has no lineage.  It is written as a
    Parquet table rather than with ``DataFrame.checkpoint`` because a
    checkpointed plan keeps the size estimate of the plan it replaced: in an
    iterative job every round's join would multiply that estimate again, and
    after a few dozen rounds planning alone takes longer than the work.  A
    table read back is estimated from its files.

    With ``in_place``, tables laid out by some of a join's keys are not moved for the join.
    """
    spark = df.sparkSession
    path = _join(checkpoint_dir(spark), "charweave-tables", uuid.uuid4().hex)
    with _joining_in_place(spark) if in_place else nullcontext():
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    # Remembered for :func:`discard`.
    table._charweave_path = path
    if getattr(_passing, "tables", None) is not None:
        _passing.tables.append(table)
    return table


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the files of all :func:`cut_lineage` tables made inside, once their results are written."""
    outer, _passing.tables = getattr(_passing, "tables", None), []
    try:
        yield
    finally:
        made, _passing.tables = _passing.tables, outer
        for table in made:
            discard(table)


def discard(table: DataFrame) -> None:
    """Delete the files of a table made by :func:`cut_lineage` that nothing reads any more."""
    path = table.__dict__.pop("_charweave_path", None)
    if path is not None:
        delete_folder(table.sparkSession, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and text files that jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or _join(warehouse_dir(spark), "charweave")


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing existing is overwritten."""
    base = out_dir or output_root(spark)
    return _join(base, job, f"run-{uuid.uuid4().hex[:12]}")


def estimated_bytes(df: DataFrame) -> int:
    """Measure a (small) DataFrame: row count times its actual string payload.

    Runs one aggregation; meant for dictionary-sized tables whose size decides
    between a broadcast and a shuffle join.
    """
    parts: list[Column] = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        if name == "string":
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif name.startswith("array") or name.startswith("map") or name.startswith("struct"):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.col(field.name))), F.lit(0)) + F.lit(16))
        else:
            parts.append(F.lit(8))
    row_bytes = parts[0] if parts else F.lit(8)
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes + F.lit(16)).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast only after measuring ``df``; otherwise leave the join
    strategy to the planner (shuffle join, with adaptive skew handling)."""
    limit = broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    if estimated_bytes(df) <= limit:
        return F.broadcast(df)
    return df


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a scan out to as many tasks as ``charweave.scan.tasks`` says.

    A scan has one task per file split.  A small file of long rows can give far fewer
    splits than the cluster has slots, which leaves costly work per row on a few tasks.
    By default, and for large inputs, the splits stay as they are and no row moves.
    """
    tasks = int(df.sparkSession.conf.get(SCAN_TASKS_CONF, "0"))
    return df.repartition(tasks, *keys) if tasks else df
