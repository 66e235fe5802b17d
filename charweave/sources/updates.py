"""Tables that are updated together and survive a stop at any moment.

Every update writes ordinary Parquet tables, ``<path>/<table>/run=<name>``, and after them a
one-row table ``<path>/status/run=<name>``.  Only runs with a status are read, so readers see
an update in all tables or in none.  What a stopped update leaves behind is never read, and
running it again gives the same tables.

An update adds rows.  It may also replace all earlier rows of some keys, which it lists in the
table ``replaced``; readers then take those keys from this run on.  After ``MOST_RUNS`` updates
the next one first gathers all rows in one run, so readers never open more than that.

One job at a time may update the tables under a path.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charweave.session import broadcast_if_small, delete_folder

MOST_RUNS = 16
# Up to this many keys are looked up in the files' own statistics.
FEW_KEYS = 1000
STATUS = T.StructType([T.StructField("first", T.StringType()), T.StructField("batch", T.LongType())])


class UpdatedTables:
    """The tables ``schemas`` (name to columns) under ``path``, all with the column ``key``.

    ``sums`` names, for tables of running totals, the columns that are added up over equal
    values of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: dict[str, str],
        sums: dict[str, list[str]] | None = None,
        key: str = "book_id",
        most_runs: int = MOST_RUNS,
    ):
        self.spark, self.path, self.key, self.most_runs = spark, path.rstrip("/"), key, most_runs
        self.schemas, self.sums = {name: T.StructType.fromDDL(columns) for name, columns in schemas.items()}, sums or {}
        self._key_only = T.StructType([next(iter(self.schemas.values()))[key]])
        # Runs written by this object: those in use, and those whose rows have been gathered since.
        self._written: list[str] = []
        self._gathered: list[str] = []

    def _table(self, name: str, columns: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*columns, T.StructField("run", T.StringType())])).parquet(f"{self.path}/{name}")

    def _status(self) -> tuple[list[str], int | None]:
        """The names of the runs to read, in order, and the last batch."""
        try:
            rows = sorted(self._table("status", STATUS).collect(), key=lambda r: r["run"])
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return [], None
        return [r["run"] for r in rows if r["run"] >= rows[-1]["first"]], rows[-1]["batch"]

    def last_batch(self) -> int | None:
        return self._status()[1]

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The rows of a table, of some ``keys`` only if given.  Later updates don't change the result."""
        runs, _ = self._status()
        if not runs:
            return self.spark.createDataFrame([], self.schemas[name])
        rows = self._table(name, self.schemas[name]).where(F.col("run").isin(runs))
        if keys is not None:
            rows = self._of_keys(rows, keys)
        if len(runs) > 1:
            replaced = self._table("replaced", self._key_only).where(F.col("run").isin(runs[1:]))
            last = replaced.groupBy(self.key).agg(F.max("run").alias("last"))
            rows = rows.join(broadcast_if_small(last), self.key, "left").where("last is null or run >= last").drop("last")
        rows = rows.drop("run")
        if name in self.sums:
            others = [c for c in rows.columns if c not in self.sums[name]]
            rows = rows.groupBy(*others).agg(*[F.sum(c).cast("long").alias(c) for c in self.sums[name]])
        return rows

    def _of_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        keys = keys.select(self.key).distinct()
        few = [r[0] for r in keys.limit(FEW_KEYS + 1).collect()]
        if len(few) > FEW_KEYS:
            return rows.join(broadcast_if_small(keys), self.key, "left_semi")
        return rows.where(F.col(self.key).isin(few))

    def update(self, tables: dict[str, DataFrame], replaced: DataFrame | None = None, batch: int | None = None) -> None:
        """Add rows to all ``tables`` at once.

        Earlier rows of the keys in ``replaced`` disappear.  ``batch`` is remembered together
        with the rows; see :meth:`last_batch`.
        """
        if set(tables) != set(self.schemas):
            raise ValueError(f"an update needs all of {sorted(self.schemas)}")
        runs, last = self._status()
        if len(runs) >= self.most_runs:
            runs = self._gather(runs, last)
        self._write(runs, tables, replaced, last if batch is None else batch)

    def _gather(self, runs: list[str], batch: int | None) -> list[str]:
        """Write all rows as one run.  Files of the gathered runs stay for their readers until the next time."""
        gathered = self._write(runs, {name: self.read(name) for name in self.schemas}, None, batch, alone=True)
        for run in self._gathered:
            for name in ("status", "replaced", *self.schemas):
                delete_folder(self.spark, f"{self.path}/{name}/run={run}")
        self._gathered = [run for run in self._written if run != gathered]
        self._written = [gathered]
        return [gathered]

    def _write(self, runs: list[str], tables: dict[str, DataFrame], replaced: DataFrame | None, batch: int | None, alone: bool = False) -> str:
        number = int(runs[-1].split("-")[0]) + 1 if runs else 1
        run = f"{number:012}-{uuid.uuid4().hex[:8]}"
        for name, rows in tables.items():
            # Sorted files let readers of few keys skip most of them.
            rows.select(self.schemas[name].names).sortWithinPartitions(self.key).write.parquet(f"{self.path}/{name}/run={run}")
        if replaced is None:
            replaced = self.spark.createDataFrame([], self._key_only)
        replaced.select(self.key).distinct().write.parquet(f"{self.path}/replaced/run={run}")
        self._complete(run, run if alone or not runs else runs[0], batch)
        self._written.append(run)
        return run

    def _complete(self, run: str, first: str, batch: int | None) -> None:
        row = self.spark.range(0, 1, numPartitions=1).select(F.lit(first).alias("first"), F.lit(batch).cast("long").alias("batch"))
        row.write.parquet(f"{self.path}/status/run={run}")
