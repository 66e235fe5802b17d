"""Load checks and incremental maintenance of the written tables.

The incremental jobs publish each update of their tables as a whole
(:mod:`charweave.sources.updates`), so running a refresh twice, or again after a stop,
gives the same tables as running it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charweave.operators import graph as G
from charweave.operators.matching import find_matches, mention_counts
from charweave.operators.repeats import without_repeats
from charweave.plans import books as B
from charweave.session import broadcast_if_small, cut_lineage, new_run_dir, passing_tables
from charweave.sources.tables import read_books, read_name_entries, read_text_lines
from charweave.sources.updates import UpdatedTables

# Default cut-off between the stored state and the rows that arrive later.
CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LATE_BLOCK = 1_000_000


def _ts(cutoff: dt.datetime):
    """The instant ``cutoff`` as a timestamp literal, independent of the session time zone."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (cutoff.astimezone(dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- load checks


def line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``line_id``: ``book_id, status, copies`` plus the line.

    status is the first that applies: ``unknown_book``, ``null_text``,
    ``blank_text`` (empty or only white space), else ``ok``.
    """
    lines = read_text_lines(spark, data_dir)
    copies = cut_lineage(lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    per_line = (
        without_repeats(lines, "line_id")
        .join(broadcast_if_small(copies), "line_id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(1)).cast("long"))
    )
    known = broadcast_if_small(read_books(spark, data_dir).select("book_id").distinct().withColumn("known", F.lit(True)))
    status = (
        F.when(F.col("known").isNull(), F.lit("unknown_book"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("text").rlike(r"^\s*\z"), F.lit("blank_text"))
        .otherwise(F.lit("ok"))
    )
    return per_line.join(known, "book_id", "left").withColumn("status", status).drop("known")


def quarantine_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean lines and rejected lines (with their status) to two tables.

    Each text is written once, straight from the scan.
    """
    run = new_run_dir(spark, "quarantine_text_lines", out_dir)
    checked = line_status(spark, data_dir)
    report = ["line_id", "book_id", "status", "copies"]
    checked.where(F.col("status") == "ok").write.parquet(run + "/clean")
    checked.where(F.col("status") != "ok").select(*report, "text").write.parquet(run + "/quarantine")
    written = [spark.read.parquet(f"{run}/{table}").select(report) for table in ("clean", "quarantine")]
    return written[0].unionByName(written[1])


def late_lines(spark: SparkSession, data_dir: str, block: int = LATE_BLOCK) -> DataFrame:
    """Lines loaded earlier than some line with a smaller ``line_id``.

    The running maximum of ``loaded_at`` in ``line_id`` order is split in two: within
    ranges of about ``block`` lines each, however their ids are spread, and across
    ranges (a prefix maximum over the small table of their maxima).
    """
    lines = read_text_lines(spark, data_dir).select("line_id", "book_id", "loaded_at")
    ranges = max(1, -(-lines.count() // block))
    # The bounds of ranges come from a sample, so they are fixed by writing the ranges down.
    lines = cut_lineage(lines.repartitionByRange(ranges, "line_id").withColumn("blk", F.spark_partition_id()))
    # Copies of a line lie in one range and are not before each other.
    within = Window.partitionBy("blk").orderBy("line_id").rangeBetween(Window.unboundedPreceding, -1)
    block_max = lines.groupBy("blk").agg(F.max("loaded_at").alias("bmax"))
    lines = lines.withColumn("prev_in_block", F.max("loaded_at").over(within))
    earlier_blocks = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("blk", F.max("bmax").over(earlier_blocks).alias("prev_blocks"))
    latest = F.greatest(F.col("prev_in_block"), F.col("prev_blocks"))
    return (
        lines.join(prefix, "blk")
        .withColumn("latest", latest)
        .where(F.col("loaded_at") < F.col("latest"))
        .dropDuplicates(["line_id"])
        .select(
            "line_id",
            "book_id",
            "loaded_at",
            F.floor(
                (F.unix_micros(F.col("latest")) - F.unix_micros(F.col("loaded_at"))) / F.lit(1_000_000)
            ).cast("long").alias("lag_seconds"),
        )
    )


# ---------------------------------------------------------------- incremental pair counts


def _pair_counts(lines: DataFrame, entries: DataFrame) -> DataFrame:
    return G.cooccurrence_counts(mention_counts(find_matches(lines, entries)), B.PARAGRAPH, B.BOOK)


class PairCountTable:
    """A per-book pair-count table kept current by adding the counts of new lines.

    ``merged_lines`` records every line whose counts are in the table.  It is published
    together with the counts, so merging the same lines again adds nothing, even after
    a stop.
    """

    SCHEMAS = {"pair_counts": "book_id long, src string, dst string, cnt long", "merged_lines": "book_id long, line_id long"}

    def __init__(self, spark: SparkSession, path: str):
        self.tables = UpdatedTables(spark, path, self.SCHEMAS, sums={"pair_counts": ["cnt"]})

    def merge(self, lines: DataFrame, entries: DataFrame) -> None:
        """Add the counts of the lines not merged yet.  Of the stored tables, only line ids of the same books are read."""
        with passing_tables():
            ids = lines.select("book_id", "line_id").distinct()
            new = cut_lineage(ids.join(self.tables.read("merged_lines", ids), ids.columns, "left_anti"))
            if new.isEmpty():
                return
            # Texts stay where they are unless the new ids are too many to broadcast.
            fresh = lines.select("line_id", "book_id", "text").join(broadcast_if_small(new), new.columns, "left_semi")
            self.tables.update({"pair_counts": _pair_counts(fresh, entries), "merged_lines": new})

    def read(self) -> DataFrame:
        return self.tables.read("pair_counts")


def pair_counts_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """Store the counts of lines loaded before ``cutoff``, then merge the later
    lines as an upsert (twice, to show that a rerun adds nothing)."""
    table = PairCountTable(spark, new_run_dir(spark, "pair_counts_upsert", out_dir))
    lines = read_text_lines(spark, data_dir)
    entries = read_name_entries(spark, data_dir)
    before = F.col("loaded_at") < _ts(cutoff)
    for batch in (lines.where(before), lines.where(~before), lines.where(~before)):
        table.merge(batch, entries)
    return table.read()


# ---------------------------------------------------------------- name list refresh


MENTIONS = {"mentions": "book_id long, line_id long, entity string, n long"}


def name_list_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """Store mentions extracted with the entries added before ``cutoff``; then
    re-extract only the books whose name list gained entries, replacing their rows."""
    tables = UpdatedTables(spark, new_run_dir(spark, "name_list_refresh", out_dir), MENTIONS)
    lines = read_text_lines(spark, data_dir)
    entries = read_name_entries(spark, data_dir)
    refresh_mentions(tables, lines, entries.where(F.col("added_at") < _ts(cutoff)), lines.select("book_id"))
    refresh_mentions(tables, lines, entries, entries.where(F.col("added_at") >= _ts(cutoff)).select("book_id"))
    return tables.read("mentions")


def refresh_mentions(tables: UpdatedTables, lines: DataFrame, entries: DataFrame, books: DataFrame) -> None:
    """Recompute the mention rows of ``books`` from all their lines and entries."""
    with passing_tables():
        books = cut_lineage(books.select("book_id").distinct())
        pick = broadcast_if_small(books)
        fresh = mention_counts(
            find_matches(lines.join(pick, "book_id", "left_semi"), entries.join(pick, "book_id", "left_semi"))
        )
        tables.update({"mentions": fresh}, replaced=books)


# ---------------------------------------------------------------- corpus refresh


class CorpusTables:
    """Mentions, graph, ranking and communities per book, refreshed by book.

    ``seen_lines`` and ``seen_entries`` list the rows already built in.  A
    refresh rebuilds every book with an unseen line or entry from *all* of its
    rows and publishes all tables at once; after a stop before that, the same
    refresh is simply run again.
    """

    SCHEMAS = MENTIONS | {
        "edges": "book_id long, src string, dst string, cnt long, weight double",
        "ranking": "book_id long, entity string, rank double, pos long",
        "communities": "book_id long, entity string, label string",
        "seen_lines": "line_id long, book_id long",
        "seen_entries": "entry_id long, book_id long",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.tables = UpdatedTables(spark, path, self.SCHEMAS)

    def _build(self, lines: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
        mention_df = cut_lineage(mention_counts(find_matches(lines, entries)).select("book_id", "line_id", "entity", "n"))
        edge_df = cut_lineage(B.edges_from_mentions(mention_df))
        ranking = B.ranking_from_edges(edge_df).select("book_id", "entity", "rank", "pos")
        labels = B.book_labels(edge_df)
        return {"mentions": mention_df, "edges": edge_df, "ranking": ranking, "communities": labels}

    def refresh(self, lines: DataFrame, entries: DataFrame) -> int:
        """Rebuild the books touched by unseen rows; returns how many.  The first refresh builds all."""
        with passing_tables():
            given = {"seen_lines": lines.select("line_id", "book_id"), "seen_entries": entries.select("entry_id", "book_id")}
            unseen = [
                rows.join(self.tables.read(name), rows.columns, "left_anti").select("book_id")
                for name, rows in given.items()
            ]
            affected = cut_lineage(unseen[0].union(unseen[1]).distinct())
            n_affected = affected.count()
            if n_affected == 0:
                return 0
            pick = broadcast_if_small(affected)
            built = self._build(lines.join(pick, "book_id", "left_semi"), entries.join(pick, "book_id", "left_semi"))
            # All rows of an affected book are given, so they are also all that has been seen of it.
            seen = {name: rows.join(pick, "book_id", "left_semi").distinct() for name, rows in given.items()}
            self.tables.update(built | seen, replaced=affected)
            return n_affected

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def book_stats(self) -> DataFrame:
        """Per book with a mention: vertices, edges and paragraphs with a mention."""
        paragraphs = self.read("mentions").groupBy("book_id").agg(F.countDistinct("line_id").alias("paragraphs"))
        graph = self.read("edges").groupBy("book_id").agg(
            F.countDistinct("src").alias("vertices"), F.count(F.lit(1)).alias("edges")
        )
        return paragraphs.join(graph, "book_id", "left").select(
            "book_id",
            F.coalesce("vertices", F.lit(0)).cast("long").alias("vertices"),
            F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
            F.col("paragraphs").cast("long"),
        )


def corpus_refresh_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """Build the tables from the rows that existed at ``cutoff``, refresh them
    with everything that arrived since, refresh once more (a no-op), and
    return per-book statistics of the final tables."""
    tables = CorpusTables(spark, new_run_dir(spark, "corpus_refresh_job", out_dir))
    lines = read_text_lines(spark, data_dir)
    entries = read_name_entries(spark, data_dir)
    tables.refresh(lines.where(F.col("loaded_at") < _ts(cutoff)), entries.where(F.col("added_at") < _ts(cutoff)))
    tables.refresh(lines, entries)
    tables.refresh(lines, entries)
    return tables.book_stats()
