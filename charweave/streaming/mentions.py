"""Running per-book totals while book lines arrive as a stream.

Plan per micro-batch:

1. ``dropDuplicates("line_id")`` on the stream: a stateful operator whose state
   (every line id seen) lives in the query's checkpoint, so a copy of a line
   arriving in any later batch, or after a restart, is dropped.  No watermark
   is set, because no row may be dropped for lateness.
2. ``foreachBatch``: the new lines of the batch go through the same batch
   matcher as the batch jobs, are summarised (mention totals or pair counts),
   and the sums are added to a table of totals
   (:mod:`charweave.sources.updates`), exactly once per batch id.

The result table after the stream has drained equals the batch computation
over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from charweave.operators import graph as G
from charweave.operators.matching import build_index, accept_hits, find_hits, mention_counts
from charweave.session import cut_lineage, new_run_dir, passing_tables
from charweave.sources.tables import SCHEMAS, read_name_entries, table_path
from charweave.sources.updates import UpdatedTables

# How mentions are summarised, the table's columns, and which of them are sums.
Summary = tuple[Callable[[DataFrame], DataFrame], str, list[str]]


def mention_totals(mentions: DataFrame) -> DataFrame:
    """Mention rows of distinct lines -> ``book_id, entity, mentions, paragraphs``."""
    return mentions.groupBy("book_id", "entity").agg(
        F.sum("n").cast("long").alias("mentions"), F.count(F.lit(1)).alias("paragraphs")
    )


def pair_counts(mentions: DataFrame) -> DataFrame:
    """Mention rows of distinct lines -> ``book_id, src, dst, cnt``."""
    return G.cooccurrence_counts(mentions, ["line_id", "book_id"], ["book_id"])


TOTALS = (mention_totals, "book_id long, entity string, mentions long, paragraphs long", ["mentions", "paragraphs"])
PAIRS = (pair_counts, "book_id long, src string, dst string, cnt long", ["cnt"])


def _totals(spark: SparkSession, table: str, summary: Summary) -> UpdatedTables:
    return UpdatedTables(spark, table, {"totals": summary[1]}, sums={"totals": summary[2]})


def start_running_totals(
    lines: DataFrame,
    entries: DataFrame,
    table: str,
    checkpoint: str,
    summary: Summary = TOTALS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``lines`` (a streaming ``text_lines`` DataFrame).

    ``entries`` is the static name list; ``table`` receives the running sums;
    ``checkpoint`` holds the stream's offsets and de-duplication state.  That state has
    every line id; set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
    provider to keep it on disk instead of in the executors' memory.
    """
    spark = lines.sparkSession
    totals = _totals(spark, table, summary)
    index = cut_lineage(build_index(entries))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        last = totals.last_batch()
        if last is not None and last >= batch_id:
            return
        with passing_tables():
            fresh = cut_lineage(batch.select("line_id", "book_id", "text"))
            mentions = mention_counts(accept_hits(find_hits(fresh, index)))
            totals.update({"totals": summary[0](mentions)}, batch=batch_id)

    deduped = lines.select("line_id", "book_id", "text").dropDuplicates(["line_id"])
    writer = deduped.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_running_totals(spark: SparkSession, table: str, summary: Summary = TOTALS) -> DataFrame:
    return _totals(spark, table, summary).read("totals")


def text_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """``text_lines`` parquet read as a stream with the fixed schema.

    ``path`` is a folder that new files arrive in, or a glob pattern.
    """
    return (
        spark.readStream.schema(SCHEMAS["text_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _run(spark: SparkSession, data_dir: str, job: str, summary, out_dir: str | None) -> DataFrame:
    run = new_run_dir(spark, job, out_dir)
    # A glob naming the table file itself: a file stream source needs a folder
    # or a pattern, not a bare file path.
    stream = text_line_stream(spark, table_path(data_dir, "[t]ext_lines"))
    query = start_running_totals(stream, read_name_entries(spark, data_dir), run + "/table", run + "/checkpoint", summary)
    query.awaitTermination()
    return read_running_totals(spark, run + "/table", summary)


def streaming_mention_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``text_lines`` and keep per-book character mention totals."""
    return _run(spark, data_dir, "streaming_mention_totals", TOTALS, out_dir).select(
        "book_id", "entity", "mentions", "paragraphs"
    )


def streaming_pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``text_lines`` and keep per-book co-occurrence pair counts."""
    return _run(spark, data_dir, "streaming_pair_counts", PAIRS, out_dir).select("book_id", "src", "dst", "cnt")
