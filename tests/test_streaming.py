import datetime as dt
import os
import tempfile

from charweave.operators.matching import find_matches, mention_counts
from charweave.sources.tables import SCHEMAS
from charweave.streaming.mentions import PAIRS, mention_totals, pair_counts, read_running_totals, start_running_totals, text_line_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _line(line_id, book, text, minutes=0):
    return (line_id, book, f"c/b{book}/ch001.txt", line_id, text, T0 + dt.timedelta(minutes=minutes))


BATCHES = [
    [_line(1, 1, "Ada Stone met Pip."), _line(2, 1, "Pip and Ada")],
    [_line(3, 1, "Stone! Pip? Ada"), _line(1, 1, "Ada Stone met Pip.")],          # copy of line 1
    [_line(4, 2, "Ben Lee, Ben Lee"), _line(5, 1, "Pip", minutes=-500)],          # a late row
]
LATER = [[_line(2, 1, "Pip and Ada"), _line(6, 2, "Ben and Lee met Ben Lee")]]    # copy of line 2 after a restart
ENTRIES = [(1, "Ada Stone"), (1, "Ada"), (1, "Stone"), (1, "Pip"), (2, "Ben Lee"), (2, "Ben"), (2, "Lee")]


def _write_files(spark, folder, batches, start):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, SCHEMAS["text_lines"]).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _batch_answer(spark, batches, summary):
    rows = [r for b in batches for r in b]
    lines = spark.createDataFrame(rows, SCHEMAS["text_lines"])
    entries = spark.createDataFrame(ENTRIES, "book_id long, name string")
    return sorted(tuple(r) for r in summary(mention_counts(find_matches(lines, entries))).collect())


def _run(spark, folder, table, checkpoint, summary=None):
    entries = spark.createDataFrame(ENTRIES, "book_id long, name string")
    stream = text_line_stream(spark, os.path.join(folder, "part*"), files_per_batch=1)
    args = (stream, entries, table, checkpoint) + ((summary,) if summary else ())
    start_running_totals(*args).awaitTermination()


def test_running_totals_count_each_line_once_across_batches_and_restarts(spark, scratch_dir):
    run = tempfile.mkdtemp(dir=scratch_dir)
    folder, table, ckpt = (os.path.join(run, x) for x in ("in", "table", "ckpt"))
    _write_files(spark, folder, BATCHES, 0)
    _run(spark, folder, table, ckpt)
    cols = ["book_id", "entity", "mentions", "paragraphs"]
    got = sorted(tuple(r) for r in read_running_totals(spark, table).select(*cols).collect())
    assert got == _batch_answer(spark, BATCHES, mention_totals)
    assert (1, "Ada Stone", 4, 3) in got
    _write_files(spark, folder, LATER, len(BATCHES))
    _run(spark, folder, table, ckpt)
    got = sorted(tuple(r) for r in read_running_totals(spark, table).select(*cols).collect())
    assert got == _batch_answer(spark, BATCHES + LATER, mention_totals)


def test_running_pair_counts_equal_the_batch_counts(spark, scratch_dir):
    run = tempfile.mkdtemp(dir=scratch_dir)
    folder, table, ckpt = (os.path.join(run, x) for x in ("in", "table", "ckpt"))
    _write_files(spark, folder, BATCHES + LATER, 0)
    _run(spark, folder, table, ckpt, PAIRS)
    got = sorted(tuple(r) for r in read_running_totals(spark, table, PAIRS).select("book_id", "src", "dst", "cnt").collect())
    assert got == _batch_answer(spark, BATCHES + LATER, pair_counts)
