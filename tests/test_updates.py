import datetime as dt
import os

import pytest

from charweave.plans.maintenance import CorpusTables, PairCountTable
from charweave.sources.tables import SCHEMAS
from charweave.sources.updates import UpdatedTables

ROWS = "book_id long, n long"
TABLE = {"a": ROWS}
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ENTRIES = [(i, book, name, T0) for i, (book, name) in enumerate([(1, "Ada"), (1, "Pip"), (1, "Zed"), (2, "Ben"), (2, "Lee")])]
LINES = [(1, 1, "Ada met Pip."), (2, 1, "Pip, Ada and Ada"), (3, 2, "Ben! Lee?"), (4, 2, "Nobody"), (5, 1, "Ada, Zed")]


class Stopped(Exception):
    pass


def _lines(spark, ids):
    rows = [(i, b, f"c/b{b}/ch1.txt", i, text, T0) for i, b, text in LINES if i in ids]
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


def _entries(spark, rows=ENTRIES):
    return spark.createDataFrame(rows, SCHEMAS["name_entries"])


@pytest.fixture()
def stops(monkeypatch):
    """Makes updates stop before they are complete while set."""
    state = {"on": False}
    complete = UpdatedTables._complete

    def maybe(self, *args):
        if state["on"]:
            raise Stopped
        complete(self, *args)

    monkeypatch.setattr(UpdatedTables, "_complete", maybe)
    return state


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_other_keys_and_old_readers_are_left_alone(spark, scratch_dir):
    tables = UpdatedTables(spark, scratch_dir + "/t", TABLE)
    tables.update({"a": spark.createDataFrame([(i, i) for i in range(20)], ROWS)})
    old = tables.read("a")
    later = UpdatedTables(spark, scratch_dir + "/t", TABLE)
    later.update({"a": spark.createDataFrame([(3, 30), (3, 31)], ROWS)}, spark.createDataFrame([(3,), (4,)], "book_id long"))
    assert _rows(later.read("a")) == sorted([(i, i) for i in range(20) if i not in (3, 4)] + [(3, 30), (3, 31)])
    assert _rows(later.read("a", spark.createDataFrame([(3,), (4,), (5,)], "book_id long"))) == [(3, 30), (3, 31), (5, 5)]
    assert _rows(old) == [(i, i) for i in range(20)]


def test_empty_tables_are_read_back(spark, scratch_dir):
    tables = UpdatedTables(spark, scratch_dir + "/t", TABLE)
    assert tables.read("a").count() == 0 and tables.last_batch() is None
    tables.update({"a": spark.createDataFrame([], ROWS)}, batch=0)
    assert tables.read("a").count() == 0 and tables.last_batch() == 0
    tables.update({"a": spark.createDataFrame([(1, 2)], ROWS)})
    assert _rows(tables.read("a")) == [(1, 2)] and tables.last_batch() == 0
    with pytest.raises(ValueError):
        tables.update({"b": spark.createDataFrame([(1, 2)], ROWS)})


def test_stopped_updates_leave_no_rows_and_folders_stay_few(spark, scratch_dir, stops):
    tables = UpdatedTables(spark, scratch_dir + "/t", TABLE, sums={"a": ["n"]}, most_runs=3)
    for batch in range(8):
        amounts = spark.createDataFrame([(1, 1), (batch, 10)], ROWS)
        # Some stops come while earlier runs are gathered.
        stops["on"] = batch % 2 == 0
        if stops["on"]:
            with pytest.raises(Stopped):
                tables.update({"a": amounts}, batch=batch)
            stops["on"] = False
        before = tables.read("a")
        tables.update({"a": amounts}, batch=batch)
        before.collect()
    assert _rows(tables.read("a")) == sorted([(1, 18)] + [(i, 10) for i in range(8) if i != 1])
    assert len(os.listdir(scratch_dir + "/t/status")) <= 6
    # Replaced keys stay replaced when runs are gathered.
    for n in range(4):
        tables.update({"a": spark.createDataFrame([(2, n)], ROWS)}, spark.createDataFrame([(2,), (n + 3,)], "book_id long"))
    assert _rows(tables.read("a")) == [(0, 10), (1, 18), (2, 3), (7, 10)]


def test_pair_counts_survive_a_stop(spark, scratch_dir, stops):
    table, whole = PairCountTable(spark, scratch_dir + "/t"), PairCountTable(spark, scratch_dir + "/whole")
    # The first batch has no pair at all.
    for ids in ({4}, {1, 3}, {1, 2, 3, 5}):
        stops["on"] = True
        with pytest.raises(Stopped):
            table.merge(_lines(spark, ids), _entries(spark))
        stops["on"] = False
        table.merge(_lines(spark, ids), _entries(spark))
    whole.merge(_lines(spark, {1, 2, 3, 4, 5}), _entries(spark))
    assert _rows(table.read()) == _rows(whole.read())
    assert (1, "Ada", "Pip", 6) in _rows(table.read())


def test_refresh_survives_a_stop_and_leaves_other_books(spark, scratch_dir, stops):
    tables = CorpusTables(spark, scratch_dir + "/t")
    tables.refresh(_lines(spark, {1, 3, 4}), _entries(spark))
    stops["on"] = True
    with pytest.raises(Stopped):
        tables.refresh(_lines(spark, {1, 2, 3, 4, 5}), _entries(spark))
    stops["on"] = False
    assert _rows(tables.read("mentions").select("line_id").distinct()) == [(1,), (3,)]
    assert tables.refresh(_lines(spark, {1, 2, 3, 4, 5}), _entries(spark)) == 1
    assert tables.refresh(_lines(spark, {1, 2, 3, 4, 5}), _entries(spark)) == 0
    fresh = CorpusTables(spark, scratch_dir + "/fresh")
    fresh.refresh(_lines(spark, {1, 2, 3, 4, 5}), _entries(spark))
    for name in ("mentions", "edges", "communities"):
        assert _rows(tables.read(name)) == _rows(fresh.read(name))
    # The other book's rows were written once.
    assert spark.read.parquet(scratch_dir + "/t/edges").where("book_id = 2").select("run").distinct().count() == 1
