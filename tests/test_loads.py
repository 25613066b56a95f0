"""Numbered loads with a change log, and taking one back."""

import pytest

from keyshelf import fs
from keyshelf.operators.layout import write_new_table
from keyshelf.plans import loads
from keyshelf.sources.table import read_table, versions

SCHEMA = "_id string, v int"


@pytest.fixture()
def table(spark, scratch):
    path = fs.join(scratch, "t")
    write_new_table(spark, spark.createDataFrame([("a", 0), ("b", 0), ("x", 0)], SCHEMA), path, ["m"])
    return path


def batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, batch_pos long, _id string, v int")


def stored(spark, path, **options):
    return {r["_id"]: r["v"] for r in read_table(spark, path, **options).collect()}


ROWS = [
    (1, 0, "a", 1), (1, 1, "a", 2), (1, 2, "x", 0), (2, 0, "a", 3), (2, 1, "c", 3), (2, 2, "b", 3),
    (3, 0, "b", 3), (3, 1, "d", 4), (4, 0, "d", 5),
]


def changes(spark, table, log, seen=None):
    found = loads.changes_after(spark, table, log, seen).selectExpr("load", "_id", "change", "before.v", "after.v as w")
    return {tuple(r) for r in found.collect()}


def test_log_and_table_after_a_stop(spark, table, monkeypatch):
    log = fs.join(table, "_changes")

    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(loads, "merge_into_table", stop)
        loads.apply_loads(spark, batches(spark, ROWS), table, log)
    assert stored(spark, table) == {"a": 0, "b": 0, "x": 0}
    loads.apply_loads(spark, batches(spark, ROWS[:6]), table, log)
    loads.apply_loads(spark, batches(spark, ROWS), table, log)
    loads.apply_loads(spark, batches(spark, ROWS), table, log)
    assert stored(spark, table) == {"a": 3, "b": 3, "c": 3, "d": 5, "x": 0}
    first = {(1, "a", "replaced", 0, 2), (2, "a", "replaced", 2, 3), (2, "b", "replaced", 0, 3), (2, "c", "added", None, 3)}
    later = {(3, "d", "added", None, 4), (4, "d", "replaced", 4, 5)}
    assert changes(spark, table, log) == first | later
    assert changes(spark, table, log, seen=2) == later


def test_undo_keeps_what_later_loads_wrote(spark, table):
    log = fs.join(table, "_changes")
    loads.apply_loads(spark, batches(spark, ROWS), table, log)
    before = versions(spark, table)[-1]
    assert {r[0] for r in loads.undo_load(spark, table, log, 2).collect()} == {"a", "c"}
    # load 3 wrote the same "b" again, so it stays
    assert stored(spark, table) == {"a": 2, "b": 3, "d": 5, "x": 0}
    assert stored(spark, table, version=before) == {"a": 3, "b": 3, "c": 3, "d": 5, "x": 0}
    loads.undo_load(spark, table, log, 2)
    assert versions(spark, table)[-1] == before + 1
    loads.undo_load(spark, table, log, 1)
    assert stored(spark, table) == {"a": 0, "b": 3, "d": 5, "x": 0}
    loads.undo_load(spark, table, log, 3)
    assert stored(spark, table) == {"a": 0, "b": 0, "d": 5, "x": 0}
    assert loads.undo_load(spark, table, log, 99).count() == 0
