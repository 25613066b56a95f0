"""Snapshots of a table: what readers see while it is written, and what two writers do to each other."""

import pytest

from keyshelf import fs
from keyshelf.operators import layout
from keyshelf.operators.layout import compact_table, merge_into_table, write_new_table
from keyshelf.operators.verify import layout_report
from keyshelf.plans.copy import copy_table
from keyshelf.sources.table import (
    TableMissingError,
    WriteConflictError,
    read_layout,
    read_table,
    read_version,
    restore_version,
    unused_folders,
    versions,
)


def docs(spark, values):
    return spark.createDataFrame(list(values.items()), "_id string, v int")


def stored(spark, path, **options):
    return {r["_id"]: r["v"] for r in read_table(spark, path, **options).collect()}


@pytest.fixture()
def table(spark, scratch):
    path = fs.join(scratch, "t")
    write_new_table(spark, docs(spark, {"a": 1, "b": 1, "n": 1, "x": 1}), path, ["m"])
    return path


def test_readers_see_the_table_before_or_after_a_merge(spark, table, monkeypatch):
    old = {"a": 1, "b": 1, "n": 1, "x": 1}
    opened_before = read_table(spark, table)
    commit_load, seen = layout.commit_load, []

    def look_then_commit(*args):
        seen.append(stored(spark, table))
        return commit_load(*args)

    monkeypatch.setattr(layout, "commit_load", look_then_commit)
    merge_into_table(spark, docs(spark, {"b": 2, "c": 2, "x": 2}), table)
    assert seen == [old]
    assert {r["_id"]: r["v"] for r in opened_before.collect()} == old
    assert stored(spark, table) == {"a": 1, "b": 2, "c": 2, "n": 1, "x": 2}
    assert stored(spark, table, version=1) == old


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, table, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(layout, "commit_load", stop)
        merge_into_table(spark, docs(spark, {"b": 2}), table)
    assert stored(spark, table)["b"] == 1
    assert len(unused_folders(spark, table)) == 1
    merge_into_table(spark, docs(spark, {"b": 2}), table)
    assert stored(spark, table)["b"] == 2


@pytest.mark.parametrize("other_key, conflict", [("y", False), ("a", True)])
def test_two_writers(spark, table, monkeypatch, other_key, conflict):
    """Another merge finishes while one is being written."""
    write_load = layout.write_load

    def write_while_another_finishes(*args):
        monkeypatch.setattr(layout, "write_load", write_load)
        merge_into_table(spark, docs(spark, {other_key: 3}), table)
        return write_load(*args)

    monkeypatch.setattr(layout, "write_load", write_while_another_finishes)
    if conflict:
        with pytest.raises(WriteConflictError):
            merge_into_table(spark, docs(spark, {"b": 2}), table)
        assert stored(spark, table) == {"a": 3, "b": 1, "n": 1, "x": 1}
        assert len(unused_folders(spark, table, keep=2)) == 0
    else:
        merge_into_table(spark, docs(spark, {"b": 2}), table)
        assert stored(spark, table) == {"a": 1, "b": 2, "n": 1, "x": 1, "y": 3}


def test_earlier_versions_can_be_restored_and_given_up(spark, table):
    merge_into_table(spark, docs(spark, {"b": 2}), table)
    merge_into_table(spark, docs(spark, {"x": 3}), table)
    restore_version(spark, table, 2)
    assert versions(spark, table) == [1, 2, 3, 4]
    assert stored(spark, table) == stored(spark, table, version=2) == {"a": 1, "b": 2, "n": 1, "x": 1}
    unused = unused_folders(spark, table)
    assert len([u for u in unused if u.endswith(".json")]) == 3
    assert [u for u in unused if "_load=" in u] == [fs.join(table, f"_load={read_version(spark, table, 3).ranges[1]}")]
    for folder in unused:
        fs.delete_tree(spark, folder)
    assert stored(spark, table) == {"a": 1, "b": 2, "n": 1, "x": 1}
    with pytest.raises(TableMissingError):
        read_table(spark, table, version=1)


def test_a_named_load_is_applied_once(spark, table):
    merge_into_table(spark, docs(spark, {"b": 2}), table, applies=["monday"])
    merge_into_table(spark, docs(spark, {"b": 3}), table, applies=["tuesday"])
    merge_into_table(spark, docs(spark, {"b": 2}), table, applies=["monday"])
    assert stored(spark, table)["b"] == 3
    assert read_version(spark, table).applied == ["monday", "tuesday"]


def test_all_documents_can_be_removed(spark, table):
    gone = docs(spark, {"a": 1, "b": 1, "n": 1, "x": 1}).selectExpr("_id", "true as gone")
    merge_into_table(spark, gone, table, remove="gone")
    assert stored(spark, table) == {} and read_layout(spark, table).split_points == ["m"]


def test_a_copy_keeps_the_ranges_it_overlaps(spark, scratch):
    src = fs.join(scratch, "src")
    write_new_table(spark, docs(spark, {f"k{n:03d}": n for n in range(100)}), src, ["k010", "k020", "k030", "k090"])
    copy_table(spark, src, fs.join(scratch, "all"))
    assert read_layout(spark, fs.join(scratch, "all")).split_points == ["k010", "k020", "k030", "k090"]
    copy_table(spark, src, fs.join(scratch, "some"), start_key="k029", end_key="k015")
    assert read_layout(spark, fs.join(scratch, "some")).split_points == ["k020"]
    assert sorted(stored(spark, fs.join(scratch, "some"))) == [f"k{n:03d}" for n in range(15, 30)]


def test_small_changes_lie_beside_their_ranges(spark, table):
    before = read_version(spark, table)
    merge_into_table(spark, docs(spark, {"b": 2, "c": 2}), table, beside=True)
    gone = docs(spark, {"a": 0, "c": 0}).selectExpr("_id", "_id = 'a' as gone", "5 as v")
    merge_into_table(spark, gone, table, remove="gone", beside=True)
    state = read_version(spark, table)
    assert state.ranges == before.ranges and list(state.changes) == [0]
    assert stored(spark, table) == {"b": 2, "c": 5, "n": 1, "x": 1}
    assert stored(spark, table, start_key="b", end_key="b") == {"b": 2}
    assert stored(spark, table, version=1) == {"a": 1, "b": 1, "n": 1, "x": 1}
    # A removed document can come back, and a merge that rewrites the range takes its changes in.
    merge_into_table(spark, docs(spark, {"a": 7}), table, beside=True)
    merge_into_table(spark, docs(spark, {"d": 8}), table)
    assert stored(spark, table) == {"a": 7, "b": 2, "c": 5, "d": 8, "n": 1, "x": 1}
    assert read_version(spark, table).changes == {}


def test_compaction_rewrites_much_changed_ranges(spark, table):
    merge_into_table(spark, docs(spark, {"a": 2, "b": 2, "x": 2}), table, beside=True)
    expected = {"a": 2, "b": 2, "n": 1, "x": 2}
    with pytest.raises(ValueError, match="compact_table"):
        layout_report(spark, table)
    compact_table(spark, table, share=0.5)
    assert list(read_version(spark, table).changes) == [1] and stored(spark, table) == expected
    compact_table(spark, table)
    assert read_version(spark, table).changes == {} and stored(spark, table) == expected
    assert all(r["sorted"] and r["in_bounds"] for r in layout_report(spark, table).collect())
    assert compact_table(spark, table).number == read_version(spark, table).number


def test_small_changes_conflict_with_a_rewrite_of_their_range(spark, table):
    base = read_version(spark, table)
    merge_into_table(spark, docs(spark, {"b": 2}), table, beside=True)
    with pytest.raises(WriteConflictError):
        merge_into_table(spark, docs(spark, {"a": 3}), table, base=base)
    merge_into_table(spark, docs(spark, {"x": 3}), table, base=base, beside=True)
    assert stored(spark, table) == {"a": 1, "b": 2, "n": 1, "x": 3}
