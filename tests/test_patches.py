"""Partial updates from files of JSON patches, on made-up documents."""

import json
import os

import pytest
from pyspark.sql import Row

from keyshelf import fs
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.plans.patch import patch_from_json
from keyshelf.sources.table import WriteConflictError, read_layout, read_table, read_version

SCHEMA = "_id string, n int, tags array<string>, note string, a struct<x: int, b: struct<y: string, z: string>>"
STORED = [
    ("k1", 1, ["t"], "one", (1, ("y1", "z1"))),
    ("k2", 2, None, "two", None),
    ("k3", 3, ["u"], "three", (3, None)),
    ("k9", 9, ["v"], "nine", (9, ("y9", "z9"))),
]


def land(folder, files):
    os.makedirs(folder)
    for at, (name, patches) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as out:
            out.writelines((p if isinstance(p, str) else json.dumps(p)) + "\n" for p in patches)
        os.utime(path, (1_000_000 + at, 1_000_000 + at))


def patched(stored, patch):
    """The stored value after one patch, as nested dictionaries."""
    if not isinstance(patch, dict) or list(patch)[:1] in (["$int"], ["$binary"]):
        return patch
    merged = dict(stored) if isinstance(stored, dict) and "$int" not in stored else {}
    return merged | {name: patched(merged.get(name), value) for name, value in patch.items()}


def plain(value):
    return {k: plain(v) for k, v in value.asDict().items()} if isinstance(value, Row) else value


def full(doc):
    """A document with every field of the table after the patches."""
    def struct(value, names):
        return {n: value.get(n) for n in names} if isinstance(value, dict) and "$int" not in value else None

    out = struct(doc, ("_id", "n", "tags", "note", "a", "extra"))
    out["n"] = int(out["n"]["$int"]) if isinstance(out["n"], dict) else out["n"]
    out["a"] = struct(out["a"], ("x", "b"))
    if out["a"]:
        out["a"]["b"] = struct(out["a"]["b"], ("y", "z"))
    return out


@pytest.fixture()
def table(spark, scratch):
    path = fs.join(scratch, "table")
    write_new_table(spark, spark.createDataFrame(STORED, SCHEMA), path, ["k3", "k5"])
    return path


def test_patches_merge_in_order(spark, scratch, table):
    early = [
        {"_id": "k1", "n": {"$int": "7"}, "a": {"b": {"y": "new"}}},
        "",
        {"_id": "k1", "a": None, "Note": "other name"},
        {"_id": "k2", "a": {}, "tags": []},
        "not json",
        {"_id": "k3", "a": {"$int": "3"}, "note": None},
    ]
    late = [
        {"_id": "k1", "a": {"b": {"z": "back"}}, "extra": "e"},
        {"_id": "k2", "a": {"b": None, "x": 5}, "tags": ["p", "q"]},
        {"_id": "", "n": 5},
        {"_id": "k2", "n": 1, "N": 2},
        {"_id": "k3", "a": {"x": 4}},
        {"_id": "k4", "a": {"b": {}}},
        {"_id": "k4 ", "note": "another key"},
    ]
    src = fs.join(scratch, "landing").removeprefix("file:")
    land(src, [("z.jsonl", early), ("a.jsonl", late)])
    expected = {d["_id"]: d for d in (plain(r) for r in spark.createDataFrame(STORED, SCHEMA).collect())}
    for patch in [p for p in early + late if isinstance(p, dict) and p["_id"] and "N" not in p]:
        expected[patch["_id"]] = patched(expected.get(patch["_id"]), patch)
    fields = spark.createDataFrame([], "_id string, extra string").schema
    for _ in range(2):  # applying the same files again changes nothing
        patch_from_json(spark, src, table, schema=fields)
        found = [plain(r) for r in read_table(spark, table).collect()]
        assert len(found) == len(expected)
        assert {d["_id"]: d for d in found} == {key: full(doc) for key, doc in expected.items()}
        assert read_layout(spark, table).split_points == ["k3", "k5"]


def test_no_patches_and_a_meanwhile_write(spark, scratch, table):
    src = fs.join(scratch, "empty").removeprefix("file:")
    land(src, [("a.jsonl", ["", "[]"])])
    patch_from_json(spark, src, table)
    assert read_table(spark, table).count() == len(STORED)
    before = read_version(spark, table)
    changed = spark.createDataFrame([("k1", 5)], "_id string, n int")
    merge_into_table(spark, changed, table)
    with pytest.raises(WriteConflictError):
        merge_into_table(spark, changed, table, base=before)
