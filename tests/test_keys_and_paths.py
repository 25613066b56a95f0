import bisect

import pytest
from pyspark.sql import functions as F

from keyshelf.functions import keys
from keyshelf.functions.keys import key_predicate, ordered_bounds, range_id_of
from keyshelf.functions.paths import parse_paths, path_tree, project_paths

# Keys in ascending code point order, including an empty key and astral characters.
EDGE_KEYS = ["", "-1", "10", "9", "Z", "a", "～", "\U0001F600"]


def test_edge_keys_sort_like_python(spark):
    df = spark.createDataFrame([(k,) for k in reversed(EDGE_KEYS)], "_id string")
    assert [r[0] for r in df.orderBy("_id").collect()] == sorted(EDGE_KEYS) == EDGE_KEYS


@pytest.mark.parametrize("limit", [128, 0])
def test_range_id_matches_bisect(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "TREE_LIMIT", limit)
    points = ["10", "Z", "～"]
    df = spark.createDataFrame([(k,) for k in EDGE_KEYS] + [(None,)], "_id string")
    got = {r[0]: r[1] for r in df.select("_id", range_id_of(F.col("_id"), points)).collect()}
    for k in EDGE_KEYS:
        assert got[k] == bisect.bisect_right(points, k), k
    assert got[None] == 0


def test_split_points_must_increase():
    with pytest.raises(ValueError):
        range_id_of(F.col("_id"), ["b", "a"])


def test_bounds(spark):
    assert ordered_bounds("z", "a") == ("a", "z")
    df = spark.createDataFrame([(k,) for k in EDGE_KEYS], "_id string")
    picked = [r[0] for r in df.where(key_predicate(F.col("_id"), "a", "Z")).orderBy("_id").collect()]
    assert picked == ["Z", "a"]
    assert key_predicate(F.col("_id"), None, None) is None


def test_path_parsing():
    assert parse_paths(" a , b.c ,") == ["a", "b.c"]
    assert parse_paths("") is None
    assert path_tree(["a.b", "a", "c.d.e"]) == {"a": True, "c": {"d": {"e": True}}}


def test_project_paths_keeps_null_structs_and_lists(spark):
    schema = "_id string, s struct<k:bigint, f:struct<p:string, q:string>>, l array<struct<x:int, y:int>>, n int"
    rows = [
        ("a", (1, ("p", "q")), [(1, 2), None, (3, None)], 5),
        ("b", None, None, None),
        ("c", (None, None), [], 7),
    ]
    df = spark.createDataFrame(rows, schema)
    out = project_paths(df, "s.f.q, l.x, missing, s.zz, n")
    assert out.columns == ["_id", "s", "l", "n"]
    assert out.schema["s"].dataType.simpleString() == "struct<f:struct<q:string>>"
    got = {r["_id"]: r.asDict(recursive=True) for r in out.collect()}
    assert got["a"]["s"] == {"f": {"q": "q"}}
    assert got["a"]["l"] == [{"x": 1}, None, {"x": 3}]
    assert got["b"]["s"] is None and got["b"]["l"] is None
    assert got["c"]["s"] == {"f": None}
    assert got["c"]["l"] == []
