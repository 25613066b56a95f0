import tracemalloc

import pyarrow as pa
import pytest

from keyshelf.functions.json_text import document_paths, inspect_line, verdicts

# Made-up JSON lines for the test, including deliberately broken ones.
CASES = [
    ('{"_id":"a","x":1}', (None, "a")),
    ('﻿{"_id":"a"}', (None, "a")),
    ("   \t", ("blank", None)),
    ("", ("blank", None)),
    ('{"_id":"a","x":NaN}', ("malformed", None)),
    ("{'_id':'a'}", ("malformed", None)),
    ('{"_id":"a",}', ("malformed", None)),
    ('{"_id":"a"}{"_id":"b"}', ("malformed", None)),
    ('{"_id":"a"', ("malformed", None)),
    ("[1,2]", ("not_object", None)),
    ('"text"', ("not_object", None)),
    ('{"x":1}', ("missing_key", None)),
    ('{"_id":null}', ("missing_key", None)),
    ('{"_id":7}', ("bad_key", None)),
    ('{"_id":""}', ("bad_key", None)),
    ('{"_id":"a","note":1,"Note":2}', ("case_clash", "a")),
    ('{"_id":"a","o":{"k":1,"K":2}}', ("case_clash", "a")),
    ('{"_id":"a","x":1,"x":2}', ("duplicate_name", "a")),
    ('{"_id":" a "}', (None, " a ")),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_inspect_line(line, expected):
    assert inspect_line(line, "_id") == expected


def test_document_paths():
    rows = document_paths('{"a":{"$int":"3"},"l":[{"s":1},{"s":"x"},null],"o":{"b":true,"n":1.5},"z":null}')
    pairs = {(r["path"], r["kind"]) for r in rows}
    assert ("a", "int") in pairs and ("l", "array") in pairs
    assert {("l[]", "object"), ("l[]", "null"), ("l[].s", "integer"), ("l[].s", "string")} <= pairs
    assert ("o.n", "number") in pairs and ("o.b", "boolean") in pairs and ("z", "null") in pairs
    assert sum(r["first"] for r in rows if r["path"] == "l[]") == 1
    assert document_paths("[1]") is None


def test_long_lines_are_not_all_held_as_strings():
    # Made-up lines of 100 KB.
    lines = pa.array(['{"_id":"%d","note":"%s"}' % (i, "é" * 50_000) for i in range(200)])
    tracemalloc.start()
    try:
        found = verdicts(lines, "_id").to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"verdict": None, "key": str(i)} for i in range(200)]
    assert peak < lines.nbytes / 10
