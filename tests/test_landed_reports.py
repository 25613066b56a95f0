"""Reports over landed lines checked against a plain-Python reading of the same lines."""

import base64
import datetime as dt
import decimal
import json

import pyarrow.parquet as pq
import pytest

from keyshelf.jobs import landed
from keyshelf.operators.lines import check_lines

TAGS = {"$int": "int", "$long": "long", "$decimal": "decimal", "$date": "date", "$timestamp": "timestamp", "$binary": "binary"}


def _rows(tables):
    return pq.read_table(f"{tables}/json_lines.parquet").to_pylist()


def _object(text):
    body = text[1:] if text.startswith("﻿") else text

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    if len(v) == 1 and next(iter(v)) in TAGS:
        return TAGS[next(iter(v))]
    return "object"


def _walk(v, path, seen):
    k = _kind(v)
    if path:
        seen.setdefault(path, set()).add(k)
    if k == "object":
        for name, sub in v.items():
            _walk(sub, f"{path}.{name}" if path else name, seen)
    elif k == "array":
        for item in v:
            _walk(item, path + "[]", seen)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines(request, data_root, spark):
    path = f"{data_root}/{request.param}"
    return _rows(path), spark.read.parquet(f"{path}/json_lines.parquet")


def test_schema_census(lines):
    rows, df = lines
    types, docs = {}, {}
    for r in rows:
        doc = _object(r["text"])
        if doc is None:
            continue
        seen = {}
        _walk(doc, "", seen)
        for p, ks in seen.items():
            types.setdefault(p, set()).update(ks)
            docs[p] = docs.get(p, 0) + 1
    got = {r["path"]: (r["types"], r["n_docs"]) for r in landed.schema_census(df).collect()}
    assert got == {p: (sorted(types[p]), docs[p]) for p in types}


def _tag(v, tag):
    return v[tag] if isinstance(v, dict) and tag in v else None


def test_decode(lines):
    rows, df = lines
    want = {}
    for r in rows:
        doc = _object(r["text"])
        if doc is None:
            continue
        ts = _tag(doc.get("created"), "$timestamp")
        dec = _tag(doc.get("declared"), "$decimal")
        plain = doc.get("declared")
        if dec is not None:
            dec = decimal.Decimal(dec).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        elif isinstance(plain, (int, float)) and not isinstance(plain, bool):
            dec = decimal.Decimal(str(plain)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        pieces = doc.get("pieces")
        pieces = int(pieces["$int"]) if isinstance(pieces, dict) and "$int" in pieces else (
            pieces if isinstance(pieces, int) and not isinstance(pieces, bool) else None)
        day = _tag(doc.get("ship_day"), "$date")
        f1 = _tag(doc.get("field1"), "$binary")
        want[(r["path"], r["line_no"])] = (
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00")) if ts else None,
            dec,
            pieces,
            dt.date.fromisoformat(day) if day else None,
            base64.b64decode(f1) if f1 is not None else None,
        )
    got = {}
    for r in landed.decoded_values(df).collect():
        created = r["created"].replace(tzinfo=dt.timezone.utc) if r["created"] is not None else None
        if created is not None and r["created"].tzinfo is not None:
            created = r["created"].astimezone(dt.timezone.utc)
        f1 = bytes(r["field1"]) if r["field1"] is not None else None
        got[(r["path"], r["line_no"])] = (created, r["declared"], r["pieces"], r["ship_day"], f1)
    assert got.keys() == want.keys()
    assert got == want


def test_duplicate_key_report(lines):
    rows, df = lines
    groups = {}
    for r in sorted(rows, key=lambda r: (r["path"], r["line_no"])):
        doc = _object(r["text"])
        if doc is None:
            continue
        key = doc.get("_id")
        if not isinstance(key, str) or key == "":
            continue
        groups.setdefault(key, []).append(r)
    want = {}
    for key, rs in groups.items():
        if len(rs) >= 2:
            texts = {(x["text"][1:] if x["text"].startswith("﻿") else x["text"]) for x in rs}
            want[key] = (len(rs), len(texts), rs[0]["path"], rs[0]["line_no"], max(x["arrived"] for x in rs))
    got = {
        r["_id"]: (r["n_lines"], r["n_versions"], r["first_path"], r["first_line_no"], r["last_arrived"])
        for r in landed.duplicate_keys(df).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:4] == want[k][:4], k
        assert got[k][4].timestamp() == want[k][4].timestamp(), k


@pytest.mark.parametrize("allow_case_clash", [False, True])
def test_good_lines_are_parsed_once(spark, allow_case_clash):
    lines = spark.createDataFrame([("f", 1, '{"_id":"a"}'), ("f", 2, "no object")], "path string, line_no long, text string")
    good = check_lines(lines, allow_case_clash=allow_case_clash).where("verdict IS NULL")
    assert good._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["key"] for r in good.collect()] == ["a"]
