"""Strict checks of JSON text, run as UDFs over Arrow batches.

Spark's own JSON readers are lenient in ways an import must not be: they
accept a second value after the first on one line, and they cannot see two
field names that differ only in case.  These helpers parse each line once with
Python's standard, strict parser (no NaN or Infinity, no single quotes, no
trailing commas, nothing after the value) and return only a short verdict;
the typed decoding of good lines stays in the JVM (``parse_json``).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

# Python workers need not have this package installed: its functions travel
# with the UDFs that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "﻿"
JSON_SPACE = " \t\r\n"

# Verdicts, in the order they are checked.
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"
BAD_KEY = "bad_key"
CASE_CLASH = "case_clash"
DUPLICATE_KEY = "duplicate_key"
# Internal: a field name repeated exactly; reported as a case clash.
DUPLICATE_NAME = "duplicate_name"
BLANK = "blank"


def strip_bom(text: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def _reject_constant(name):
    raise ValueError(f"non-standard number {name}")


def inspect_line(text: str | None, key_field: str) -> tuple[str | None, str | None]:
    """(verdict, key) for one line; verdict None means the line is good."""
    if text is None:
        return BLANK, None
    if text.startswith(BOM):
        text = text[1:]
    if not text.strip(JSON_SPACE):
        return BLANK, None
    seen = {"dup": False, "clash": False}

    def pairs_hook(pairs):
        names = [k for k, _ in pairs]
        if len(set(names)) != len(names):
            seen["dup"] = True
        lowered = [k.lower() for k in names]
        if len(set(lowered)) != len(lowered):
            seen["clash"] = True
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=pairs_hook, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MALFORMED, None
    if not isinstance(value, dict):
        return NOT_OBJECT, None
    key = value.get(key_field)
    if key is None:
        return MISSING_KEY, None
    if not isinstance(key, str) or key == "" or any("\ud800" <= c <= "\udfff" for c in key):
        return BAD_KEY, None  # half a surrogate pair is no text that a table could store
    if seen["dup"]:
        return DUPLICATE_NAME, key
    if seen["clash"]:
        return CASE_CLASH, key
    return None, key


def verdicts(lines: pa.Array, key_field: str) -> pa.Array:
    """(verdict, key) of each line; one line at a time becomes a Python string, as lines can be long."""
    found = [inspect_line(line.as_py(), key_field) for line in lines]
    columns = [pa.array([row[i] for row in found], pa.string()) for i in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["verdict", "key"])


def line_verdict(text: Column, key_field: str = "_id") -> Column:
    """Struct<verdict string, key string> for each line of JSON text."""

    @arrow_udf("verdict string, key string")
    def check(lines: pa.Array) -> pa.Array:
        return verdicts(lines, key_field)

    # Spark copies a deterministic function into each filter and column that uses its result, and every
    # copy parses all lines again in Python workers of its own.
    return check.asNondeterministic()(text)


# --------------------------------------------------------------------- schema census

TAG_KINDS = {"$int": "int", "$long": "long", "$decimal": "decimal", "$date": "date", "$timestamp": "timestamp", "$binary": "binary"}


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    if isinstance(value, dict):
        if len(value) == 1:
            (name,) = value
            if name in TAG_KINDS:
                return TAG_KINDS[name]
        return "object"
    return "string"


def _walk(value, path: str, out: set) -> None:
    kind = _kind(value)
    if path:
        out.add((path, kind))
    if kind == "object":
        for name, sub in value.items():
            _walk(sub, f"{path}.{name}" if path else name, out)
    elif kind == "array":
        for item in value:
            _walk(item, path + "[]", out)


def document_paths(text: str | None) -> list[tuple[str, str]] | None:
    """Distinct (path, kind) pairs of one strict JSON object, or None."""
    if text is None:
        return None
    if text.startswith(BOM):
        text = text[1:]
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    out: set = set()
    _walk(value, "", out)
    rows, last = [], None
    for p, k in sorted(out):
        rows.append({"path": p, "kind": k, "first": int(p != last)})
        last = p
    return rows


def path_kinds(text: Column) -> Column:
    """For each line: its distinct (path, kind) pairs, ``first`` marking one pair
    per path; null if the line is not one strict JSON object."""

    @pandas_udf("array<struct<path:string,kind:string,first:int>>")
    def kinds(lines: pd.Series) -> pd.Series:
        return pd.Series([document_paths(t) for t in lines])

    return kinds(text)
