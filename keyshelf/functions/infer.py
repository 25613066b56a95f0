"""Deriving a schema from JSON documents, and bringing the documents into it.

Every value has a kind, and every field the set of kinds it takes anywhere. Sets merge by union, so the schema
of any number of documents comes from one aggregation of distinct (path, kind) pairs. Whole numbers of any form
give a whole-number type, other numbers a decimal or a double, and a type tag its type. A field whose kinds
have no common type becomes text that keeps every value as written.

Names are case-sensitive, but Spark's columns usually are not. Of names that differ only in case, the first in
code-point order keeps its name and the others get a number behind it. Each column's metadata holds the name in
the documents and the kinds that were found.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME, KINDS = "source_name", "kinds"
NUMBER = re.compile(r"-?(\d+)(?:\.(\d+))?")
# Python calls that the most deeply nested document may take.
DEEPEST = 10_000
TAG_TYPES = {"$date": DateType(), "$timestamp": TimestampType(), "$binary": BinaryType()}


def _whole(value: int) -> str:
    return "int" if -(2**31) <= value < 2**31 else "long" if -(2**63) <= value < 2**63 else "number"


def tag_of(value: dict) -> str | None:
    """The type tag of an object that is a tagged value."""
    if len(value) == 1:
        ((name, inner),) = value.items()
        if name[:1] == "$" and isinstance(inner, str):
            return name
    return None


def tag_kind(tag: str, text: str) -> str:
    """The kind of a tagged value; ``text`` when its text does not fit the tag."""
    try:
        if tag in ("$int", "$long"):
            return tag[1:] if text == str(int(text)) and _whole(int(text)) in ("int", tag[1:]) else "text"
        if tag == "$decimal" and (digits := NUMBER.fullmatch(text)):
            return f"decimal {len(digits[1])} {len(digits[2] or '')}"
        if tag == "$date" and len(text) == 10:
            return dt.date.fromisoformat(text) and tag
        if tag == "$timestamp" and text.endswith("Z"):
            return dt.datetime.fromisoformat(text) and tag
        if tag == "$binary" and base64.b64encode(base64.b64decode(text, validate=True)).decode() == text:
            return tag
    except (ValueError, binascii.Error):
        pass
    return "text"


def kinds_in(value: object, path: tuple, found: set) -> None:
    """Add the (path, kind) pairs of a parsed value; a list's elements are at step None."""
    if value is None:
        kind = "null"
    elif isinstance(value, bool):
        kind = "boolean"
    elif isinstance(value, int):
        kind = "plain " + _whole(value)
    elif isinstance(value, float):
        kind = "plain number"
    elif isinstance(value, str):
        kind = "text"
    elif isinstance(value, list):
        kind = "list"
        for item in value:
            kinds_in(item, (*path, None), found)
    elif tag := tag_of(value):
        kind = tag_kind(tag, value[tag])
    else:
        kind = "object"
        for name, inner in value.items():
            kinds_in(inner, (*path, name), found)
    found.add((path, kind))


@dataclass
class Shape:
    """What is known of a field: its kinds, and its own fields or elements."""

    kinds: set[str] = field(default_factory=set)
    fields: dict[str | None, "Shape"] = field(default_factory=dict)

    def add(self, path: list, kind: str) -> None:
        at = self
        for step in path:
            at = at.fields.setdefault(step, Shape())
        at.kinds.add(kind)

    def dtype(self) -> DataType:
        """The type that holds every value, or text."""
        kinds = self.kinds - {"null"}
        bare = {k.removeprefix("plain ") for k in kinds}
        if kinds == {"object"} and self.fields:
            return StructType(self.struct_fields())
        if kinds == {"list"}:
            return ArrayType(self.fields[None].dtype() if None in self.fields else StringType())
        if kinds == {"boolean"}:
            return BooleanType()
        if len(kinds) == 1 and min(kinds) in TAG_TYPES:
            return TAG_TYPES[min(kinds)]
        if kinds and bare <= {"int", "long"}:
            return IntegerType() if kinds == {"int"} else LongType()
        decimals = [list(map(int, k.split()[1:])) for k in kinds if k.startswith("decimal")]
        if kinds and bare - {k for k in bare if k.startswith("decimal")} <= {"int", "long", "number"}:
            whole = max([d[0] for d in decimals] + [19 for k in bare if k in ("int", "long")], default=0)
            scale = max([d[1] for d in decimals], default=0)
            fits = whole + scale <= 38 and "number" not in bare
            return DecimalType(whole + scale, scale) if fits else DoubleType()
        return StringType()

    def struct_fields(self, taken: tuple[str, ...] = ()) -> list[StructField]:
        return [
            StructField(column, self.fields[name].dtype(), True, {SOURCE_NAME: name, KINDS: sorted(self.fields[name].kinds)})
            for name, column in self.columns(taken).items()
        ]

    def columns(self, taken: tuple[str, ...] = ()) -> dict[str, str]:
        """The column of each field; names that are taken, ignoring case, get a number."""
        used, found = {name.lower() for name in taken}, {}
        for name in sorted(self.fields):
            column, number = name, 2
            while column.lower() in used:
                column, number = f"{name}~{number}", number + 1
            used.add(column.lower())
            found[name] = column
        return found

    def settler(self, taken: tuple[str, ...] = ()) -> Callable:
        """A function that turns a parsed value, and the same with numbers as written, into its column's form."""
        dtype = self.dtype()
        if isinstance(dtype, StructType):
            inner = {n: (c, self.fields[n].settler()) for n, c in self.columns(taken).items()}
            return lambda v, w: v and {inner[n][0]: inner[n][1](x, w[n]) for n, x in v.items() if n in inner}
        if isinstance(dtype, ArrayType) and None in self.fields:
            item = self.fields[None].settler()
            return lambda v, w: v and [item(x, y) for x, y in zip(v, w)]
        if isinstance(dtype, StringType):
            return lambda v, w: _as_text(v, w)
        if isinstance(dtype, (IntegerType, LongType)):
            return lambda v, w: int(next(iter(v.values()))) if isinstance(v, dict) else v
        if isinstance(dtype, DoubleType):
            return lambda v, w: v if v is None else _as_double(next(iter(v.values())) if isinstance(v, dict) else v)
        if isinstance(dtype, DecimalType):
            return lambda v, w: v if v is None else {"$decimal": next(iter(v.values())) if isinstance(v, dict) else w}
        return lambda v, w: v


def _as_double(value: object) -> float | str:
    number = float(value)
    return number if abs(number) < float("inf") else "Infinity" if number > 0 else "-Infinity"


def _as_text(value: object, written: object) -> str | None:
    """A value as it was written: the inner text of a tag, and JSON text for lists and objects."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, dict) and (tag := tag_of(value)):
        return value[tag]
    return json.dumps(value, ensure_ascii=False) if isinstance(value, (dict, list)) else written


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), DEEPEST))
    seen: set = set()
    for batch in batches:
        found: set = set()
        for text in batch.column("body").to_pylist():
            kinds_in(json.loads(text), (), found)
        new = list(found - seen)
        seen |= found
        paths = pa.array([list(path) for path, _ in new], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([paths, pa.array([kind for _, kind in new], pa.string())], ["path", "kind"])


def infer_shape(good: DataFrame) -> Shape:
    """The common shape of all documents in the text column ``body``, which hold one JSON object each.

    The driver gets one row per field path and kind, so documents must not use data as field names.
    """
    shape = Shape({"object"})
    for path, kind in good.select("body").mapInArrow(_kinds, "path array<string>, kind string").distinct().collect():
        shape.add(path, kind)
    return shape


def settled(body: Column, shape: Shape, taken: tuple[str, ...]) -> Column:
    """Each document as JSON text in which every value has the form of its column's type."""
    settle = shape.settler(taken)

    @pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), DEEPEST))

        def one(text: str | None) -> str | None:
            if text is None:
                return None
            written = json.loads(text, parse_int=str, parse_float=str)
            return json.dumps(settle(json.loads(text), written), ensure_ascii=False)

        return texts.map(one)

    return run(body)


def shape_schema(shape: Shape, taken: tuple[str, ...]) -> StructType:
    """The columns of all top-level fields, none of them named like ``taken``."""
    return StructType(shape.struct_fields(taken))
