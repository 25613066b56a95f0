"""Type-tagged JSON: a lossless text form for typed documents.

Plain JSON has strings, numbers, booleans, objects, arrays and null.  Types it
cannot tell apart are written as one-field objects whose name is a tag::

    tinyint   {"$byte":"1"}        smallint  {"$short":"1"}
    int       {"$int":"3"}         bigint    {"$long":"40404"}
    float     {"$float":"1.5"}     decimal   {"$decimal":"12.30"}   (column scale kept)
    binary    {"$binary":"AP8="}   (standard base64 with padding, no line breaks)
    date      {"$date":"2026-01-31"}
    timestamp {"$timestamp":"2026-01-31T04:05:06.000007Z"}   (UTC, six digits)
    timestamp_ntz {"$timestamp_ntz":"2026-01-31T04:05:06.000007"}
    interval day to second {"$interval":"INTERVAL '1 02:03:04' DAY TO SECOND"}

Strings, doubles and booleans are untagged (NaN and infinities as the strings
"NaN", "Infinity", "-Infinity"); structs, lists and string-keyed maps recurse;
variants are written as their own JSON.  A null field is omitted and a null
list element stays ``null``.

Encoding is one ``to_json`` over an expression built from the schema and
decoding is a ``parse_json`` followed by typed ``variant_get`` calls, so both
directions run inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from keyshelf.functions.schema import qcol

# Tag names, in the order of the table in the module docstring.
TAGS = {
    ByteType: "$byte",
    ShortType: "$short",
    IntegerType: "$int",
    LongType: "$long",
    FloatType: "$float",
    DecimalType: "$decimal",
    BinaryType: "$binary",
    DateType: "$date",
    TimestampType: "$timestamp",
    TimestampNTZType: "$timestamp_ntz",
    DayTimeIntervalType: "$interval",
}
TAG_NAMES = frozenset(TAGS.values())

_DAY_US = 86_400_000_000


def utc_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, whatever the session time zone."""
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(_DAY_US))
    days = ((us - rem) / F.lit(_DAY_US)).cast("int")
    day = F.date_from_unix_date(days).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        day,
        (rem / F.lit(3_600_000_000)).cast("long"),
        F.pmod((rem / F.lit(60_000_000)).cast("long"), F.lit(60)),
        F.pmod((rem / F.lit(1_000_000)).cast("long"), F.lit(60)),
        F.pmod(rem, F.lit(1_000_000)),
    )


def _tag(col: Column, tag: str, text: Column) -> Column:
    return F.when(col.isNotNull(), F.struct(text.alias(tag)))


def tagged(col: Column, dtype: DataType) -> Column:
    """An expression whose ``to_json`` is the tagged form of ``col``."""
    if isinstance(dtype, (StringType, BooleanType, DoubleType, NullType, VariantType)):
        return col
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            if f.name in TAG_NAMES:
                raise ValueError(f"field name {f.name!r} is reserved for type tags")
        return F.when(
            col.isNotNull(),
            F.struct(*[tagged(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda x: tagged(x, dtype.elementType))
    if isinstance(dtype, MapType):
        if not isinstance(dtype.keyType, StringType):
            raise TypeError("only maps with string keys can be written as JSON objects")
        return F.transform_values(col, lambda k, v: tagged(v, dtype.valueType))
    if isinstance(dtype, BinaryType):
        # to_json writes binary values as padded standard base64
        return _tag(col, "$binary", col)
    if isinstance(dtype, TimestampType):
        return _tag(col, "$timestamp", utc_timestamp_text(col))
    if isinstance(dtype, TimestampNTZType):
        return _tag(col, "$timestamp_ntz", F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    for cls, tag in TAGS.items():
        if isinstance(dtype, cls):
            return _tag(col, tag, col.cast("string"))
    raise TypeError(f"no tagged JSON form for {dtype.simpleString()}")


def encode_columns(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One compact tagged-JSON object per row, fields in schema order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(types)
    for name in names:
        if name in TAG_NAMES:
            raise ValueError(f"field name {name!r} is reserved for type tags")
    doc = F.struct(*[tagged(qcol(n), types[n]).alias(n) for n in names])
    return F.to_json(doc, {"ignoreNullFields": "true"})


def encode_documents(df: DataFrame, columns: list[str] | None = None, out: str = "value") -> DataFrame:
    """Replace each row by its tagged JSON text in column ``out``."""
    return df.select(encode_columns(df, columns).alias(out))


# --------------------------------------------------------------------------- decode

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, _path(name), "variant")


def _tag_text(v: Column, tag: str) -> Column:
    return F.try_variant_get(v, _path(tag), "string")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def decoded(v: Column, dtype: DataType) -> Column:
    """Typed value of a variant holding tagged (or plain) JSON.

    Each type takes its tag or the plain JSON value of the matching kind;
    any other form gives null, as does a JSON null or an absent field.
    """
    kind = _kind(v)
    if isinstance(dtype, VariantType):
        return F.when(~F.is_variant_null(v), v)
    if isinstance(dtype, StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, DoubleType):
        text = F.try_variant_get(v, "$", "string")
        return (
            F.when(_is_number(kind), F.try_variant_get(v, "$", "double"))
            .when((kind == "STRING") & text.isin("NaN", "Infinity", "-Infinity"), text.cast("double"))
        )
    if isinstance(dtype, FloatType):
        return F.when(_is_number(kind), F.try_variant_get(v, "$", "float")).otherwise(
            _tag_text(v, "$float").try_cast("float")
        )
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        tag = TAGS[type(dtype)]
        name = dtype.simpleString()
        return F.when(_is_integer(kind), F.try_variant_get(v, "$", name)).otherwise(
            _tag_text(v, tag).try_cast(name)
        )
    if isinstance(dtype, DecimalType):
        name = dtype.simpleString()
        return F.when(_is_number(kind), F.try_variant_get(v, "$", name)).otherwise(
            _tag_text(v, "$decimal").try_cast(name)
        )
    if isinstance(dtype, BinaryType):
        return F.try_to_binary(_tag_text(v, "$binary"), F.lit("base64"))
    if isinstance(dtype, DateType):
        return _tag_text(v, "$date").try_cast("date")
    if isinstance(dtype, TimestampType):
        text = _tag_text(v, "$timestamp")
        zoned = F.when(text.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$"), text).otherwise(F.concat(text, F.lit("Z")))
        return zoned.try_cast("timestamp")
    if isinstance(dtype, TimestampNTZType):
        return _tag_text(v, "$timestamp_ntz").try_cast("timestamp_ntz")
    if isinstance(dtype, DayTimeIntervalType):
        return _tag_text(v, "$interval").try_cast(dtype.simpleString())
    if isinstance(dtype, StructType):
        # One cast both tests for an object and pulls out its fields.
        obj = F.try_variant_get(v, "$", _variant_struct(dtype))
        return F.when(
            obj.isNotNull(),
            F.struct(*[decoded(obj[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(items, lambda x: decoded(x, dtype.elementType))
    if isinstance(dtype, MapType):
        items = F.try_variant_get(v, "$", "map<string,variant>")
        return F.transform_values(items, lambda k, x: decoded(x, dtype.valueType))
    raise TypeError(f"cannot decode tagged JSON into {dtype.simpleString()}")


def _variant_struct(dtype: StructType) -> str:
    """DDL of a struct with the same field names whose fields are all variants."""
    return "struct<" + ",".join(
        "`" + f.name.replace("`", "``") + "`:variant" for f in dtype.fields
    ) + ">"


def decode_fields(doc: Column, schema: StructType) -> list[Column]:
    """Typed top-level columns of ``schema`` from a parsed document variant."""
    obj = F.try_variant_get(doc, "$", _variant_struct(schema))
    return [decoded(obj[f.name], f.dataType).alias(f.name) for f in schema.fields]


def decode_frame(df: DataFrame, doc: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the typed fields of ``schema`` decoded from variant column ``doc``.

    Spark does not share a subexpression between the branches of a CASE, so
    decoding nested structs in one expression would cast the same sub-object
    once per leaf.  Here every struct level (and every list of structs) is
    cast once into a column of its own, in successive projections, and each
    leaf then reads a plain field of an already cast value.
    """
    keep = list(keep or [])
    stages: list[list[Column]] = []
    counter = iter(range(1 << 30))

    def stage(depth: int, expr: Column) -> Column:
        name = f"_v{next(counter)}"
        while len(stages) <= depth:
            stages.append([])
        stages[depth].append(expr.alias(name))
        return F.col(name)

    def plan(ref: Column, dtype: DataType, depth: int) -> Column:
        if isinstance(dtype, StructType):
            obj = stage(depth, F.try_variant_get(ref, "$", _variant_struct(dtype)))
            return F.when(
                obj.isNotNull(),
                F.struct(*[plan(obj[f.name], f.dataType, depth + 1).alias(f.name) for f in dtype.fields]),
            )
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            et = dtype.elementType
            items = stage(
                depth,
                F.transform(
                    F.try_variant_get(ref, "$", "array<variant>"),
                    lambda x: F.try_variant_get(x, "$", _variant_struct(et)),
                ),
            )
            return F.transform(
                items,
                lambda s: F.when(
                    s.isNotNull(), F.struct(*[decoded(s[f.name], f.dataType).alias(f.name) for f in et.fields])
                ),
            )
        return decoded(ref, dtype)

    root = stage(0, F.try_variant_get(F.col(doc), "$", _variant_struct(schema)))
    final = [plan(root[f.name], f.dataType, 1).alias(f.name) for f in schema.fields]
    out = df.select(*keep, doc)
    for depth, cols in enumerate(stages):
        out = out.select("*", *cols)
    return out.select(*keep, *final)
