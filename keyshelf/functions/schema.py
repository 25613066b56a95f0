"""Schema merging and conformance for tables whose documents gain fields.

Merging a stored schema with an incoming one keeps the stored field order and
appends new fields; nested structs (also inside lists) merge field by field.
Two different leaf types for one path are an error: silently re-typing stored
data would change documents nobody asked to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def qcol(name: str) -> Column:
    """A top-level column by exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def merge_types(a: DataType, b: DataType, path: str = "") -> DataType:
    if a == b:
        return a
    if isinstance(a, StructType) and isinstance(b, StructType):
        return merge_schemas(a, b, path)
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_types(a.elementType, b.elementType, path + "[]"), True)
    if isinstance(a, MapType) and isinstance(b, MapType) and a.keyType == b.keyType:
        return MapType(a.keyType, merge_types(a.valueType, b.valueType, path + "{}"), True)
    raise TypeError(f"field {path or '<root>'} is {a.simpleString()} in one input and {b.simpleString()} in the other")


def merge_schemas(stored: StructType, incoming: StructType, path: str = "") -> StructType:
    fields = []
    incoming_by_name = {f.name: f for f in incoming.fields}
    seen = set()
    for f in stored.fields:
        seen.add(f.name)
        other = incoming_by_name.get(f.name)
        dtype = f.dataType if other is None else merge_types(f.dataType, other.dataType, f"{path}{f.name}")
        fields.append(StructField(f.name, dtype, True))
    for f in incoming.fields:
        if f.name not in seen:
            fields.append(StructField(f.name, f.dataType, True))
    return StructType(fields)


def conform_col(col: Column, src: DataType, dst: DataType) -> Column:
    """Re-shape ``col`` of type ``src`` into ``dst`` (a merge of ``src`` with more)."""
    if src == dst:
        return col
    if isinstance(src, StructType) and isinstance(dst, StructType):
        src_fields = {f.name: f.dataType for f in src.fields}
        parts = []
        for f in dst.fields:
            if f.name in src_fields:
                parts.append(conform_col(col[f.name], src_fields[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*parts))
    if isinstance(src, ArrayType) and isinstance(dst, ArrayType):
        return F.transform(col, lambda x: conform_col(x, src.elementType, dst.elementType))
    if isinstance(src, MapType) and isinstance(dst, MapType):
        return F.transform_values(col, lambda k, v: conform_col(v, src.valueType, dst.valueType))
    return col.cast(dst)


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``df`` into ``schema``: missing fields become null, order follows ``schema``.

    Columns named in ``keep`` are carried along unchanged after the schema's.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(conform_col(qcol(f.name), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols.extend(qcol(k) for k in keep)
    return df.select(*cols)
