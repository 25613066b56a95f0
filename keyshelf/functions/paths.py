"""Projection of dotted field paths over nested documents.

Paths such as ``shipper.flags.status`` keep only the named leaves and leave
them nested as in the source.  A path absorbs every path below it, a path that
passes through a list applies to each element, and a path that names nothing
in the schema is skipped, as it would be for a schemaless document that never
holds that field.  Null structs stay null; they never turn into structs of
nulls.  The result is one ``select`` whose nested field accesses Catalyst
prunes down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from keyshelf.functions.keys import KEY

WHOLE = True


def parse_paths(fields: str | Iterable[str] | None) -> list[str] | None:
    """Split a comma-separated field list; surrounding spaces are ignored.

    ``None`` or an empty list means "keep every field".
    """
    if fields is None:
        return None
    items = fields.split(",") if isinstance(fields, str) else list(fields)
    paths = [p.strip() for p in items if p is not None and p.strip()]
    return paths or None


def path_tree(paths: Iterable[str]) -> dict:
    """Merge dotted paths into a tree; a shorter path absorbs longer ones."""
    tree: dict = {}
    for path in paths:
        parts = path.split(".")
        node = tree
        for i, part in enumerate(parts):
            if node.get(part) is WHOLE:
                break
            if i == len(parts) - 1:
                node[part] = WHOLE
            else:
                node = node.setdefault(part, {})
    return tree


def _project(col: Column, dtype: DataType, tree) -> Column | None:
    if tree is WHOLE:
        return col
    if isinstance(dtype, StructType):
        kept = []
        for field in dtype.fields:
            if field.name in tree:
                sub = _project(col[field.name], field.dataType, tree[field.name])
                if sub is not None:
                    kept.append(sub.alias(field.name))
        if not kept:
            return None
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*kept))
    if isinstance(dtype, ArrayType):
        element = dtype.elementType
        probe = _project(F.lit(None).cast(element), element, tree)
        if probe is None:
            return None
        return F.transform(col, lambda x: _project(x, element, tree))
    return None


def project_paths(df: DataFrame, fields: str | Iterable[str] | None, key: str = KEY) -> DataFrame:
    """Keep ``key`` plus the listed field paths, in the source's field order."""
    paths = parse_paths(fields)
    if paths is None:
        return df
    tree = path_tree(paths)
    tree.pop(key, None)
    cols = [F.col(key)] if key in df.columns else []
    for field in df.schema.fields:
        if field.name == key or field.name not in tree:
            continue
        projected = _project(F.col(field.name), field.dataType, tree[field.name])
        if projected is not None:
            cols.append(projected.alias(field.name))
    return df.select(*cols)
