"""Choosing the key of each document and the temporary sort key of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from keyshelf.functions.keys import KEY
from keyshelf.functions.schema import qcol


def assign_key(df: DataFrame, field: str = KEY) -> DataFrame:
    """Use ``field`` as the document key ``_id``.

    Strings are used as written; other scalars are cast to strings.  A null
    value fails the job.  The source field is kept; any earlier ``_id`` is
    replaced.
    """
    if field not in df.columns:
        raise ValueError(f"no field {field!r} to use as the key")
    value = qcol(field)
    if not isinstance(df.schema[field].dataType, StringType):
        value = value.cast("string")
    key = F.when(value.isNull(), F.raise_error(F.lit(f"null key in field {field!r}"))).otherwise(value)
    out = df.withColumn(KEY, key)
    return out.select(KEY, *[c for c in df.columns if c != KEY])


def binary_sort_key(df: DataFrame, field: str = "field1", name: str = "sort_key") -> DataFrame:
    """Add a binary field as a temporary sort key; the document is unchanged.

    Fails on a field that is not binary.
    """
    if field not in df.columns:
        raise ValueError(f"sort field {field!r} is not a field of the documents")
    dtype = df.schema[field].dataType
    if not isinstance(dtype, BinaryType):
        raise TypeError(f"sort field {field!r} is {dtype.simpleString()}, not binary")
    return df.withColumn(name, qcol(field))
