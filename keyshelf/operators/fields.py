"""Documents with an inferred schema as one row per field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    TimestampType,
)

from keyshelf.functions.infer import KINDS, SOURCE_NAME
from keyshelf.functions.keys import KEY
from keyshelf.functions.schema import qcol
from keyshelf.functions.tagged_json import utc_timestamp_text

INTEGER, NUMBER = "integer", "number"


def type_name(dtype: DataType) -> str:
    if isinstance(dtype, (IntegerType, LongType)):
        return INTEGER
    return NUMBER if isinstance(dtype, (DoubleType, DecimalType)) else dtype.typeName()


def _text(value: Column, dtype: DataType) -> Column:
    """A value as its type tag writes it."""
    if isinstance(dtype, BinaryType):
        return F.translate(F.base64(value), "\r\n", "")
    return utc_timestamp_text(value) if isinstance(dtype, TimestampType) else value.cast("string")


def field_values(docs: DataFrame) -> DataFrame:
    """(`_id`, `field`, `type`, `value`, `number`) of every value that is not null.

    Numbers are in `number`, all else as text in `value`. Fields that hold a list or object in any document
    are left out. `field` is the name that the documents use.
    """
    nothing, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def entry(f: StructField) -> Column:
        kind = type_name(f.dataType)
        numeric = kind in (INTEGER, NUMBER)
        value, number = (nothing, qcol(f.name).cast("double")) if numeric else (_text(qcol(f.name), f.dataType), no_number)
        return F.struct(
            F.lit(f.metadata.get(SOURCE_NAME, f.name)).alias("field"), F.lit(kind).alias("type"), value.alias("value"), number.alias("number")
        )

    flat = [f for f in docs.schema.fields if not {"list", "object"} & set(f.metadata.get(KINDS, []))]
    entries = docs.select(KEY, F.explode(F.array(*map(entry, flat))).alias("e")).select(KEY, "e.*")
    return entries.where("value IS NOT NULL OR number IS NOT NULL")
