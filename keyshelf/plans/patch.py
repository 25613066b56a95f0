"""Partial updates of a stored table from files of JSON patches.

A patch names a document by its ``_id`` and carries the fields to change: a value replaces the stored one,
null clears it, and fields it lacks stay.  Objects merge field by field at every depth, while lists and
type tags such as ``{"$int": "3"}`` are values.

A patch is turned into one event for each field that it changes.  The last event of each field is all that
counts, so the patches of a key combine before the shuffle, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from keyshelf.functions import json_text as jt
from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.functions.schema import conform, merge_schemas
from keyshelf.functions.tagged_json import TAG_NAMES, decoded
from keyshelf.operators.layout import merge_into_table
from keyshelf.operators.lines import check_lines
from keyshelf.plans.import_json import StagedRows
from keyshelf.sources.json_lines import number_lines, read_raw_lines
from keyshelf.sources.table import Version, read_ranges, read_version

ORDER = ("arrived", "path", "line_no")
Path = tuple[str, ...]


def _object(value: Column) -> Column:
    """The fields of an untagged object; null for any other value."""
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    names = F.map_keys(fields)
    return F.when(~((F.size(names) == 1) & F.element_at(names, 1).isin(*TAG_NAMES)) | (F.size(names) == 0), fields)


def field_events(patches: DataFrame, schema: StructType) -> tuple[DataFrame, dict[Path, str]]:
    """A column for each field of ``schema`` at any depth, and the columns' names by path.

    A column is null where the patch leaves the field alone.  Otherwise it is a struct with the new
    ``value``, which for an object only says whether it exists.
    """
    names: dict[Path, str] = {}
    out = patches.withColumn("_fields", _object(F.col("_patch"))).withColumn("_replaced", F.lit(False)).drop("_patch")
    level: list[tuple[Path, StructType, str, str]] = [((), schema, "_fields", "_replaced")]
    while level:
        below, first, second = [], {}, {}
        for parent, fields, held, replaced in level:
            for field in fields:
                path = (*parent, field.name)
                if path == (KEY,):
                    continue
                name = names[path] = f"_e{len(names)}"
                value = F.col(held)[field.name]
                touched = F.col(replaced) | F.coalesce(F.map_contains_key(held, field.name), F.lit(False))
                if isinstance(field.dataType, StructType):
                    first[f"{name}_fields"], first[f"{name}_touched"] = _object(value), touched
                    exists = F.col(f"{name}_fields").isNotNull()
                    second[name] = F.when(F.col(f"{name}_touched"), F.struct(exists.alias("value")))
                    second[f"{name}_replaced"] = F.col(f"{name}_touched") & ~exists
                    below.append((path, field.dataType, f"{name}_fields", f"{name}_replaced"))
                else:
                    first[name] = F.when(touched, F.struct(decoded(value, field.dataType).alias("value")))
        out = out.withColumns(first)
        out = out.withColumns(second) if second else out
        level = below
    return out.select(KEY, *ORDER, *names.values()), names


def _patched(stored: Column, dtype: DataType, path: Path, names: dict[Path, str]) -> Column:
    """The stored value after the last event of each of its fields."""
    event = F.col(names[path])
    if not isinstance(dtype, StructType):
        return F.when(event.isNotNull(), event["value"]).otherwise(stored)
    fields = [_patched(stored[f.name], f.dataType, (*path, f.name), names).alias(f.name) for f in dtype]
    return F.when(F.coalesce(event["value"], stored.isNotNull()), F.struct(*fields))


def patched_documents(spark: SparkSession, events: DataFrame, names: dict[Path, str], table: str, base: Version, schema: StructType) -> DataFrame:
    """Whole documents for the keys of ``events``, which hold the last event of each field."""
    touched = [r[0] for r in events.select(range_id_of(F.col(KEY), base.layout.split_points)).distinct().collect()]
    stored = conform(read_ranges(spark, table, base, touched), schema)
    document = F.struct(*(F.col(f"`{f.name}`") for f in schema if f.name != KEY)).alias("_stored")
    both = events.join(stored.select(KEY, document), KEY, "left")
    fields = [_patched(F.col("_stored")[f.name], f.dataType, (f.name,), names).alias(f.name) for f in schema if f.name != KEY]
    return both.select(KEY, *fields)


def patch_from_json(spark: SparkSession, src: str, table: str, *, schema: StructType | None = None) -> None:
    """Apply the JSON patches in a folder of files, one per line, to an existing table.

    Patches apply in the order of their file's arrival, its path and their line.  ``schema`` declares
    fields that the table may lack so far; they join its recorded schema.  Fields that neither knows are
    not loaded, and names match with their case.  A value that does not fit its field's type clears it.
    An unknown key adds a document.  Lines that are no JSON object with a non-empty string ``_id``, or that
    repeat a name in any case, are skipped.

    The table keeps its split points and only touched ranges are written, as one new version.  Patches
    state final values, so applying the same files again changes nothing.  A write by someone else to the
    same ranges meanwhile is a conflict and leaves the table as they wrote it.
    """
    base = read_version(spark, table)
    full = merge_schemas(base.layout.schema, schema or StructType())
    rows = StagedRows(spark)
    try:
        lines = rows(check_lines(read_raw_lines(spark, src)).drop("body"), "patch-lines")
        good = number_lines(lines).where(F.col("verdict").isNull())
        patches = good.select(F.col("key").alias(KEY), *ORDER, F.try_parse_json(jt.strip_bom(F.col("text"))).alias("_patch"))
        events, names = field_events(patches, full)
        order = F.struct(*ORDER)
        last = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in names.values()]
        latest = rows(events.groupBy(KEY).agg(*last), "patch-events")
        patched = rows(patched_documents(spark, latest, names, table, base, full), "patched-documents")
        merge_into_table(spark, patched, table, base=base, materialized=True)
    finally:
        rows.remove()
