"""Applying numbered loads to a table with a change log, following that log, and undoing a load.

The log is a Parquet folder with a row for each document that a load wrote: ``_id``, ``change`` and, where the
document changed, its states ``before`` and ``after``; ``last`` marks a key's last change in its run. A run
writes its part of the log before the table. The table's new version names that part, so the part of a run that
was stopped is never read, and no change counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from keyshelf import fs
from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.functions.schema import conform, merge_schemas
from keyshelf.operators.layout import merge_into_table
from keyshelf.sources.table import read_ranges, read_version

ADDED, REPLACED, UNCHANGED = "added", "replaced", "unchanged"
LOAD, RUN, LAST = "load", "run", "last"


def _name(load: int) -> str:
    return f"load {load}"


def _undone(load: int) -> str:
    return f"undo {load}"


def apply_loads(
    spark: SparkSession, loads: DataFrame, table: str, log: str, load: str = "batch_id", position: str = "batch_pos",
    drop: tuple[str, ...] = ("loaded_at",),
) -> None:
    """Write all loads that the table has not applied yet, in ascending order, last row winning.

    Each row of ``loads`` replaces the whole document with its key. The loads become one new version of the
    table, so readers see each of them whole or not at all. Documents are equal when all fields are: null
    equals null and NaN equals NaN, and a null struct differs from a struct of nulls.
    """
    base = read_version(spark, table)
    pending = [r[0] for r in loads.select(load).distinct().collect() if _name(r[0]) not in base.applied]
    if not pending:
        return
    fields = [c for c in loads.columns if c not in (KEY, load, position, *drop)]
    schema = merge_schemas(base.layout.schema, loads.select(KEY, *fields).schema)
    rows = loads.where(F.col(load).isin(pending)).select(F.col(load).alias(LOAD), F.col(position).alias("_position"), KEY, *fields)
    rows = conform(rows, schema, keep=(LOAD, "_position"))
    document = F.struct(*(f"`{c}`" for c in schema.fieldNames() if c != KEY))
    written = rows.groupBy(LOAD, KEY).agg(F.max_by(document, "_position").alias("after"))
    # The last row per load and key is needed for the ranges it touches, the log and the table.
    written = written.checkpoint(eager=True)
    touched = [r[0] for r in written.select(range_id_of(F.col(KEY), base.layout.split_points)).distinct().collect()]
    stored = conform(read_ranges(spark, table, base, touched), schema)
    known = written.join(stored.select(KEY, document.alias("_stored")), KEY, "left")
    before = F.coalesce(F.lag("after").over(Window.partitionBy(KEY).orderBy(LOAD)), F.col("_stored"))
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("before").eqNullSafe(F.col("after")), UNCHANGED).otherwise(REPLACED)
    entries = known.withColumn("before", before).withColumn("change", change)
    changed = F.col("change") != UNCHANGED
    # The last change of a key is what the table gets.
    last = F.col(LOAD) == F.max(F.when(changed, F.col(LOAD))).over(Window.partitionBy(KEY))
    entries = entries.select(LOAD, KEY, "change", *(F.when(changed, F.col(c)).alias(c) for c in ("before", "after")), last.alias(LAST))
    run = uuid.uuid4().hex[:12]
    entries.write.partitionBy(LOAD).parquet(fs.join(log, f"{RUN}={run}"))
    latest = _entries(spark, log, schema, [run], last_only=True).select(KEY, "after.*")
    merge_into_table(spark, latest, table, materialized=True, applies=[*(_name(n) for n in sorted(pending)), f"log {run}"])


def _numbers(applied: list[str], kind: str) -> list[int]:
    return [int(name.split()[1]) for name in applied if name.startswith(kind + " ")]


def _entries(spark: SparkSession, log: str, schema: StructType, runs: list[str], last_only: bool = False) -> DataFrame:
    document = StructType([f for f in schema.fields if f.name != KEY])
    columns = [(KEY, StringType()), ("change", StringType()), ("before", document), ("after", document)]
    columns += [(LAST, BooleanType()), (RUN, StringType()), (LOAD, LongType())]
    schema = StructType([StructField(n, t) for n, t in columns])
    entries = spark.read.schema(schema).parquet(log).where(F.col(RUN).isin(runs))
    return (entries.where(LAST) if last_only else entries).drop(RUN, LAST)


def _applied_entries(spark: SparkSession, table: str, log: str) -> DataFrame:
    state = read_version(spark, table)
    runs = [name.split()[1] for name in state.applied if name.startswith("log ")]
    return _entries(spark, log, state.layout.schema, runs)


def changes_after(spark: SparkSession, table: str, log: str, seen: int | None = None) -> DataFrame:
    """The changes of all applied loads above the last one seen: `load`, `_id`, `change`, `before` and `after`.

    Writing each load's `after` over the documents with its key, in order of load, follows the table.
    """
    changes = _applied_entries(spark, table, log).where(F.col("change") != UNCHANGED)
    return changes if seen is None else changes.where(F.col(LOAD) > seen)


def undo_load(spark: SparkSession, table: str, log: str, load: int) -> DataFrame:
    """Take one load back out of a table, keeping what later loads wrote.

    Returns the keys whose document came from the load. Each gets the document that it would have without
    the load, or goes if there is none. The undo is a version of its own: the state before it stays readable,
    and undoing a load again, or one that was never applied, changes nothing. The change log stays as it is.
    """
    applied = read_version(spark, table).applied
    out = [*_numbers(applied, "undo"), load]
    entries = _applied_entries(spark, table, log)
    entries = entries.join(entries.where(F.col(LOAD) == load).select(KEY), KEY, "left_semi")
    # What stands behind the last load that stays is undone; the first change there knows the state before.
    last = entries.groupBy(KEY).agg(F.max(F.when(~F.col(LOAD).isin(out), F.col(LOAD))).alias("_last"))
    open_end = entries.join(last, KEY).where(F.col("_last").isNull() | (F.col(LOAD) > F.col("_last")))
    first = F.min_by(F.struct("before", "change"), F.when(F.col("change") != UNCHANGED, F.col(LOAD))).alias("first")
    restored = open_end.groupBy(KEY).agg(F.bool_or(F.col(LOAD) == load).alias("_hit"), first).where("_hit")
    restored = restored.select(KEY, "first").checkpoint(eager=True)
    if _name(load) in applied and _undone(load) not in applied:
        changed = restored.where("first IS NOT NULL").select(KEY, "first.before.*", F.col("first.before").isNull().alias("_removed"))
        merge_into_table(spark, changed, table, remove="_removed", materialized=True, applies=[_undone(load)])
    return restored.select(KEY)
