"""Laying documents out in key ranges and writing key-ranged tables.

The write path is one range shuffle: ``repartitionByRange(range_id, _id)``
followed by ``sortWithinPartitions(range_id, _id)`` and a Parquet write
partitioned by ``range_id``.  Range partitioning balances tasks by sampled key
quantiles, so a range that holds a third of all documents is spread over many
tasks (one file each, file names in key order) instead of landing in one task,
and AQE may coalesce small neighbouring partitions without breaking order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keyshelf import fs
from keyshelf.functions.keys import KEY, check_split_points, range_id_of
from keyshelf.functions.schema import conform, merge_schemas
from keyshelf.operators.sizing import write_partitions
from keyshelf.sources.table import (
    GONE_COL,
    RANGE_COL,
    Layout,
    Version,
    WriteConflictError,
    commit,
    commit_load,
    load_folder,
    read_changes,
    read_ranges,
    read_table,
    read_version,
    settled_version,
    table_exists,
)


class TableExistsError(FileExistsError):
    """Raised when a job that creates a table finds one already there."""


def with_range_id(df: DataFrame, split_points: Sequence[str], key: str = KEY) -> DataFrame:
    """Add ``range_id``: the number of split points <= key."""
    return df.withColumn(RANGE_COL, range_id_of(F.col(key), split_points))


def arrange(df: DataFrame, key: str = KEY, partitions: int | None = None, sort: bool = True) -> DataFrame:
    """Range-shuffle and sort rows that carry ``range_id`` into write order.

    Without ``partitions`` the count follows the input size (see
    :mod:`keyshelf.operators.sizing`).
    """
    if partitions is None:
        partitions = write_partitions(df)
    if partitions:
        df = df.repartitionByRange(partitions, F.col(RANGE_COL), F.col(key))
    else:
        df = df.repartitionByRange(F.col(RANGE_COL), F.col(key))
    return df.sortWithinPartitions(RANGE_COL, key) if sort else df


def write_load(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write rows with ``range_id`` to a new load of the table; a failed write leaves no folder."""
    load = uuid.uuid4().hex[:12]
    try:
        df.write.partitionBy(RANGE_COL).parquet(load_folder(path, load))
    except BaseException:
        fs.delete_tree(spark, load_folder(path, load))
        raise
    return load


def _check_key(df: DataFrame, key: str) -> None:
    if key not in df.columns:
        raise ValueError(f"documents have no key column {key!r}")


def guard_unique_non_null(df: DataFrame, key: str = KEY, by_range: bool = True) -> DataFrame:
    """Fail the job, before any file is committed, on a null or repeated key.

    The check rides on the write's own range shuffle: equal keys are adjacent
    after it, so a window over the key needs no extra exchange.
    """
    w = Window.partitionBy(RANGE_COL, key) if by_range else Window.partitionBy(key)
    n = F.count(F.lit(1)).over(w)
    return df.withColumn(
        key,
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null key {key!r} in documents")))
        .when(n > 1, F.raise_error(F.concat(F.lit(f"repeated key {key!r}: "), F.col(key))))
        .otherwise(F.col(key)),
    )


def _least_keys(spark: SparkSession, path: str, key: str) -> list[str]:
    """Least key of every written range above range 0, read from the key column only."""
    schema = StructType([StructField(key, StringType()), StructField(RANGE_COL, IntegerType())])
    written = spark.read.schema(schema).option("basePath", path).parquet(path)
    rows = (
        written.groupBy(RANGE_COL).agg(F.min(key).alias("k")).where(F.col(RANGE_COL) > 0).orderBy(RANGE_COL).collect()
    )
    return [r["k"] for r in rows]


def _renumber_ranges(spark: SparkSession, path: str) -> None:
    """Close gaps left by empty partitions so folder numbers count split points."""
    present = table_folder_ranges(spark, path)
    for target, source in enumerate(present):
        if target != source:
            fs.rename(spark, fs.join(path, f"{RANGE_COL}={source}"), fs.join(path, f"{RANGE_COL}={target}"))


def write_new_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    split_points: Sequence[str] | None = None,
    *,
    key: str = KEY,
    check_keys: bool = True,
    partitions: int | None = None,
    one_file_each: bool = False,
) -> Layout:
    """Create a table at ``path`` from ``df``.

    With ``split_points`` each document goes to its range and each range is
    sorted by key.  Without them the key space is cut by Spark's range
    partitioner into ``partitions`` ranges (or as many as AQE sizes), each
    partition becomes one range, and the split points are read back from the
    written data rather than by evaluating ``df`` again.

    ``one_file_each`` writes each of the given ranges as one file, by one task.

    Fails when a table already exists there.  A stopped run leaves no table, and
    nothing of it gets into the table that a rerun makes.
    """
    if table_exists(spark, path):
        raise TableExistsError(f"table already exists: {path}")
    _check_key(df, key)
    if split_points is not None:
        points = check_split_points(split_points)
        laid = with_range_id(df, points, key)
        if one_file_each:
            laid = laid.repartitionById(len(points) + 1, F.col(RANGE_COL)).sortWithinPartitions(RANGE_COL, key)
        else:
            laid = arrange(laid, key, partitions)
        if check_keys:
            laid = guard_unique_non_null(laid, key)
        load = write_load(spark, laid, path)
    else:
        if partitions is None:
            partitions = write_partitions(df)
        if partitions:
            laid = df.repartitionByRange(partitions, F.col(key))
        else:
            laid = df.repartitionByRange(F.col(key))
        if check_keys:
            laid = guard_unique_non_null(laid, key, by_range=False)
        # The writer needs rows ordered by range; sorting on the key as well keeps its order when that sort spills.
        laid = laid.withColumn(RANGE_COL, F.spark_partition_id()).sortWithinPartitions(RANGE_COL, key)
        load = write_load(spark, laid, path)
        _renumber_ranges(spark, load_folder(path, load))
        points = _least_keys(spark, load_folder(path, load), key)
    layout = Layout(schema=df.schema, split_points=points, key=key)
    written = table_folder_ranges(spark, load_folder(path, load))
    if not commit(spark, path, Version(0, layout).with_load(layout, load, written, [], [])):
        fs.delete_tree(spark, load_folder(path, load))
        raise TableExistsError(f"table already exists: {path}")
    return layout


def create_empty_table(
    spark: SparkSession, path: str, schema, split_points: Sequence[str] = (), *, key: str = KEY
) -> bool:
    """Create an empty table with a schema and split points.

    Returns False and leaves everything as it is when the table exists.
    """
    if table_exists(spark, path):
        return False
    return commit(spark, path, Version(1, Layout(schema=schema, split_points=check_split_points(split_points), key=key)))


def merge_into_table(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    *,
    check_keys: bool = True,
    prefer: str | Column | None = None,
    materialized: bool = False,
    partitions: int | None = None,
    remove: str | None = None,
    applies: Sequence[str] = (),
    base: Version | None = None,
    beside: bool = False,
) -> Version:
    """Load documents into an existing table; an incoming key replaces the stored document.

    With ``prefer`` (a column name, or an expression over the merged
    schema's columns) the copy with the greater value wins instead, ties going
    to the incoming one.
    ``remove`` names a boolean column of ``incoming``: where it is true, the
    stored document with that key is removed. The column is not stored.
    ``materialized`` says ``incoming`` is already checkpointed or cheap to
    read twice, such as a plain scan, of which the first pass reads only the key.
    ``applies`` names the loads that ``incoming`` holds.  The names are recorded with
    the merge, and a merge whose loads were all applied before is left out, so a
    series of loads can be rerun after a stop.
    ``base`` is the version that ``incoming`` was derived from; a range it touches
    that was written since then is a conflict.
    ``beside`` is for few changes to large ranges: it leaves the ranges as they are and keeps the incoming
    documents beside them, together with earlier such changes.  The cost then follows the number of changes,
    and readers put both together until :func:`compact_table` rewrites the range.  Not with ``prefer``.

    Only ranges that incoming keys touch are read and rewritten; the split
    points stay as they are; new fields join the recorded schema (documents in
    untouched ranges read them as null).  Stored and incoming rows meet in the
    write's range shuffle, where a window over (range_id, key) keeps the
    incoming copy, so the replace costs no join.  Readers see the table before
    or after the whole merge, which becomes a new version of it.
    """
    if beside and prefer is not None:
        raise ValueError("changes kept beside ranges cannot be compared with stored documents")
    base = base or read_version(spark, path)
    names = list(applies)
    if names and set(names) <= set(base.applied):
        return base
    layout = base.layout
    key = layout.key
    _check_key(incoming, key)
    gone = F.coalesce(F.col(remove), F.lit(False)) if remove else F.lit(False)
    incoming = incoming.withColumn(GONE_COL, gone).drop(*([remove] if remove else []))
    schema = merge_schemas(layout.schema, incoming.drop(GONE_COL).schema)
    inc = with_range_id(conform(incoming, schema, keep=(GONE_COL,)), layout.split_points, key)
    # Materialise the incoming rows once: the set of touched ranges and the
    # merge itself both read them, and they may be costly to recompute.
    if not materialized:
        inc = inc.checkpoint(eager=True)
    touched = sorted(r[0] for r in inc.select(RANGE_COL).distinct().collect())
    new_layout = Layout(schema=schema, split_points=layout.split_points, key=key)
    if not touched:
        return base if schema == layout.schema and not names else commit_load(spark, path, base, new_layout, "", [], [], names)
    if beside:
        stored = read_changes(spark, path, base.limited_to(set(touched)))
    else:
        stored = read_ranges(spark, path, base, touched).withColumn(GONE_COL, F.lit(False))
    stored = conform(stored, schema, keep=(RANGE_COL, GONE_COL))
    both = stored.withColumn("_src", F.lit(0)).unionByName(
        inc.select(*schema.fieldNames(), RANGE_COL, GONE_COL, F.lit(1).alias("_src"))
    )
    # The window below sorts by (range_id, key, _src), which is also write order.
    laid = arrange(both, key, partitions, sort=False)
    if prefer is None:
        rank_by = [F.col("_src").desc()]
    else:
        preferred = F.col(prefer) if isinstance(prefer, str) else prefer
        rank_by = [preferred.desc_nulls_last(), F.col("_src").desc()]
    w = Window.partitionBy(RANGE_COL, key).orderBy(*rank_by)
    laid = laid.withColumn("_rank", F.row_number().over(w))
    if check_keys:
        n_inc = F.sum("_src").over(Window.partitionBy(RANGE_COL, key))
        laid = laid.withColumn(
            "_rank",
            F.when(F.col(key).isNull(), F.raise_error(F.lit("null key in incoming documents")))
            .when(n_inc > 1, F.raise_error(F.concat(F.lit("repeated incoming key: "), F.col(key))))
            .otherwise(F.col("_rank")),
        )
    laid = laid.where(F.col("_rank") == 1).drop("_rank", "_src")
    if not beside:
        laid = laid.where(~F.col(GONE_COL)).drop(GONE_COL)
    laid = laid.sortWithinPartitions(RANGE_COL, key)
    load = write_load(spark, laid, path)
    try:
        written = table_folder_ranges(spark, load_folder(path, load))
        return commit_load(spark, path, base, new_layout, load, written, touched, names, beside)
    except WriteConflictError:
        fs.delete_tree(spark, load_folder(path, load))
        raise


def compact_table(spark: SparkSession, path: str, share: float = 0.0) -> Version:
    """Rewrite the ranges whose changes, kept beside them, exceed a ``share`` of their documents.

    Documents stay the same.  Counting reads no column, and other ranges are not rewritten.
    """
    state = read_version(spark, path)
    if not state.changes:
        return state
    changes = read_changes(spark, path, state)
    changed = changes.groupBy(RANGE_COL).agg(F.count("*").alias("changed"))
    held = read_ranges(spark, path, replace(state, changes={})).where(F.col(RANGE_COL).isin(sorted(state.changes)))
    sizes = changed.join(held.groupBy(RANGE_COL).agg(F.count("*").alias("held")), RANGE_COL, "left")
    due = [r[0] for r in sizes.where(F.col("changed") > share * F.coalesce("held", F.lit(0))).collect()]
    folded = changes.where(F.col(RANGE_COL).isin(due)).drop(RANGE_COL).withColumnRenamed(GONE_COL, "_removed")
    return merge_into_table(spark, folded, path, remove="_removed", materialized=True, base=state)


def written_positions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a table with ``pos``, their 1-based position as written.

    Order is range by number, then files by the number in their name, then rows inside each file.
    Per-file offsets come from a one-row-per-file aggregate joined back on
    the file name.  Changes kept beside ranges have no position, so they must be folded in first.
    """
    settled_version(spark, path)
    df = read_table(spark, path, with_range=True).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    files = df.groupBy(RANGE_COL, "_file").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(RANGE_COL, F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        RANGE_COL, "_file", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset")
    )
    return (
        df.join(files, [RANGE_COL, "_file"])
        .withColumn("pos", (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_file", "_row", "_offset")
    )


def table_folder_ranges(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name.split("=", 1)[1]) for name in fs.list_names(spark, path) if name.startswith(RANGE_COL + "=")
    )
