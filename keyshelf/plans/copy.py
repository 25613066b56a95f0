"""Copy a key range and a set of field paths of a table into another table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.functions.keys import KEY, key_after_prefix, ordered_bounds
from keyshelf.functions.paths import project_paths
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.operators.sizing import selected_partitions
from keyshelf.sources.table import read_layout, read_source, table_exists


def select_documents(
    spark: SparkSession,
    src: str,
    *,
    start_key: str | None = None,
    end_key: str | None = None,
    fields: str | Iterable[str] | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """The documents a copy reads: bounds pushed to the scan, paths pruned.

    Reversed bounds are swapped; with no bounds every document is read; with
    no field list every field is kept.  A ``prefix`` selects the keys that
    start with exactly these characters, instead of bounds.  A missing source
    raises.
    """
    if prefix:
        if start_key is not None or end_key is not None:
            raise ValueError("give a key prefix or key bounds, not both")
        start_key, end_key = prefix, key_after_prefix(prefix)
    docs = read_source(spark, src, start_key=start_key, end_key=end_key)
    if prefix:
        docs = docs.where(F.col(KEY).startswith(prefix))
    return project_paths(docs, fields)


def copy_table(
    spark: SparkSession,
    src: str,
    sink: str,
    *,
    start_key: str | None = None,
    end_key: str | None = None,
    fields: str | Iterable[str] | None = None,
    prefix: str | None = None,
    partitions: int | None = None,
) -> None:
    """Copy documents with keys in [start_key, end_key], or under a key prefix, and the listed paths.

    A new sink takes those key ranges of the source that the copy overlaps; from a source without recorded
    ranges, range partitioning picks balanced ones. It has as many files as the selected documents need. An
    existing sink keeps its split points, and each copied document replaces the stored one with its key.
    The source is only read.
    """
    docs = select_documents(spark, src, start_key=start_key, end_key=end_key, fields=fields, prefix=prefix)
    if table_exists(spark, sink):
        merge_into_table(spark, docs, sink, materialized=True)
        return
    if partitions is None:
        partitions = selected_partitions(docs, read_source(spark, src))
    points = None
    if table_exists(spark, src):
        recorded = read_layout(spark, src).split_points
        least, most = (prefix, key_after_prefix(prefix)) if prefix else ordered_bounds(start_key, end_key)
        points = [p for p in recorded if (least is None or p > least) and (most is None or p <= most)]
    write_new_table(spark, docs, sink, points or None, partitions=partitions)
