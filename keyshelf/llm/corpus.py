"""What the corpus jobs share: input tables, word patterns and staged tables."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(tables_dir, f"{name}.parquet"))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame, name: str, folders: list[str] | None = None) -> DataFrame:
    """The rows written once to the session's shared folder and read back.

    Later steps read the stored rows, so a lost executor costs a read and not a recomputation. The new
    folder is added to `folders`, for a caller that removes it after its last use.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    if folders is not None:
        folders.append(folder)
    path = fs.join(folder, "rows")
    df.write.parquet(path)
    # Spark deletes the shuffle files of finished jobs once the driver has collected their handles.
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that `staged` made in this run, and empty the list."""
    while folders:
        fs.delete_tree(spark, folders.pop())


def rows_of(df: DataFrame, *more: Column) -> DataFrame:
    """Each row packed into one `row` struct beside computed columns, so that no names clash."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), *more)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Each row as a `row` struct with its own `number`, stored, so that every later read sees the same numbers."""
    return staged(rows_of(df, F.monotonically_increasing_id().alias("number")), name)


def neighbours(keys: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For sorted batches: whether the row before, and the row behind, has the same key.

    The last row of a batch waits for the next one. The outer rows of a partition have no neighbour.
    """
    held, last = None, None
    for batch, key in keys:
        if held is not None:
            batch, key = pa.Table.from_batches([held[0], batch]).combine_chunks().to_batches()[0], np.append(held[1], key)
        if len(key) < 2:
            held = (batch, key) if len(key) else held
            continue
        same = key[1:] == key[:-1]
        before = np.append(last is not None and last == key[0], same[:-1])
        yield batch.slice(0, len(key) - 1), before, same
        held, last = (batch.slice(len(key) - 1), key[-1:]), key[-2]
    if held is not None:
        yield held[0], np.array([last is not None and last == held[1][0]]), np.array([False])
