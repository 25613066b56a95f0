"""Merging incoming document versions into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.functions.keys import KEY
from keyshelf.operators.layout import merge_into_table

LOAD_COLUMNS = ("batch_id", "batch_pos", "loaded_at")


def last_write_per_key(batches: DataFrame, order=("batch_id", "batch_pos"), drop=LOAD_COLUMNS) -> DataFrame:
    """Per key, the row with the greatest load order; load columns dropped.

    Exact repeated rows (equal load position) count once automatically.  One
    partially aggregated ``groupBy``: a key loaded many times is reduced to one
    row per task before the shuffle.
    """
    payload = [c for c in batches.columns if c != KEY and c not in drop]
    latest = batches.groupBy(KEY).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_d"))
    return latest.select(KEY, *[F.col(f"_d.{c}").alias(c) for c in payload])


def upsert_batches(spark: SparkSession, batches: DataFrame, table: str, beside: bool = False) -> None:
    """Apply batches in load order, last write winning, into an existing table.

    Idempotent: applying the same batches again leaves the table unchanged. With ``beside`` the changes
    are kept beside the key ranges, which suits small batches.
    """
    merge_into_table(spark, last_write_per_key(batches), table, beside=beside)


def newest_batch_version_per_key(batches: DataFrame, time_col: str = "updated") -> DataFrame:
    """Per key, the incoming row with the newest ``time_col`` (null oldest), ties
    to the greatest (batch_id, batch_pos); marked ``source = "batch"`` and
    keeping its batch position."""
    payload = [c for c in batches.columns if c not in (KEY, "loaded_at")]
    order = F.struct(F.col(time_col).isNotNull(), F.col(time_col), F.col("batch_id"), F.col("batch_pos"))
    best = batches.groupBy(KEY).agg(F.max_by(F.struct(*payload), order).alias("_d"))
    return best.select(KEY, *[F.col(f"_d.{c}").alias(c) for c in payload], F.lit("batch").alias("source"))


def upsert_newest(spark: SparkSession, batches: DataFrame, table: str, time_col: str = "updated") -> None:
    """Merge incoming versions into an existing table, the newest ``time_col`` winning per key.

    Incoming rows are first reduced to one per key; each then meets the stored
    document with its key in the merge, where the newer time wins (a null
    time loses, a tie goes to the incoming row).  Only ranges that incoming
    keys touch are rewritten.  Stored documents have null ``source``,
    ``batch_id`` and ``batch_pos``.
    """
    newest = newest_batch_version_per_key(batches, time_col)
    prefer = F.struct(F.col(time_col).isNotNull(), F.col(time_col))
    merge_into_table(spark, newest, table, prefer=prefer)
