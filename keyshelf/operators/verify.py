"""Read-only checks of a key-ranged table's physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyshelf.functions.keys import range_id_of
from keyshelf.sources.table import RANGE_COL, read_layout, read_table, settled_version


def recovered_split_points(spark: SparkSession, path: str) -> DataFrame:
    """The least key of every range holding documents, except the lowest range.

    Reads the key column and the range folder only and aggregates with a
    partial ``min`` per task: no shuffle of documents.
    """
    key = read_layout(spark, path).key
    df = read_table(spark, path, with_range=True)
    return df.groupBy(RANGE_COL).agg(F.min(key).alias("split_key")).where(F.col(RANGE_COL) > 0).select("split_key")


def layout_report(spark: SparkSession, path: str) -> DataFrame:
    """Per range: documents, sorted as written, keys within bounds, repeated keys.

    Order is checked file by file (a window over each file's rows, which a
    single task can hold) and then across the files of a range (a window over
    one row per file), so no range is funnelled through one task.
    """
    layout = settled_version(spark, path).layout
    key = layout.key
    points = layout.split_points
    rows = read_table(spark, path, with_range=True).select(
        key, RANGE_COL, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    in_file = Window.partitionBy(RANGE_COL, "_file").orderBy("_row")
    steps = rows.withColumn("_prev", F.lag(key).over(in_file))
    files = steps.groupBy(RANGE_COL, "_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(key, "_row").alias("first_key"),
        F.max_by(key, "_row").alias("last_key"),
        F.bool_and(F.col("_prev").isNull() | (F.col("_prev") <= F.col(key))).alias("ok"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
        F.sum(F.when(F.col("_prev") == F.col(key), 1).otherwise(0)).alias("_adjacent_dups"),
    )
    across = Window.partitionBy(RANGE_COL).orderBy(F.length("_file"), "_file")
    files = files.withColumn("_ok_edge", F.coalesce(F.lag("last_key").over(across) <= F.col("first_key"), F.lit(True)))
    per_range = files.groupBy(RANGE_COL).agg(
        F.sum("n").cast("long").alias("n_docs"),
        F.bool_and(F.col("ok") & F.col("_ok_edge")).alias("sorted"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    lower = F.element_at(F.array(*[F.lit(p) for p in [""] + points]), F.col(RANGE_COL) + 1) if points else F.lit("")
    upper = (
        F.when(F.col(RANGE_COL) < len(points), F.element_at(F.array(*[F.lit(p) for p in points]), F.col(RANGE_COL) + 1))
        if points
        else F.lit(None).cast("string")
    )
    in_bounds = ((F.col(RANGE_COL) == 0) | (F.col("lo") >= lower)) & (upper.isNull() | (F.col("hi") < upper))
    repeated = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .withColumn(RANGE_COL, range_id_of(F.col(key), points))
        .groupBy(RANGE_COL)
        .agg(F.count(F.lit(1)).alias("dup_keys"))
    )
    all_ranges = spark.range(layout.n_ranges).select(F.col("id").cast("int").alias(RANGE_COL))
    return (
        all_ranges.join(per_range, RANGE_COL, "left")
        .join(repeated, RANGE_COL, "left")
        .select(
            RANGE_COL,
            F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
            F.coalesce("sorted", F.lit(True)).alias("sorted"),
            F.coalesce(in_bounds, F.lit(True)).alias("in_bounds"),
            F.coalesce("dup_keys", F.lit(0)).cast("long").alias("dup_keys"),
        )
    )
