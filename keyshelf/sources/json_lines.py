"""Read landed JSON-lines files as a table of lines.

The result has one row per line: ``path`` (the file), ``line_no`` (1-based),
``arrived`` (the file's modification time) and ``text`` (the line without its
``\\n``; a UTF-8 byte-order mark at the very start of a file is dropped by the
line reader).  Files may be split across tasks; line numbers are rebuilt from the
per-split line counts, a table with one row per file split that is joined
back, so no file is ever funnelled through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

LINE_COLUMNS = ("path", "line_no", "arrived", "text")

def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` with its file, split start and a per-task row id.

    Within a file, (``_block``, ``_mid``) orders lines exactly as
    ``line_no`` does; :func:`number_lines` turns them into line numbers.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("arrived"),
            F.col("value").alias("text"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Replace (``_block``, ``_mid``) by ``line_no``, 1-based within each file.

    Rows of one split are consecutive in one task, so their ids are
    consecutive too, as long as none was dropped; a split's offset is the line
    count of the file's earlier splits.  Only ``path``, ``_block`` and ``_mid`` are read for the counts.
    """
    splits = raw.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    others = [c for c in raw.columns if c not in ("path", "_block", "_mid")]
    return raw.join(splits, ["path", "_block"]).select(
        "path",
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        *others,
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively), numbered per file."""
    return number_lines(read_raw_lines(spark, path)).select(*LINE_COLUMNS)


def file_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos``: the 1-based position of each line when files are read in name order.

    Every task gets the table of files, one row each, so the lines of a file never have to meet in one task.
    """
    files = lines.groupBy("path").agg(F.max("line_no").alias("_n"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(F.broadcast(files), "path").withColumn(
        "pos", (F.col("_offset") + F.col("line_no")).cast("long")
    ).drop("_offset")
