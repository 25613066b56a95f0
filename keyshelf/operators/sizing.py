"""How many tasks a write should use, from the size of its input files.

A range shuffle with no explicit partition count gets
``spark.sql.shuffle.partitions`` partitions, which AQE may coalesce but never
splits.  For inputs larger than that count times the target size, the count
is raised so that each write task reads about ``TARGET_BYTES`` of input.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

# Input bytes (compressed Parquet or raw text) per write task.  Documents take up to thirty times
# as much memory once they are decoded and sorted.
TARGET_BYTES = 32 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads, listed one folder at a time."""
    files = df.inputFiles()
    if not files:
        return 0
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    by_folder: dict[str, set[str]] = {}
    for f in map(unquote, files):
        folder, name = f.rsplit("/", 1)
        by_folder.setdefault(folder, set()).add(name)
    # A table can have thousands of folders, most with one file, so each takes few calls to the JVM.
    new_path = jvm.org.apache.hadoop.fs.Path
    total = 0
    for folder, names in by_folder.items():
        if len(names) == 1:
            path = new_path(folder, *names)
            total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
            continue
        path = new_path(folder)
        for status in path.getFileSystem(conf).listStatus(path):
            if str(status.getPath().getName()) in names:
                total += int(status.getLen())
    return total


def write_partitions(df: DataFrame, extra_bytes: int = 0, target: int = TARGET_BYTES) -> int | None:
    """An explicit partition count for large inputs, else None (AQE decides)."""
    size = input_bytes(df) + extra_bytes
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = math.ceil(size / target)
    return wanted if wanted > default else None


def selected_partitions(selected: DataFrame, source: DataFrame, target: int = TARGET_BYTES) -> int:
    """Write tasks for rows selected from a plain scan, from their share of the source's rows.

    The counts read file footers and the columns of the filter only.
    """
    total = source.count()
    return max(1, math.ceil(input_bytes(source) * selected.count() / max(1, total) / target))
