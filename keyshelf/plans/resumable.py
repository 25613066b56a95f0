"""Copying a table range by range with a durable record of finished ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.operators.layout import arrange, create_empty_table, table_folder_ranges, with_range_id, write_load
from keyshelf.operators.sizing import TARGET_BYTES, input_bytes
from keyshelf.session import new_work_dir
from keyshelf.sources.table import RANGE_COL, commit_load, load_folder, read_source, read_version


def copy_by_range(
    spark: SparkSession,
    src: str,
    sink: str,
    split_points: Sequence[str],
    *,
    ranges_per_job: int = 1,
) -> None:
    """Copy ``src`` into a new table at ``sink``, ``ranges_per_job`` ranges per Spark job.

    The source is read once, into a folder for each range that is still missing, so
    the work does not grow with the number of ranges times the source.  Each job then
    reads its own folders only, and a range holding a large share of the table is
    spread over many tasks.  Jobs run side by side.  In key order, each adds its ranges
    to the table in one step that also records them as copied.  A restart skips
    recorded ranges, so every document ends up in the sink exactly once, whatever the
    stops.
    """
    source = read_source(spark, src)
    create_empty_table(spark, sink, source.schema, split_points)
    state = read_version(spark, sink)
    points = state.layout.split_points
    todo = [r for r in range(len(points) + 1) if f"range {r}" not in state.applied]
    if not todo:
        return
    size, total = input_bytes(source), source.count()
    work = new_work_dir(spark, "copy-ranges")
    dealt = fs.join(work, "ranges")
    schema = StructType([*source.schema.fields, StructField(RANGE_COL, IntegerType())])

    def copy(group: list[int]) -> tuple[str, list[int]]:
        folders = [fs.join(dealt, f"{RANGE_COL}={r}") for r in group if r in rows]
        if not folders:
            return "", []
        docs = spark.read.schema(schema).option("basePath", dealt).parquet(*folders)
        tasks = math.ceil(sum(rows.get(r, 0) for r in group) * size / total / TARGET_BYTES)
        docs = docs.repartitionByRange(tasks, RANGE_COL, KEY) if tasks > 1 else docs.coalesce(1)
        load = write_load(spark, docs.sortWithinPartitions(RANGE_COL, KEY), sink)
        return load, table_folder_ranges(spark, load_folder(sink, load))

    pool = ThreadPoolExecutor(max(1, min(16, spark.sparkContext.defaultParallelism)))
    try:
        missing = with_range_id(source, points)
        if len(todo) <= len(points):
            missing = missing.where(F.col(RANGE_COL).isin(todo))
        arrange(missing).write.partitionBy(RANGE_COL).parquet(dealt)
        counts = spark.read.schema(schema).parquet(dealt).groupBy(RANGE_COL).count().collect()
        rows = {r[RANGE_COL]: r["count"] for r in counts}
        step = max(1, ranges_per_job)
        groups = [todo[i : i + step] for i in range(0, len(todo), step)]
        for group, (load, written) in zip(groups, pool.map(copy, groups)):
            state = commit_load(spark, sink, state, state.layout, load, written, group, [f"range {r}" for r in group])
    finally:
        pool.shutdown(cancel_futures=True)
        fs.delete_tree(spark, work)
