"""Dump tables as type-tagged JSON lines."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.functions.tagged_json import encode_columns, encode_documents
from keyshelf.operators.keying import binary_sort_key
from keyshelf.operators.line_files import FILE_COL, write_line_files
from keyshelf.operators.rank import keys_at_ranks
from keyshelf.operators.sizing import TARGET_BYTES, input_bytes
from keyshelf.plans.copy import select_documents


def _refuse_existing(spark: SparkSession, sink: str) -> None:
    if fs.exists(spark, sink):
        raise FileExistsError(f"output folder already exists: {sink}")


def export_json(
    spark: SparkSession,
    src: str,
    sink: str,
    *,
    start_key: str | None = None,
    end_key: str | None = None,
    fields: str | Iterable[str] | None = None,
) -> None:
    """Write one tagged JSON document per line, one file per read partition.

    No shuffle: documents stream from the scan straight into text files.
    The sink folder must not exist; the source is only read.
    """
    _refuse_existing(spark, sink)
    docs = select_documents(spark, src, start_key=start_key, end_key=end_key, fields=fields)
    encode_documents(docs).write.mode("errorifexists").text(sink)


def export_randomized(
    spark: SparkSession,
    src: str,
    sink: str,
    *,
    num_splits: int,
    field: str = "field1",
) -> None:
    """Export ordered by a binary field into ``2 * num_splits`` files.

    Lines are in ascending order of ``field`` (unsigned bytes, nulls first,
    ties by key) across files taken in name order and within each file, which
    breaks up key order without any random numbers.  One range shuffle does
    both the spreading and the ordering, over several tasks for each file of a large table.
    """
    if num_splits is None or int(num_splits) < 1:
        raise ValueError("num_splits must be a positive integer")
    _refuse_existing(spark, sink)
    docs = select_documents(spark, src)
    keyed = binary_sort_key(docs, field, name="_sort")
    order = [F.col("_sort").asc_nulls_first(), F.col(KEY).asc_nulls_first()]
    files = 2 * int(num_splits)
    tasks = max(1, math.ceil(input_bytes(docs) / files / TARGET_BYTES))  # for each file
    spread = keyed.repartitionByRange(files * tasks, *order).sortWithinPartitions(*order)
    file = F.floor(F.spark_partition_id() / tasks).cast("int").alias(FILE_COL)
    write_line_files(spread.select(file, encode_columns(spread, docs.columns).alias("value")), files, sink)


def export_shuffled(
    spark: SparkSession, src: str, sink: str, *, num_splits: int, seed: int = 0, only: int | None = None
) -> None:
    """Export in a seeded random order into ``2 * num_splits`` files of equal length.

    A document's place depends on its key, the seed and the other keys only, so every run gives the same
    files, whatever the order of the source or the number of tasks. ``only`` writes one of the files again,
    counted from 0, into a new folder.
    """
    if num_splits is None or int(num_splits) < 1:
        raise ValueError("num_splits must be a positive integer")
    _refuse_existing(spark, sink)
    docs = select_documents(spark, src)
    drawn = F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col(KEY))), 16, "0")
    placed = docs.withColumn("_place", F.concat(drawn, F.col(KEY)))
    files, total = 2 * int(num_splits), docs.count()
    cuts = sorted({total * n // files for n in range(1, files)} - {0})
    bounds = sorted(keys_at_ranks(placed, cuts, key="_place", n_rows=total).values())
    placed = placed.withColumn("_file", range_id_of(F.col("_place"), bounds))
    if only is not None:
        placed = placed.where(F.col("_file") == only).withColumn("_file", F.lit(0))
    count = len(bounds) + 1 if only is None else 1
    ordered = placed.repartitionById(count, F.col("_file")).sortWithinPartitions("_place")
    encode_documents(ordered, docs.columns).write.mode("errorifexists").text(sink)
