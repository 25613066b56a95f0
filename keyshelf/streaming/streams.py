"""Continuous export, upsert and import with Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyshelf import fs
from keyshelf.functions import json_text as jt
from keyshelf.functions.keys import KEY
from keyshelf.functions.tagged_json import encode_documents
from keyshelf.operators.layout import create_empty_table, merge_into_table
from keyshelf.operators.lines import check_lines
from keyshelf.plans.import_json import StagedRows, decode_documents
from keyshelf.plans.upsert import last_write_per_key
from keyshelf.sources.json_lines import number_lines
from keyshelf.sources.table import read_layout, read_table


def export_stream(docs: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Write each arriving document as one tagged JSON line.

    Spark's file sink commits each micro-batch through its own log, and the
    checkpoint records source progress, so after a restart no line is lost
    or written twice.
    """
    writer = (
        encode_documents(docs)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _merge_arrivals(
    arrivals: DataFrame, checkpoint: str, prepare: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], None], available_now: bool
) -> StreamingQuery:
    """Store the rows of each micro-batch with the checkpoint, then ``merge`` what was stored into a table.

    A merge rewrites every key range that it touches.  A run over all available rows therefore merges them
    together once its micro-batches are done, and returns after that; a continuous one merges each
    micro-batch at once.  What a stopped run stored but did not merge goes into the next merge.  ``merge``
    gets the rows with their micro-batch as ``_epoch``, and may get the same rows again after a stop.
    """
    spark = arrivals.sparkSession
    folder, progress = fs.join(checkpoint, "arrived"), fs.join(checkpoint, "merged")
    stored: list[str] = []

    def merged() -> int:
        return int(fs.read_text(spark, progress)) if fs.exists(spark, progress) else -1

    def merge_stored() -> None:
        done = merged()
        last = max((int(name.split("=")[1]) for name in fs.list_names(spark, folder) if name.startswith("_epoch=")), default=-1)
        if last > done:
            merge(spark.read.parquet(folder).where(F.col("_epoch") > done))
            fs.write_text(spark, progress, str(last))
        while stored:
            fs.delete_tree(spark, stored.pop())

    def store(batch: DataFrame, epoch: int) -> None:
        if epoch > merged():
            path = fs.join(folder, f"_epoch={epoch}")
            prepare(batch).write.mode("overwrite").parquet(path)
            stored.append(path)
        if not available_now:
            merge_stored()

    writer = arrivals.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    merge_stored()
    return query


def upsert_stream(batches: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Merge arriving document versions into an existing table, last write winning.

    Arrived rows are reduced to the last version per key and merged with
    :func:`~keyshelf.operators.layout.merge_into_table`: all available ones
    together, or with ``available_now=False`` those of each micro-batch.  The load position
    applied last to each key is kept beside the documents, in the table's
    hidden ``_positions`` folder, so a version that arrives after a later one
    is passed over.  Rows that are merged again after a stop apply the
    same versions again, which changes nothing.
    """
    spark = batches.sparkSession
    positions = fs.join(table, "_positions")
    place = ("batch_id", "batch_pos")

    def merge(arrived: DataFrame) -> None:
        newest = last_write_per_key(arrived, drop=("loaded_at", "_epoch"))
        create_empty_table(spark, positions, newest.select(KEY, *place).schema, read_layout(spark, table).split_points)
        applied = read_table(spark, positions).select(KEY, F.struct(*place).alias("_applied"))
        later = F.col("_applied").isNull() | (F.struct(*place) >= F.col("_applied"))
        rows = StagedRows(spark)
        try:
            newest = rows(newest.join(applied, KEY, "left").where(later).drop("_applied"), "upsert-documents")
            merge_into_table(spark, newest.drop(*place), table, materialized=True)
            merge_into_table(spark, newest.select(KEY, *place), positions, materialized=True)
        finally:
            rows.remove()

    return _merge_arrivals(batches, checkpoint, lambda batch: batch, merge, available_now)


def import_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Import JSON-lines files as they land, the newest line winning per key.

    Each file is read once, in arrival (modification time) order.  Good lines
    carry their (arrived, path, line_no) as ``_source``; the table keeps, per
    key, the document with the greatest one, so files arriving out of order
    still give the same table.  Bad lines go to ``quarantine`` with path, line
    number and reason, one folder per micro-batch, which a replayed micro-batch writes anew.
    The documents of all available files are merged together, or with
    ``available_now=False`` those of each micro-batch.
    """
    # Landed files can be months apart and sit in dated sub-folders.
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("value").alias("text"),
    )
    full_schema = StructType(list(schema.fields))

    def merge(arrived: DataFrame) -> None:
        rows = StagedRows(spark)
        try:
            merge_lines(number_lines(rows(check_lines(arrived).drop("body"), "import-lines")), rows)
        finally:
            rows.remove()

    def merge_lines(lines: DataFrame, rows: StagedRows) -> None:
        _set_aside(lines.where(F.col("verdict") != jt.BLANK), quarantine)
        good = lines.where(F.col("verdict").isNull()).withColumn("body", jt.strip_bom(F.col("text")))
        newest = (
            good.groupBy("key")
            .agg(F.max_by(F.struct("body"), F.struct("arrived", "path", "line_no")).alias("_b"),
                 F.max(F.struct("arrived", "path", "line_no")).alias("_source"))
            .select("key", F.col("_b.body").alias("body"), "_source")
        )
        typed = rows(decode_documents(newest, full_schema, keep=("_source",)), "import-documents")
        if not typed.isEmpty():
            merge_into_table(spark, typed, table, prefer="_source", materialized=True)

    def with_place(batch: DataFrame) -> DataFrame:
        return batch.withColumn("_mid", F.monotonically_increasing_id())

    return _merge_arrivals(raw, checkpoint, with_place, merge, available_now)


def _set_aside(rejected: DataFrame, quarantine: str) -> None:
    """Write rejected lines to a folder for each micro-batch; without any, an empty one keeps the columns readable."""
    rejected = rejected.select("path", "line_no", F.col("verdict").alias("reason"), "text", F.col("_epoch").alias("epoch"))
    writer = rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("epoch").parquet(quarantine)
    spark = rejected.sparkSession
    if not any(name.startswith("epoch=") for name in fs.list_names(spark, quarantine)):
        rejected.drop("epoch").limit(0).write.mode("overwrite").parquet(fs.join(quarantine, "epoch=0"))
