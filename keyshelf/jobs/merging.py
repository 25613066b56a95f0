"""Jobs that merge documents into an existing stored table, and whole-table copies by range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.jobs.common import ARCHIVE, BATCHES, STORED, STORED_PATH, read_input, source_path, tablet_split_points, work_dir
from keyshelf.operators.layout import compact_table, create_empty_table, merge_into_table, write_new_table
from keyshelf.plans.copy import copy_table
from keyshelf.plans.loads import apply_loads, changes_after, undo_load
from keyshelf.plans.resumable import copy_by_range
from keyshelf.plans.upsert import upsert_batches, upsert_newest
from keyshelf.sources.table import RANGE_COL, read_table


def _stored_table(spark: SparkSession, tables_dir: str, job: str) -> str:
    path = fs.join(work_dir(spark, job), "stored")
    write_new_table(spark, read_input(spark, tables_dir, STORED), path, tablet_split_points(spark, tables_dir, STORED_PATH))
    return path


def merge_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived documents loaded into the stored table, replacing by key."""
    path = _stored_table(spark, tables_dir, "merge-by-key")
    merge_into_table(spark, read_input(spark, tables_dir, ARCHIVE), path, materialized=True)
    return read_table(spark, path).select(KEY, "acct", "weight_kg", "created", "updated", "note", "archived_at")


def apply_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All incoming batches merged in load order, last write winning."""
    path = _stored_table(spark, tables_dir, "upsert-batches")
    upsert_batches(spark, read_input(spark, tables_dir, BATCHES), path)
    return read_table(spark, path).select(KEY, "acct", "weight_kg", "updated", "field1", "carrier_ref", "note")


def apply_batches_beside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All incoming batches applied without rewriting key ranges, then only much changed ranges rewritten.

    The batches come in two halves, so that later changes meet earlier ones.
    """
    path = _stored_table(spark, tables_dir, "upsert-beside")
    batches = read_input(spark, tables_dir, BATCHES)
    middle = batches.agg(F.percentile_approx("batch_id", 0.5)).first()[0] or 0
    upsert_batches(spark, batches.where(F.col("batch_id") <= middle), path, beside=True)
    upsert_batches(spark, batches.where(F.col("batch_id") > middle), path, beside=True)
    compact_table(spark, path, share=0.2)
    return read_table(spark, path).select(KEY, "acct", "weight_kg", "updated", "field1", "carrier_ref", "note")


def newest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming versions merged into the stored table, the newest update time winning per key."""
    path = _stored_table(spark, tables_dir, "upsert-newest")
    upsert_newest(spark, read_input(spark, tables_dir, BATCHES), path)
    return read_table(spark, path).select(
        KEY, F.coalesce("source", F.lit("stored")).alias("source"), "batch_id", "batch_pos", "updated"
    )


def log_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each incoming batch added or changed in the stored table."""
    path = _stored_table(spark, tables_dir, "change-log")
    log = fs.join(path, "_changes")
    apply_loads(spark, read_input(spark, tables_dir, BATCHES), path, log)
    new = [F.col(f"after.{c}").alias(c) for c in ("updated", "weight_kg", "note")]
    return changes_after(spark, path, log).select(F.col("load").alias("batch_id"), KEY, "change", F.col("before.updated").alias("old_updated"), *new)


def undo_faulty_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batches applied to the stored table, then batch 12 taken back out."""
    path = _stored_table(spark, tables_dir, "undo-load")
    log = fs.join(path, "_changes")
    apply_loads(spark, read_input(spark, tables_dir, BATCHES), path, log)
    reverted = undo_load(spark, path, log, 12).withColumn("reverted", F.lit(True))
    kept = ["acct", "weight_kg", "updated", "field1", "carrier_ref", "note"]
    return read_table(spark, path).join(reverted, KEY, "left").select(KEY, *kept, F.coalesce("reverted", F.lit(False)).alias("reverted"))


def clone_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table with the stored table's ranges, then every document copied into it."""
    sink = fs.join(work_dir(spark, "clone"), "sink")
    src = source_path(tables_dir, STORED)
    create_empty_table(
        spark, sink, read_input(spark, tables_dir, STORED).schema, tablet_split_points(spark, tables_dir, STORED_PATH)
    )
    copy_table(spark, src, sink)
    return read_table(spark, sink, with_range=True).select(KEY, RANGE_COL, "updated")


def resumable_stored_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table copied one range at a time with durable progress."""
    work = work_dir(spark, "resumable-copy")
    sink = fs.join(work, "sink")
    copy_by_range(
        spark, source_path(tables_dir, STORED), sink, tablet_split_points(spark, tables_dir, STORED_PATH)
    )
    return read_table(spark, sink).select(KEY, "acct", "updated", "field1", "note")


# DuckDB SQL stating what each merge job returns.

MERGE_ARCHIVE_SQL = """
SELECT a._id, a.acct, a.weight_kg, a.created, NULL::TIMESTAMPTZ AS updated, NULL::VARCHAR AS note, a.archived_at
FROM archive_docs a
UNION ALL
SELECT s._id, s.acct, s.weight_kg, s.created, s.updated, s.note, NULL::TIMESTAMPTZ
FROM shipment_docs s WHERE s._id NOT IN (SELECT _id FROM archive_docs)
"""

APPLY_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT * FROM shipment_batches),
     w AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC, batch_pos DESC) = 1)
SELECT _id, acct, weight_kg, updated, field1, carrier_ref, note FROM w
UNION ALL
SELECT _id, acct, weight_kg, updated, field1, NULL::VARCHAR, note FROM shipment_docs
WHERE _id NOT IN (SELECT _id FROM shipment_batches)
"""

NEWEST_WINS_SQL = """
WITH c AS (
  SELECT _id, 'stored' AS source, NULL::BIGINT AS batch_id, NULL::BIGINT AS batch_pos, updated, 0 AS is_batch FROM shipment_docs
  UNION ALL
  SELECT DISTINCT _id, 'batch', batch_id, batch_pos, updated, 1 FROM shipment_batches)
SELECT _id, source, batch_id, batch_pos, updated FROM c
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updated IS NOT NULL DESC, updated DESC NULLS LAST,
                           is_batch DESC, batch_id DESC NULLS LAST, batch_pos DESC NULLS LAST) = 1
"""

CLONE_SQL = """
SELECT _id, (SELECT count(*) FROM tablets t WHERE t.table_path = '/data/shipments' AND t.start_key <> ''
             AND t.start_key <= s._id)::INTEGER AS range_id, updated
FROM shipment_docs s
"""

RESUMABLE_COPY_SQL = "SELECT _id, acct, updated, field1, note FROM shipment_docs"

LOG_LOADS_SQL = """
WITH versions AS (
    SELECT _id, -1 AS batch_id, {columns}, NULL::VARCHAR AS carrier_ref FROM shipment_docs
    UNION ALL
    SELECT _id, batch_id, {columns}, carrier_ref FROM (SELECT DISTINCT * FROM shipment_batches)
    QUALIFY row_number() OVER (PARTITION BY batch_id, _id ORDER BY batch_pos DESC) = 1),
states AS (SELECT *, row({columns}, carrier_ref) AS doc FROM versions),
steps AS (SELECT *, lag(doc) OVER w AS old, lag(batch_id) OVER w IS NULL AS is_new, lag(updated) OVER w AS old_updated
          FROM states WINDOW w AS (PARTITION BY _id ORDER BY batch_id))
SELECT batch_id, _id, CASE WHEN is_new THEN 'added' ELSE 'replaced' END AS change, old_updated, updated, weight_kg, note
FROM steps WHERE batch_id >= 0 AND (is_new OR doc IS DISTINCT FROM old)
""".format(columns="acct, shipper, weight_kg, declared, pieces, created, updated, ship_day, field1, digest, tags, parcels, dest, note")

UNDO_FAULTY_LOAD_SQL = """
WITH last AS (SELECT _id, max_by(batch_id, batch_id) = 12 AS reverted FROM shipment_batches GROUP BY _id),
kept AS (SELECT * FROM (SELECT DISTINCT * FROM shipment_batches WHERE batch_id <> 12)
         QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC, batch_pos DESC) = 1),
docs AS (SELECT _id, acct, weight_kg, updated, field1, carrier_ref, note FROM kept
         UNION ALL
         SELECT _id, acct, weight_kg, updated, field1, NULL, note FROM shipment_docs WHERE _id NOT IN (SELECT _id FROM kept))
SELECT docs.*, coalesce(reverted, false) AS reverted FROM docs LEFT JOIN last USING (_id)
"""
