"""Jobs that archive old shipments, index their parcels and repair their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.jobs.common import ARCHIVE, ARCHIVE_PATH, STORED, STORED_PATH, read_input, tablet_split_points, work_dir
from keyshelf.operators.layout import write_new_table
from keyshelf.plans.upkeep import index_list_field, move_documents, repair_keys
from keyshelf.sources.table import read_table

ARCHIVE_BEFORE, ARCHIVED_AT = "2026-04-01T00:00:00Z", "2026-07-01T00:00:00Z"


def archive_old(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments created before a date moved to the archive; both tables as they are afterwards."""
    work = work_dir(spark, "archive-old")
    stored, archive = fs.join(work, "stored"), fs.join(work, "archive")
    for path, name, ranges in ((stored, STORED, STORED_PATH), (archive, ARCHIVE, ARCHIVE_PATH)):
        write_new_table(spark, read_input(spark, tables_dir, name), path, tablet_split_points(spark, tables_dir, ranges))
    old = F.col("created") < F.lit(ARCHIVE_BEFORE).cast("timestamp")
    move_documents(spark, stored, archive, old, archived_at=F.lit(ARCHIVED_AT).cast("timestamp"))
    columns = [KEY, "created", "updated", "note"]
    left = read_table(spark, stored).select(F.lit("stored").alias("location"), *columns, F.lit(None).cast("timestamp").alias("archived_at"))
    return left.union(read_table(spark, archive).select(F.lit("archive"), *columns, "archived_at"))


def index_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An index table from parcel SKU to the shipments that hold it."""
    sink = fs.join(work_dir(spark, "parcel-index"), "index")
    index_list_field(spark, read_input(spark, tables_dir, STORED), sink, "parcels", "sku")
    return read_table(spark, sink).select("sku", "doc_id", F.col("n").alias("n_parcels"))


def repair_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipments in a new table with malformed account keys put into the standard form."""
    work = work_dir(spark, "repair-keys")
    sink = fs.join(work, "sink")
    repair_keys(spark, read_input(spark, tables_dir, STORED), sink, fs.join(work, "conflicts"))
    return read_table(spark, sink).select(KEY, "old_id", "acct", "updated", "note")


# DuckDB SQL stating what each job returns.

ARCHIVE_OLD_SQL = """
WITH moved AS (SELECT * FROM shipment_docs WHERE created < TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT 'stored' AS location, _id, created, updated, note, NULL::TIMESTAMPTZ AS archived_at
FROM shipment_docs WHERE _id NOT IN (SELECT _id FROM moved)
UNION ALL
SELECT 'archive', _id, created, updated, note, TIMESTAMPTZ '2026-07-01 00:00:00+00' FROM moved
UNION ALL
SELECT 'archive', _id, created, NULL, NULL, archived_at FROM archive_docs WHERE _id NOT IN (SELECT _id FROM moved)
"""

INDEX_PARCELS_SQL = """
SELECT parcel.sku AS sku, _id AS doc_id, count(*) AS n_parcels
FROM (SELECT _id, unnest(parcels) AS parcel FROM shipment_docs)
WHERE parcel.sku IS NOT NULL GROUP BY ALL
"""

REPAIR_ACCOUNT_KEYS_SQL = """
SELECT CASE WHEN regexp_matches(_id, '^[0-9]{1,8}[: ]')
            THEN lpad(regexp_extract(_id, '^[0-9]+'), 8, '0') || ':' || substr(_id, length(regexp_extract(_id, '^[0-9]+')) + 2)
            ELSE _id END AS new_id, _id AS old_id, acct, updated, note
FROM shipment_docs
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY updated DESC NULLS LAST, old_id DESC) = 1
"""
REPAIR_ACCOUNT_KEYS_SQL = f"SELECT new_id AS _id, old_id, acct, updated, note FROM ({REPAIR_ACCOUNT_KEYS_SQL})"
