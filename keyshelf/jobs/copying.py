"""Copy jobs over the stored shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshelf import fs
from keyshelf.functions.paths import project_paths
from keyshelf.jobs.common import (
    ARCHIVE,
    ARCHIVE_PATH,
    STORED,
    read_input,
    source_path,
    tablet_split_points,
    work_dir,
)
from keyshelf.operators.layout import write_new_table
from keyshelf.plans.copy import copy_table
from keyshelf.sources.table import read_table

HOT_RANGE = ("00040404:", "00040404:~")


def _copy_to_new(spark, tables_dir, job, **kw) -> DataFrame:
    sink = fs.join(work_dir(spark, job), "sink")
    copy_table(spark, source_path(tables_dir, STORED), sink, **kw)
    return read_table(spark, sink)


def copy_hot_account_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account's key range with three nested paths, into a new table."""
    return _copy_to_new(
        spark,
        tables_dir,
        "copy-table",
        start_key=HOT_RANGE[0],
        end_key=HOT_RANGE[1],
        fields=" shipper.flags.status, weight_kg ,dest.geo.lat ",
    )


def copy_everything(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and field into a new table."""
    return _copy_to_new(spark, tables_dir, "copy-full")


def copy_from_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys at or above ``~orphan:`` with two fields."""
    return _copy_to_new(spark, tables_dir, "copy-from", start_key="~orphan:", fields="acct, updated")


def copy_until_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys at or below ``00000050`` with the list fields."""
    return _copy_to_new(spark, tables_dir, "copy-until", end_key="00000050", fields="tags, parcels")


def copy_reversed_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds given high-to-low are swapped before filtering."""
    return _copy_to_new(
        spark, tables_dir, "copy-reversed", start_key="LEGACY-~", end_key="LEGACY-", fields="field1"
    )


def copy_listed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields, one of which the table lacks and is skipped."""
    return _copy_to_new(
        spark, tables_dir, "copy-fields", fields=" acct,declared , ship_day,carrier_ref"
    )


def copy_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account's range into the existing archive table, replacing by key."""
    sink = fs.join(work_dir(spark, "copy-into-existing"), "archive")
    points = tablet_split_points(spark, tables_dir, ARCHIVE_PATH)
    write_new_table(spark, read_input(spark, tables_dir, ARCHIVE), sink, points)
    copy_table(
        spark, source_path(tables_dir, STORED), sink, start_key=HOT_RANGE[0], end_key=HOT_RANGE[1]
    )
    stored = read_input(spark, tables_dir, STORED).columns
    return read_table(spark, sink).select(*stored, "archived_at")


def nested_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping and list-crossing paths kept over every stored document."""
    docs = read_input(spark, tables_dir, STORED)
    return project_paths(docs, "shipper, shipper.key, parcels.sku, dest.geo.lat, dest.zip")


def copy_hot_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document whose key starts with one account's prefix, whatever follows it, into a new table."""
    return _copy_to_new(spark, tables_dir, "copy-prefix", prefix=HOT_RANGE[0])


# DuckDB SQL stating what each copy job returns, over the input tables.

COPY_HOT_ACCOUNT_PATHS_SQL = """
SELECT _id,
       CASE WHEN shipper IS NULL THEN NULL ELSE {'flags': CASE WHEN shipper.flags IS NULL THEN NULL
            ELSE {'status': shipper.flags.status} END} END AS shipper,
       weight_kg,
       CASE WHEN dest IS NULL THEN NULL ELSE {'geo': CASE WHEN dest.geo IS NULL THEN NULL
            ELSE {'lat': dest.geo.lat} END} END AS dest
FROM shipment_docs WHERE _id BETWEEN '00040404:' AND '00040404:~'
"""

COPY_EVERYTHING_SQL = "SELECT * FROM shipment_docs"

COPY_FROM_KEY_SQL = "SELECT _id, acct, updated FROM shipment_docs WHERE _id >= '~orphan:'"

COPY_UNTIL_KEY_SQL = "SELECT _id, tags, parcels FROM shipment_docs WHERE _id <= '00000050'"

COPY_REVERSED_BOUNDS_SQL = (
    "SELECT _id, field1 FROM shipment_docs WHERE _id BETWEEN 'LEGACY-' AND 'LEGACY-~'"
)

COPY_LISTED_FIELDS_SQL = "SELECT _id, acct, declared, ship_day FROM shipment_docs"

COPY_INTO_ARCHIVE_SQL = """
SELECT _id, acct, shipper, weight_kg, declared, pieces, created, updated, ship_day, field1,
       digest, tags, parcels, dest, note, NULL::TIMESTAMPTZ AS archived_at
FROM shipment_docs WHERE _id BETWEEN '00040404:' AND '00040404:~'
UNION ALL
SELECT a._id, a.acct, a.shipper, a.weight_kg, NULL, NULL, a.created, NULL, NULL, a.field1,
       NULL, NULL, NULL, NULL, NULL, a.archived_at
FROM archive_docs a
WHERE a._id NOT IN (SELECT _id FROM shipment_docs WHERE _id BETWEEN '00040404:' AND '00040404:~')
"""

NESTED_PATHS_SQL = """
SELECT _id, shipper,
       list_transform(parcels, lambda x: CASE WHEN x IS NULL THEN NULL ELSE {'sku': x.sku} END) AS parcels,
       CASE WHEN dest IS NULL THEN NULL ELSE {'geo': CASE WHEN dest.geo IS NULL THEN NULL
            ELSE {'lat': dest.geo.lat} END} END AS dest
FROM shipment_docs
"""

COPY_HOT_ACCOUNT_SQL = "SELECT * FROM shipment_docs WHERE starts_with(_id, '00040404:')"
