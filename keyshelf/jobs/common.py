"""Shared pieces of the jobs: input tables, range metadata and work folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.session import new_work_dir

STORED = "shipment_docs"
BATCHES = "shipment_batches"
ARCHIVE = "archive_docs"
LINES = "json_lines"
TABLETS = "tablets"

STORED_PATH = "/data/shipments"
ARCHIVE_PATH = "/data/shipments_archive"

HOT_ACCOUNT = 40404


def source_path(tables_dir: str, name: str) -> str:
    return fs.join(tables_dir, f"{name}.parquet")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(tables_dir, name))


def tablet_ranges(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """(tablet_id, start_key) of one stored table; ``""`` marks the lowest range."""
    return (
        read_input(spark, tables_dir, TABLETS)
        .where(F.col("table_path") == table_path)
        .select("tablet_id", "start_key")
    )


def tablet_split_points(spark: SparkSession, tables_dir: str, table_path: str) -> list[str]:
    """The non-empty start keys of a table's ranges, ascending.

    Range metadata has one row per range, so it is collected to the driver.
    """
    rows = tablet_ranges(spark, tables_dir, table_path).where(F.col("start_key") != "").collect()
    return sorted(r["start_key"] for r in rows)


def work_dir(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)


def landed_schema(spark: SparkSession, tables_dir: str):
    """Declared schema of landed shipment JSON: the stored fields plus ``tracking_no``."""
    from pyspark.sql.types import StringType, StructField, StructType

    stored = read_input(spark, tables_dir, STORED).schema
    fields = [stored["_id"], StructField("tracking_no", StringType())]
    fields += [f for f in stored.fields if f.name != "_id"]
    return StructType(fields)
