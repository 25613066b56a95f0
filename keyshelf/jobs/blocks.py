"""The single steps the tools are built from, each run over the input tables.

These jobs exercise one operator at a time (a scan, a sink, a key filter, a
keying step, an output split) so that each can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.functions.paths import project_paths
from keyshelf.functions.tagged_json import encode_documents
from keyshelf.jobs.common import ARCHIVE, ARCHIVE_PATH, LINES, STORED, read_input, source_path, tablet_split_points, work_dir
from keyshelf.operators.keying import assign_key, binary_sort_key
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.plans.export import export_randomized
from keyshelf.sources.json_lines import file_positions, read_json_lines
from keyshelf.sources.table import read_source, read_table


def scan_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document; a missing table raises."""
    return read_source(spark, source_path(tables_dir, STORED)).select(
        KEY, F.col("shipper.key").alias("shipper_key"), "weight_kg", "created"
    )


def write_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents written as a new key-ranged table and read back."""
    sink = fs.join(work_dir(spark, "write-new"), "sink")
    write_new_table(spark, read_input(spark, tables_dir, STORED), sink)
    return read_table(spark, sink).select(KEY, "declared", "updated")


def write_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents loaded into an existing table holding the archive."""
    sink = fs.join(work_dir(spark, "write-existing"), "sink")
    write_new_table(spark, read_input(spark, tables_dir, ARCHIVE), sink, tablet_split_points(spark, tables_dir, ARCHIVE_PATH))
    merge_into_table(spark, read_input(spark, tables_dir, STORED), sink, materialized=True)
    return read_table(spark, sink).select(KEY, "acct", "archived_at")


def write_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and accounts written as JSON lines, read back as raw text."""
    out = fs.join(work_dir(spark, "json-lines-write"), "out")
    encode_documents(read_input(spark, tables_dir, STORED), [KEY, "acct"]).write.mode("errorifexists").text(out)
    return spark.read.text(out)


def listed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields ``acct, weight_kg, note`` of every stored document."""
    return project_paths(read_input(spark, tables_dir, STORED), "acct, weight_kg, note")


def _keys_between(spark, tables_dir, start, end) -> DataFrame:
    return read_source(spark, source_path(tables_dir, STORED), start_key=start, end_key=end).select(KEY)


def keys_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys from ``00000010`` to ``00000019~``, both inclusive."""
    return _keys_between(spark, tables_dir, "00000010", "00000019~")


def keys_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys at or above ``LEGACY-``."""
    return _keys_between(spark, tables_dir, "LEGACY-", None)


def keys_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys at or below ``00000009~``."""
    return _keys_between(spark, tables_dir, None, "00000009~")


def keys_reversed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds given high to low, ``00000019~`` then ``00000010``."""
    return _keys_between(spark, tables_dir, "00000019~", "00000010")


def keyed_on_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines keyed on their file path."""
    return assign_key(read_input(spark, tables_dir, LINES).select("path", "line_no"), "path")


def field1_sort_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's ``field1`` as a sort key, shown in hex."""
    keyed = binary_sort_key(read_input(spark, tables_dir, STORED))
    return keyed.select(KEY, F.hex("sort_key").alias("sort_key"))


def _randomized(spark: SparkSession, tables_dir: str, job: str):
    out = fs.join(work_dir(spark, job), "out")
    export_randomized(spark, source_path(tables_dir, STORED), out, num_splits=3)
    return out


def split_into_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An export spread over 2 x 3 files: the number of files and of lines."""
    out = _randomized(spark, tables_dir, "split-output")
    lines = read_json_lines(spark, out)
    return lines.agg(
        F.count_distinct("path").cast("long").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )


def sorted_by_field1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An export ordered by ``field1``: each document's position across files."""
    out = _randomized(spark, tables_dir, "sort-by-binary")
    return file_positions(read_json_lines(spark, out)).select(
        F.get_json_object("text", "$._id").alias(KEY), "pos"
    )


# DuckDB SQL stating what each of these jobs returns.

SCAN_STORED_SQL = "SELECT _id, shipper.key AS shipper_key, weight_kg, created FROM shipment_docs"
WRITE_NEW_SQL = "SELECT _id, declared, updated FROM shipment_docs"
WRITE_EXISTING_SQL = """
SELECT _id, acct, NULL::TIMESTAMPTZ AS archived_at FROM shipment_docs
UNION ALL
SELECT _id, acct, archived_at FROM archive_docs WHERE _id NOT IN (SELECT _id FROM shipment_docs)
"""
WRITE_JSON_LINES_SQL = """
SELECT CASE WHEN acct IS NULL THEN '{"_id":' || to_json(_id) || '}'
            ELSE '{"_id":' || to_json(_id) || ',"acct":{"$long":"' || acct || '"}}' END AS value
FROM shipment_docs
"""
LISTED_FIELDS_SQL = "SELECT _id, acct, weight_kg, note FROM shipment_docs"
KEYS_BETWEEN_SQL = "SELECT _id FROM shipment_docs WHERE _id BETWEEN '00000010' AND '00000019~'"
KEYS_FROM_SQL = "SELECT _id FROM shipment_docs WHERE _id >= 'LEGACY-'"
KEYS_UNTIL_SQL = "SELECT _id FROM shipment_docs WHERE _id <= '00000009~'"
KEYED_ON_PATH_SQL = "SELECT path AS _id, path, line_no FROM json_lines"
FIELD1_SORT_KEY_SQL = "SELECT _id, hex(field1) AS sort_key FROM shipment_docs"
SPLIT_INTO_FILES_SQL = "SELECT least(6, count(*))::BIGINT AS n_files, count(*) AS n_rows FROM shipment_docs"
SORTED_BY_FIELD1_SQL = "SELECT _id, row_number() OVER (ORDER BY field1 ASC NULLS FIRST, _id) AS pos FROM shipment_docs"
