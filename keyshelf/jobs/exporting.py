"""Export jobs: tagged JSON dumps of stored tables, read back for checking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.tagged_json import encode_columns
from keyshelf.jobs.common import ARCHIVE, STORED, STORED_PATH, read_input, source_path, tablet_split_points, work_dir
from keyshelf.operators.layout import create_empty_table
from keyshelf.plans.export import export_json, export_randomized, export_shuffled
from keyshelf.plans.import_json import import_json
from keyshelf.sources.json_lines import file_positions, read_json_lines
from keyshelf.sources.table import read_table


def _tag_text(doc, field: str, tag: str):
    return F.try_variant_get(doc, f"$['{field}']['{tag}']", "string")


def export_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump the stored shipments; one row per line read back, with its tags."""
    out = fs.join(work_dir(spark, "export-json"), "out")
    export_json(spark, source_path(tables_dir, STORED), out)
    doc = F.parse_json("value")
    return spark.read.text(out).select(
        F.try_variant_get(doc, "$._id", "string").alias("_id"),
        F.size(F.json_object_keys("value")).alias("n_fields"),
        _tag_text(doc, "created", "$timestamp").alias("created"),
        _tag_text(doc, "declared", "$decimal").alias("declared"),
        _tag_text(doc, "pieces", "$int").alias("pieces"),
        _tag_text(doc, "ship_day", "$date").alias("ship_day"),
        _tag_text(doc, "field1", "$binary").alias("field1"),
        F.try_variant_get(doc, "$.note", "string").alias("note"),
    )


def export_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys ``LEGACY-`` to ``legacy-~`` with ``field1`` only, as tagged lines."""
    out = fs.join(work_dir(spark, "export-range"), "out")
    export_json(
        spark, source_path(tables_dir, STORED), out, start_key="LEGACY-", end_key="legacy-~", fields="field1"
    )
    return spark.read.text(out).select(
        F.get_json_object("value", "$._id").alias("_id"), "value"
    )


def _randomized(spark: SparkSession, tables_dir: str, job: str, num_splits: int, field: str) -> DataFrame:
    out = fs.join(work_dir(spark, job), "out")
    export_randomized(spark, source_path(tables_dir, STORED), out, num_splits=num_splits, field=field)
    lines = file_positions(read_json_lines(spark, out))
    return lines.select(F.get_json_object("text", "$._id").alias("_id"), "pos")


def export_in_random_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In a seeded random order into 2 x 4 files; each line's position in file-name order."""
    out = fs.join(work_dir(spark, "export-shuffled"), "out")
    export_shuffled(spark, source_path(tables_dir, STORED), out, num_splits=4, seed=7)
    lines = file_positions(read_json_lines(spark, out))
    return lines.select(F.get_json_object("text", "$._id").alias("_id"), "pos")


def export_by_field1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered by ``field1`` into 2 x 4 files; each line's position in file-name order."""
    return _randomized(spark, tables_dir, "export-randomized", 4, "field1")


def export_by_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered by ``digest`` into 2 x 2 files; each line's position in file-name order."""
    return _randomized(spark, tables_dir, "export-randomized-digest", 2, "digest")


def encode_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived document as one line of tagged JSON."""
    docs = read_input(spark, tables_dir, ARCHIVE)
    return docs.select("_id", encode_columns(docs, ["_id", "acct", "shipper", "created", "field1"]).alias("value"))


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored shipments and import the files into a new table."""
    work = work_dir(spark, "round-trip")
    out, sink = fs.join(work, "export"), fs.join(work, "sink")
    src = source_path(tables_dir, STORED)
    export_json(spark, src, out)
    import_json(spark, out, sink, schema=read_input(spark, tables_dir, STORED).schema)
    return read_table(spark, sink)


def migrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export out of key order, pre-split a new sink like the source, import the files."""
    work = work_dir(spark, "migrate")
    out, sink = fs.join(work, "export"), fs.join(work, "sink")
    src = source_path(tables_dir, STORED)
    export_randomized(spark, src, out, num_splits=4, field="field1")
    schema = read_input(spark, tables_dir, STORED).schema
    create_empty_table(spark, sink, schema, tablet_split_points(spark, tables_dir, STORED_PATH))
    import_json(spark, out, sink, schema=schema)
    return read_table(spark, sink, with_range=True)


# DuckDB SQL stating what each export job returns.

_N_FIELDS = " + ".join(
    f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END"
    for c in (
        "_id", "acct", "shipper", "weight_kg", "declared", "pieces", "created", "updated",
        "ship_day", "field1", "digest", "tags", "parcels", "dest", "note",
    )
)

EXPORT_ALL_SQL = f"""
SELECT _id, ({_N_FIELDS})::INTEGER AS n_fields,
       strftime(created, '%Y-%m-%dT%H:%M:%S.%fZ') AS created,
       CAST(declared AS VARCHAR) AS declared, CAST(pieces AS VARCHAR) AS pieces,
       CAST(ship_day AS VARCHAR) AS ship_day, base64(field1) AS field1, note
FROM shipment_docs
"""

EXPORT_KEY_RANGE_SQL = """
SELECT _id,
       CASE WHEN field1 IS NULL THEN '{"_id":' || to_json(_id) || '}'
            ELSE '{"_id":' || to_json(_id) || ',"field1":{"$binary":"' || base64(field1) || '"}}' END AS value
FROM shipment_docs WHERE _id BETWEEN 'LEGACY-' AND 'legacy-~'
"""

EXPORT_BY_FIELD1_SQL = """
SELECT _id, row_number() OVER (ORDER BY field1 ASC NULLS FIRST, _id) AS pos FROM shipment_docs
"""

EXPORT_BY_DIGEST_SQL = """
SELECT _id, row_number() OVER (ORDER BY digest ASC NULLS FIRST, _id) AS pos FROM shipment_docs
"""

ENCODE_ARCHIVE_SQL = """
SELECT _id, '{' || concat_ws(',',
    '"_id":' || to_json(_id),
    CASE WHEN acct IS NOT NULL THEN '"acct":{"$long":"' || acct || '"}' END,
    CASE WHEN shipper IS NOT NULL THEN '"shipper":{' || concat_ws(',',
        CASE WHEN shipper.key IS NOT NULL THEN '"key":{"$long":"' || shipper.key || '"}' END,
        CASE WHEN shipper.flags IS NOT NULL THEN '"flags":{' || concat_ws(',',
            CASE WHEN shipper.flags.priority IS NOT NULL THEN '"priority":' || to_json(shipper.flags.priority) END,
            CASE WHEN shipper.flags.status IS NOT NULL THEN '"status":' || to_json(shipper.flags.status) END
        ) || '}' END
    ) || '}' END,
    CASE WHEN created IS NOT NULL THEN '"created":{"$timestamp":"' || strftime(created, '%Y-%m-%dT%H:%M:%S.%fZ') || '"}' END,
    CASE WHEN field1 IS NOT NULL THEN '"field1":{"$binary":"' || base64(field1) || '"}' END
) || '}' AS value
FROM archive_docs
"""

ROUND_TRIP_SQL = "SELECT * FROM shipment_docs"

MIGRATE_SQL = """
SELECT s.*, (SELECT count(*) FROM tablets t
             WHERE t.table_path = '/data/shipments' AND t.start_key <> '' AND t.start_key <= s._id)::INTEGER AS range_id
FROM shipment_docs s
"""
