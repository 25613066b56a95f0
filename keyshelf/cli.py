"""Command-line entry to the tools, for ``spark-submit`` or ``python -m keyshelf``.

    python -m keyshelf copy --src T --sink U [--start-key K] [--end-key K] [--fields a,b.c]
    python -m keyshelf import --src FOLDER --sink T [--id FIELD] [--schema-from TABLE | --variant]
                              [--keep first|latest] [--order-by FIELD] [--quarantine FOLDER]
    python -m keyshelf export --src T --sink FOLDER [--start-key K] [--end-key K] [--fields ...]
    python -m keyshelf export-randomized --src T --sink FOLDER --numsplit N [--field field1]
    python -m keyshelf presplit --src T --sink U

Options map one to one onto the keyword arguments of the functions in
:mod:`keyshelf.plans`.  The active SparkSession is used, or one is created
from the submitting environment's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyshelf.operators.layout import create_empty_table
from keyshelf.plans.copy import copy_table
from keyshelf.plans.export import export_json, export_randomized
from keyshelf.plans.import_json import KEEP_ONLY, import_json
from keyshelf.sources.table import read_layout, read_source, table_exists


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyshelf", description="Move keyed document tables with Spark.")
    sub = p.add_subparsers(dest="tool", required=True)

    c = sub.add_parser("copy", help="copy a key range and field paths into a new or existing table")
    c.add_argument("--src", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--start-key")
    c.add_argument("--end-key")
    c.add_argument("--fields", help="comma-separated dotted paths")

    i = sub.add_parser("import", help="load JSON-lines files into a table in key order")
    i.add_argument("--src", required=True)
    i.add_argument("--sink", required=True)
    i.add_argument("--id", default="_id", help="string field to use as the key")
    i.add_argument("--schema-from", help="a table whose schema declares the fields to load")
    i.add_argument("--infer-schema", action="store_true", help="derive the schema from the lines")
    i.add_argument("--variant", action="store_true", help="keep each document whole as a variant")
    i.add_argument("--keep", default=KEEP_ONLY, choices=["only", "first", "latest"])
    i.add_argument("--order-by", help="of repeated keys keep the greatest value of this field")
    i.add_argument("--quarantine", help="folder for rejected lines; the load then never fails on a line")

    e = sub.add_parser("export", help="dump a table as tagged JSON lines")
    e.add_argument("--src", required=True)
    e.add_argument("--sink", required=True)
    e.add_argument("--start-key")
    e.add_argument("--end-key")
    e.add_argument("--fields")

    r = sub.add_parser("export-randomized", help="dump a table ordered by a binary field into 2 x N files")
    r.add_argument("--src", required=True)
    r.add_argument("--sink", required=True)
    r.add_argument("--numsplit", required=True, type=int)
    r.add_argument("--field", default="field1")

    s = sub.add_parser("presplit", help="create an empty table with another table's schema and split points")
    s.add_argument("--src", required=True)
    s.add_argument("--sink", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if args.tool == "copy":
        copy_table(spark, args.src, args.sink, start_key=args.start_key, end_key=args.end_key, fields=args.fields)
    elif args.tool == "import":
        schema = None
        if args.schema_from:
            schema = read_source(spark, args.schema_from).schema
        elif args.infer_schema:
            schema = "infer"
        import_json(
            spark, args.src, args.sink, id_field=args.id, schema=schema, variant=args.variant,
            keep=args.keep, order_by=args.order_by, quarantine=args.quarantine,
        )
    elif args.tool == "export":
        export_json(spark, args.src, args.sink, start_key=args.start_key, end_key=args.end_key, fields=args.fields)
    elif args.tool == "export-randomized":
        export_randomized(spark, args.src, args.sink, num_splits=args.numsplit, field=args.field)
    elif args.tool == "presplit":
        if table_exists(spark, args.src):
            layout = read_layout(spark, args.src)
            create_empty_table(spark, args.sink, layout.schema, layout.split_points, key=layout.key)
        else:
            # a plain Parquet folder has no recorded ranges: one range, its schema
            create_empty_table(spark, args.sink, read_source(spark, args.src).schema, [])
    return 0


if __name__ == "__main__":
    sys.exit(main())
