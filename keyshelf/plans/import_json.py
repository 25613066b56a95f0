"""Load files of JSON documents into key-ranged tables.

Lines are checked strictly (see :mod:`keyshelf.operators.lines`), good lines
are parsed once into a variant inside the JVM and decoded field by field from
their type tags, the chosen field becomes the string key ``_id``, and the
documents are written in key order: into a new table (range partitioning
picks the split points) or an existing one (each document is routed to the
range its key falls in and replaces the stored document with that key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from keyshelf import fs
from keyshelf.functions import json_text as jt
from keyshelf.functions.infer import infer_shape, settled, shape_schema
from keyshelf.functions.keys import KEY
from keyshelf.functions.schema import qcol
from keyshelf.functions.tagged_json import decode_frame
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.operators.lines import check_lines, mark_repeated_keys
from keyshelf.session import new_work_dir
from keyshelf.sources.json_documents import cut_documents, join_documents
from keyshelf.sources.json_lines import number_lines, read_raw_lines
from keyshelf.sources.table import LOAD_COL, RANGE_COL, table_exists

# Columns that a document's own fields cannot take.
RESERVED = (KEY, RANGE_COL, LOAD_COL)

KEEP_ONLY = "only"  # a repeated key is an error
KEEP_FIRST = "first"  # the line first in (path, line_no) order wins
KEEP_LATEST = "latest"  # the line with the greatest (arrived, path, line_no) wins


def decode_documents(
    good: DataFrame, schema: StructType | None, *, variant: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed documents from checked good lines; ``_id`` is the line's key.

    With ``variant`` each document is kept whole as ``doc VARIANT``, keeping
    its own value types, null apart from absent, and names that differ only
    in case.  Otherwise the fields of ``schema`` are decoded from their tags;
    fields outside the schema are not loaded.  Columns in ``keep`` are carried
    along after the key.
    """
    parsed = good.select(F.col("key").alias(KEY), *keep, F.try_parse_json(F.col("body")).alias("_doc"))
    if variant:
        return parsed.withColumnRenamed("_doc", "doc")
    fields = StructType([f for f in schema.fields if f.name != KEY])
    return decode_frame(parsed, "_doc", fields, keep=[KEY, *keep])


def document_schema(schema: StructType | None, variant: bool) -> StructType:
    if variant:
        return StructType([StructField(KEY, StringType()), StructField("doc", VariantType())])
    return StructType([StructField(KEY, StringType())] + [f for f in schema.fields if f.name != KEY])


def _fail_on_bad(checked: DataFrame) -> DataFrame:
    bad = F.concat(
        F.lit("rejected JSON line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(" ("), F.col("verdict"), F.lit(")"),
    )
    return checked.withColumn(
        "key", F.when(F.col("verdict").isNotNull(), F.raise_error(bad)).otherwise(F.col("key"))
    )


def _keep_one(docs: DataFrame, keep: str, order_by: str | None = None) -> DataFrame:
    """One document per key, chosen by line order (or by a field, then line
    order); hot keys combine map-side."""
    if order_by is not None:
        order = F.struct(F.col(order_by), "arrived", "path", "line_no")
    elif keep == KEEP_LATEST:
        order = F.struct("arrived", "path", "line_no")
    else:
        order = F.struct("path", "line_no")
    payload = F.struct(*[c for c in docs.columns if c not in (KEY, "arrived", "path", "line_no")])
    pick = F.max_by(payload, order) if keep == KEEP_LATEST or order_by else F.min_by(payload, order)
    return docs.groupBy(KEY).agg(pick.alias("_doc")).select(KEY, "_doc.*")


class StagedRows:
    """Rows written once to the shared folder, and removed together when the load is over."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folders = spark, []

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        self.folders.append(new_work_dir(self.spark, name))
        path = fs.join(self.folders[-1], "rows")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        while self.folders:
            fs.delete_tree(self.spark, self.folders.pop())


def import_json(
    spark: SparkSession,
    src,
    sink: str,
    *,
    id_field: str = KEY,
    schema: StructType | None = None,
    variant: bool = False,
    keep: str = KEEP_ONLY,
    quarantine: str | None = None,
    order_by: str | None = None,
    partitions: int | None = None,
    multi_line: bool = False,
) -> None:
    """Import JSON documents from ``src`` (a folder of files or a lines DataFrame).

    * Files hold one document per line, or with ``multi_line`` documents that
      may each span several lines, with white space between them.  A document's
      line number is that of its first line.
    * ``id_field`` names the string field that becomes the key ``_id``; the
      field itself is kept and any ``_id`` in the line is replaced.
    * ``schema`` declares the fields to decode, or ``"infer"`` derives it from
      all good lines in one aggregation (see :mod:`keyshelf.functions.infer`);
      ``variant=True`` keeps each document whole instead.  Both accept names that
      differ only in case.
    * Without ``quarantine`` any bad line fails the load, as does a repeated
      key unless ``keep`` is ``"first"`` or ``"latest"``; the failure comes
      before the sink is created or changed, so no partial table is left.
    * ``order_by`` names a decoded field: of lines sharing a key the one with
      its greatest value wins (null lowest, then the latest arrival).
    * With ``quarantine`` (a folder) bad lines and later repeats of a key are
      written there with their path, line number and reason, in a ``load=``
      folder per load, and the load never fails on a line.

    Blank and whitespace-only lines are skipped.  A new sink is created in key
    order; an existing (for example pre-split) sink keeps its split points.
    """
    if schema is None and not variant:
        raise ValueError("give a schema, or variant=True to keep documents whole")
    infer = isinstance(schema, str) and schema == "infer"
    stored = StagedRows(spark)

    def check(lines: DataFrame) -> DataFrame:
        return check_lines(lines, id_field, allow_case_clash=variant or infer)

    try:
        # Each text is checked once. What is read more than once after that is stored.
        if isinstance(src, DataFrame) or multi_line:
            lines = src if isinstance(src, DataFrame) else join_documents(stored(cut_documents(spark, src), "import-parts"))
            checked = check(lines)
            if quarantine is not None or infer:
                checked = stored(checked, "import-lines")
        else:
            # Blank lines count for the numbers, which come from small columns of the stored lines.
            lines = stored(check(read_raw_lines(spark, src)).drop("body"), "import-lines")
            checked = number_lines(lines).withColumn("body", jt.strip_bom(F.col("text")))
        checked = checked.where(F.col("verdict").isNull() | (F.col("verdict") != jt.BLANK))
        if infer:
            shape = infer_shape(checked.where(F.col("verdict").isNull()))
            shape.fields.pop(KEY, None)
            schema = shape_schema(shape, RESERVED)
            checked = checked.withColumn("body", F.when(F.col("verdict").isNull(), settled(F.col("body"), shape, RESERVED)))
        # The range partitioner samples its input and the write reads it again, so decoded documents
        # are stored. Bad lines fail here, before any table exists.
        docs = stored(_documents(checked, schema, variant, keep, quarantine, order_by), "import-documents")
        if infer:
            docs = docs.select(KEY, *(F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata) for f in schema.fields))
        if table_exists(spark, sink):
            merge_into_table(spark, docs, sink, materialized=True, partitions=partitions)
        else:
            write_new_table(spark, docs, sink, partitions=partitions)
    finally:
        stored.remove()


def _documents(checked, schema, variant, keep, quarantine, order_by) -> DataFrame:
    """The documents to load, one per key; bad lines fail or go to the quarantine."""
    if quarantine is not None:
        checked = mark_repeated_keys(checked)
        _write_rejected(checked, quarantine)
        docs = decode_documents(checked.where(F.col("verdict").isNull()), schema, variant=variant)
    else:
        guarded = _fail_on_bad(checked)
        if keep == KEEP_ONLY and order_by is None:
            docs = decode_documents(guarded, schema, variant=variant)
        else:
            docs = _keep_one(_with_order(guarded, schema, variant), keep, order_by)
    return docs if variant else docs.select(*(qcol(n) for n in document_schema(schema, variant).fieldNames()))


def _write_rejected(checked: DataFrame, quarantine: str) -> None:
    """Write rejected lines to a folder of this load's own, named by what it holds.

    Another load adds its folder beside it; a rerun of the same load writes its own folder again.
    """
    rejected = checked.where(F.col("verdict").isNotNull()).select(
        "path", "line_no", F.col("verdict").alias("reason"), "text"
    )
    total = F.sum(F.xxhash64("path", "line_no", "text").cast("decimal(38,0)"))
    rows, digest = rejected.agg(F.count(F.lit(1)), total).first()
    rejected.write.mode("overwrite").parquet(fs.join(quarantine, f"load={rows}-{abs(int(digest or 0)):x}"))


def _with_order(guarded: DataFrame, schema, variant: bool) -> DataFrame:
    return decode_documents(guarded, schema, variant=variant, keep=("arrived", "path", "line_no"))
