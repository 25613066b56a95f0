"""Tables whose files are narrow in two fields, so that a search by either one skips most of them.

Documents are ordered by the first field and cut into equal slices; each slice is ordered by the second field
and cut into equal files. A search by the first field meets few slices, and one by the second field few files
of each slice. The cuts are exact ranks, so frequent values and nulls don't make large files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType, TimestampType

from keyshelf import fs
from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.operators.layout import write_new_table
from keyshelf.operators.rank import keys_at_ranks
from keyshelf.sources.table import RANGE_COL, read_table

PLACE = "_place"
SPANS_DIR = "_spans"
AFTER_ALL = "~"


def sort_text(value: Column, dtype: DataType) -> Column:
    """Text that sorts like a whole number, time, date or string; null comes last."""
    if isinstance(dtype, StringType):
        text = F.concat(F.lit("="), value)
    else:
        if isinstance(dtype, TimestampType):
            value = F.unix_micros(value)
        elif isinstance(dtype, DateType):
            value = F.unix_date(value)
        elif not isinstance(dtype, LongType):
            value = value.cast("long")
        # Adding 2^63 makes all numbers positive, and 20 digits hold the greatest.
        text = F.lpad((value.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.coalesce(text, F.lit(AFTER_ALL))


def cluster_table(spark: SparkSession, docs: DataFrame, sink: str, first: str, second: str, files: int = 64) -> None:
    """Write documents to a new table of ``files`` files (a square number), or one per document if fewer.

    The files are the table's ranges. ``sink/_spans`` holds the least and greatest value of both fields in
    each, for :func:`search`. Documents get the field ``_place``, which is the table's key.
    """
    total, slices = docs.count(), math.isqrt(files)
    files = slices * slices

    def placed(rows: DataFrame, field: str, *before: Column) -> DataFrame:
        return rows.withColumn(PLACE, F.concat_ws("\0", *before, sort_text(F.col(field), docs.schema[field].dataType), F.col(KEY)))

    def cuts(rows: DataFrame, count: int) -> list[str]:
        ranks = sorted({total * n // count for n in range(1, count)} - {0})
        return sorted(keys_at_ranks(rows, ranks, key=PLACE, n_rows=total).values())

    by_first = placed(docs, first)
    slice_no = F.lpad(range_id_of(F.col(PLACE), cuts(by_first, slices)).cast("string"), 6, "0")
    by_both = placed(by_first.withColumn("_slice", slice_no), second, F.col("_slice")).drop("_slice")
    write_new_table(spark, by_both, sink, cuts(by_both, files), key=PLACE, one_file_each=True)
    ends = [f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("least", F.min), ("greatest", F.max))]
    read_table(spark, sink, with_range=True).groupBy(RANGE_COL).agg(*ends).write.parquet(fs.join(sink, SPANS_DIR))


def matching_files(spark: SparkSession, table: str, field: str, least: object, greatest: object) -> list[int]:
    """The numbers of the files that may hold a value between the two, both included."""
    spans = spark.read.parquet(fs.join(table, SPANS_DIR))
    meets = (F.col(f"least_{field}") <= F.lit(greatest)) & (F.col(f"greatest_{field}") >= F.lit(least))
    return [r[0] for r in spans.where(meets).select(RANGE_COL).collect()]


def search(spark: SparkSession, table: str, field: str, least: object, greatest: object) -> DataFrame:
    """Documents whose field lies between two values, both included, read from the matching files only."""
    files = matching_files(spark, table, field, least, greatest)
    found = read_table(spark, table, with_range=True).where(F.col(RANGE_COL).isin(files) & F.col(field).between(least, greatest))
    return found.drop(RANGE_COL, PLACE)
