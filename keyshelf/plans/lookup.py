"""Finding documents by a field other than the key, without reading the whole table.

For every file, Bloom filters record which values of the field it may hold. Each value sets a few bits in one
of several bitmaps, so the filters grow with the largest file and are compared by a join. The index belongs to
the loads of a table: files that a later merge wrote are read in full until the index is written again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.schema import qcol
from keyshelf.sources.table import LOAD_COL, read_ranges, read_version, settled_version

BITS = 32_768  # of one bitmap, as Spark's bitmap functions have it
BITS_EACH, HASHES = 10, 4


def _index_folder(table: str, field: str, version: int) -> str:
    return fs.join(table, f"_index-{field}", f"version={version}")


def _newest_index(spark: SparkSession, table: str, field: str) -> DataFrame:
    folder = fs.join(table, f"_index-{field}")
    found = [int(n.split("=")[1]) for n in fs.list_names(spark, folder) if fs.exists(spark, fs.join(folder, n, "_SUCCESS"))]
    if not found:
        raise FileNotFoundError(f"{table} has no index of {field}")
    return spark.read.parquet(_index_folder(table, field, max(found)))


def _bits(value: Column) -> Column:
    """The bits that a value sets in its bitmap."""
    return F.array_distinct(F.array(*(F.pmod(F.xxhash64(F.lit(n), value), F.lit(BITS)) for n in range(HASHES))))


def index_values(spark: SparkSession, table: str, field: str) -> None:
    """Write the filters of all current files for a string field, beside those of earlier versions."""
    state = settled_version(spark, table)
    rows = read_ranges(spark, table, state)
    # Spark spells the start of a path in more than one way, so files go by their place in the table.
    file = F.substring_index("_metadata.file_path", f"/{LOAD_COL}=", -1)
    values = rows.select(file.alias("file"), qcol(field).alias("value"))
    largest = values.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    bitmaps = max(1, math.ceil(largest * BITS_EACH / BITS))
    bitmap = F.pmod(F.xxhash64("value"), F.lit(bitmaps)).alias("bitmap")
    bits = values.select("file", bitmap, F.explode(_bits(F.col("value"))).alias("bit"), F.lit(bitmaps).alias("bitmaps"))
    filters = bits.groupBy("file", "bitmap", "bitmaps").agg(F.bitmap_construct_agg("bit").alias("bits"))
    filters.write.parquet(_index_folder(table, field, state.number))


def files_with(spark: SparkSession, table: str, field: str, wanted: DataFrame) -> list[str]:
    """The files that may hold one of the wanted values, given in the column ``value``."""
    current = read_ranges(spark, table, settled_version(spark, table)).inputFiles()
    filters = _newest_index(spark, table, field)
    bitmaps = filters.agg(F.max("bitmaps")).first()[0] or 1
    asked = wanted.select(F.pmod(F.xxhash64("value"), F.lit(bitmaps)).alias("bitmap"), _bits(F.col("value")).alias("asked"))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    possible = {r[0] for r in filters.join(asked, "bitmap").where(F.forall("asked", is_set)).select("file").distinct().collect()}
    indexed = {r[0] for r in filters.select("file").distinct().collect()}
    places = {file: file.rsplit(f"/{LOAD_COL}=", 1)[-1] for file in current}
    return [file for file, place in places.items() if place in possible or place not in indexed]


def find_by(spark: SparkSession, table: str, field: str, wanted: DataFrame) -> DataFrame:
    """Each wanted ``value`` with the documents that hold it in a field, or with nulls if none does."""
    files = files_with(spark, table, field, wanted)
    schema = read_version(spark, table).layout.schema
    docs = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return wanted.join(docs, F.col("value").eqNullSafe(qcol(field)), "left")
