"""Reports over landed JSON lines, run before an import.

The input is a table of lines (path, line_no, arrived, text), as produced by
:func:`keyshelf.sources.json_lines.read_json_lines` or kept by a landing
process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DecimalType, IntegerType, StructField, StructType, TimestampType

from keyshelf.functions import json_text as jt
from keyshelf.functions.tagged_json import decode_frame
from keyshelf.jobs.common import LINES, read_input
from keyshelf.operators.lines import check_lines, rejected_lines

# Verdicts of lines that hold exactly one strict JSON object.
_ONE_OBJECT = (jt.MISSING_KEY, jt.BAD_KEY, jt.CASE_CLASH, jt.DUPLICATE_NAME)


def _one_object(checked: DataFrame) -> DataFrame:
    v = F.col("verdict")
    return checked.where(v.isNull() | v.isin(*_ONE_OBJECT))


def rejected_report(lines: DataFrame) -> DataFrame:
    return rejected_lines(lines)


def duplicate_keys(lines: DataFrame) -> DataFrame:
    """Keys found on two or more valid lines, with counts and first/last facts.

    One partially aggregated ``groupBy`` on the key: a key repeated on a large
    share of lines is combined map-side before the shuffle.
    """
    # valid here: one strict JSON object with a non-empty string key; names
    # that differ only in case do not matter for this report
    v = F.col("verdict")
    valid = check_lines(lines, allow_case_clash=True).where(v.isNull() | (v == jt.CASE_CLASH))
    return (
        valid.groupBy(F.col("key").alias("_id"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("body").alias("n_versions"),
            F.min(F.struct("path", "line_no")).alias("_first"),
            F.max("arrived").alias("last_arrived"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "_id", "n_lines", "n_versions",
            F.col("_first.path").alias("first_path"),
            F.col("_first.line_no").alias("first_line_no"),
            "last_arrived",
        )
    )


DECODED = StructType(
    [
        StructField("created", TimestampType()),
        StructField("declared", DecimalType(18, 2)),
        StructField("pieces", IntegerType()),
        StructField("ship_day", DateType()),
        StructField("field1", BinaryType()),
    ]
)


def decoded_values(lines: DataFrame, schema: StructType = DECODED) -> DataFrame:
    """Typed values of every line holding one strict JSON object, repeats included."""
    docs = _one_object(check_lines(lines)).select("path", "line_no", F.try_parse_json("body").alias("_doc"))
    return decode_frame(docs, "_doc", schema, keep=["path", "line_no"])


def schema_census(lines: DataFrame) -> DataFrame:
    """Every field path of the landed documents, the kinds of value it takes, and in how many documents."""
    docs = _one_object(check_lines(lines))
    pairs = docs.select(F.explode(jt.path_kinds(F.col("body"))).alias("p"))
    return pairs.groupBy(F.col("p.path").alias("path")).agg(
        F.array_sort(F.collect_set("p.kind")).alias("types"),
        F.sum("p.first").cast("long").alias("n_docs"),
    )


def estimated_distinct_keys(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys over valid lines (error about ``rsd``)."""
    v = F.col("verdict")
    valid = check_lines(lines, allow_case_clash=True).where(v.isNull() | (v == jt.CASE_CLASH))
    return valid.agg(F.approx_count_distinct("key", rsd).cast("long").alias("approx_keys"))


def validate_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line an import must reject, with its reason."""
    return rejected_report(read_input(spark, tables_dir, LINES))


def duplicate_landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on more than one valid landed line."""
    return duplicate_keys(read_input(spark, tables_dir, LINES))


def decode_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged values of the landed lines, decoded line by line."""
    return decoded_values(read_input(spark, tables_dir, LINES))


def infer_landed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union schema of the landed documents."""
    return schema_census(read_input(spark, tables_dir, LINES))


def approx_landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct keys in the landed files."""
    return estimated_distinct_keys(read_input(spark, tables_dir, LINES))
