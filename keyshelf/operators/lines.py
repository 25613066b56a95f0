"""Classification of landed JSON lines before an import.

Every non-blank line gets the first failing verdict of: ``malformed``,
``not_object``, ``missing_key``, ``bad_key``, ``case_clash`` and
``duplicate_key`` (an earlier line in (path, line_no) order passed every other
check with the same key).  Good lines get a null verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.functions import json_text as jt

ORDER = ("path", "line_no")


def check_lines(lines: DataFrame, key_field: str = "_id", allow_case_clash: bool = False) -> DataFrame:
    """Add ``body`` (text without its BOM), ``verdict`` and ``key`` to each line.

    Blank lines get the verdict ``blank``.  With ``allow_case_clash`` names
    that differ only in case pass (exactly repeated names still fail).
    """
    body = jt.strip_bom(F.col("text"))
    checked = lines.withColumn("body", body).withColumn("_v", jt.line_verdict(F.col("body"), key_field))
    verdict = F.col("_v.verdict")
    if allow_case_clash:
        verdict = F.when(verdict == jt.CASE_CLASH, F.lit(None)).otherwise(verdict)
    verdict = F.when(verdict == jt.DUPLICATE_NAME, F.lit(jt.CASE_CLASH)).otherwise(verdict)
    # Very deep nesting and very long numbers pass the strict check but cannot be decoded.
    undecodable = verdict.isNull() & F.try_parse_json("body").isNull()
    verdict = F.when(undecodable, F.lit(jt.MALFORMED)).otherwise(verdict)
    return checked.withColumn("verdict", verdict).withColumn("key", F.col("_v.key")).drop("_v")


def mark_repeated_keys(checked: DataFrame) -> DataFrame:
    """Turn the verdict of every good line but the first per key into ``duplicate_key``.

    The first line per key comes from a partially aggregated ``min`` over
    (path, line_no), joined back on the key; AQE's skew-join handling splits a
    key that repeats on a large share of lines.  Only good lines take part in
    the join: rejected lines (whose keys are mostly null) bypass it, so they
    never pile up in one partition.
    """
    good = checked.where(F.col("verdict").isNull())
    rest = checked.where(F.col("verdict").isNotNull())
    first = good.groupBy("key").agg(F.min(F.struct(*ORDER)).alias("_first"))
    joined = good.join(first, "key")
    is_first = (F.col("_first.path") == F.col("path")) & (F.col("_first.line_no") == F.col("line_no"))
    marked = joined.withColumn(
        "verdict", F.when(is_first, F.lit(None).cast("string")).otherwise(F.lit(jt.DUPLICATE_KEY))
    ).drop("_first")
    return marked.unionByName(rest)


def rejected_lines(lines: DataFrame, key_field: str = "_id") -> DataFrame:
    """(path, line_no, reason) for every non-blank line an import must reject."""
    checked = mark_repeated_keys(check_lines(lines, key_field))
    return checked.where(F.col("verdict").isNotNull() & (F.col("verdict") != jt.BLANK)).select(
        "path", "line_no", F.col("verdict").alias("reason")
    )
