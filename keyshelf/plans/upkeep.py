"""Keeping stored tables in order: replicas, archives, field indexes and malformed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.functions.tagged_json import encode_columns
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.sources.table import RANGE_COL, read_layout, read_table

ADDED, DELETED, REPLACED, UNCHANGED = "added", "deleted", "replaced", "unchanged"
PARTS = 64  # of each key range, compared by checksums


def with_part(docs: DataFrame, split_points: list[str]) -> DataFrame:
    """Documents with their key range and, by a hash of the key, their ``part`` of it."""
    place = F.coalesce(range_id_of(F.col(KEY), split_points), F.lit(0))
    return docs.withColumns({RANGE_COL: place, "part": F.pmod(F.xxhash64(KEY), F.lit(PARTS))})


def differing_parts(new: DataFrame, old: DataFrame, fields: list[str]) -> DataFrame:
    """The (``range_id``, ``part``) in which two sides differ, by counts and 128-bit checksums of whole documents.

    Sums are made where the documents are read, so only one row per part is shuffled.
    """

    def digests(docs: DataFrame, side: str) -> DataFrame:
        rows = docs.select(RANGE_COL, "part", encode_columns(docs, [KEY, *fields]).alias("text"))
        sums = [F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(20,0)")) for seed in (1, 2)]
        return rows.groupBy(RANGE_COL, "part").agg(F.struct(F.count("*"), *sums).alias(side))

    both = digests(new, "new").join(digests(old, "old"), [RANGE_COL, "part"], "full")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(RANGE_COL, "part")


def sync_table(spark: SparkSession, source: DataFrame, replica: str) -> DataFrame:
    """Make a replica equal to ``source``; returns (``_id``, ``action``) for every key of either side.

    ``source`` has the replica's fields. Checksums find the parts of key ranges that differ. Only their
    documents are joined on the key, and only key ranges that hold a difference are rewritten. Null
    equals null and NaN equals NaN; a null struct differs from a struct of nulls.
    """
    fields = [c for c in source.columns if c != KEY]
    points = read_layout(spark, replica).split_points
    ours, theirs = with_part(source, points), with_part(read_table(spark, replica), points)
    differing = differing_parts(ours, theirs, fields).checkpoint(eager=True)
    new = ours.join(differing, [RANGE_COL, "part"], "left_semi").select(KEY, F.struct(*fields).alias("new"))
    old = theirs.join(differing, [RANGE_COL, "part"], "left_semi").select(KEY, F.struct(*fields).alias("old"))
    equal = theirs.join(differing, [RANGE_COL, "part"], "left_anti").select(KEY, F.lit(UNCHANGED).alias("action"))
    action = (
        F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), DELETED)
        .when(F.col("new").eqNullSafe(F.col("old")), UNCHANGED).otherwise(REPLACED)
    )
    compared = new.join(old, KEY, "full").withColumn("action", action)
    # Unchanged documents are only reported, so their fields are not kept.
    changed = F.when(F.col("action") != UNCHANGED, F.col("new")).alias("new")
    compared = compared.select(KEY, "action", changed).checkpoint(eager=True)
    changes = compared.where(F.col("action") != UNCHANGED)
    changes = changes.select(KEY, "new.*", (F.col("action") == DELETED).alias("_deleted"))
    merge_into_table(spark, changes, replica, remove="_deleted", materialized=True)
    return compared.select(KEY, "action").unionByName(equal)


def move_documents(spark: SparkSession, source: str, target: str, condition: Column, **added: Column) -> None:
    """Move the documents that meet a condition from one table to another, with ``added`` fields.

    A moved document replaces the target's document with its key. It is written to the target before
    it is removed from the source, so a stop in between leaves it in both, and a rerun finishes the move.
    """
    moved = read_table(spark, source).where(condition)
    merge_into_table(spark, moved.withColumns(added) if added else moved, target)
    merge_into_table(spark, moved.select(KEY, F.lit(True).alias("_moved")), source, remove="_moved")


def index_list_field(spark: SparkSession, docs: DataFrame, sink: str, items: str, field: str) -> None:
    """Write an index from a string field inside a list of structs to the documents that hold it.

    The index has a row per value and document: the value under its field's name, ``doc_id`` and ``n``,
    how often the document holds the value. Nulls have no entry. Its key is the value, two U+0000 and
    the document's key, so it is in order of both, and a frequent value spans several key ranges. A
    U+0000 inside a value is followed by U+0001 in the key, which keeps the order.
    """
    entries = docs.select(F.col(KEY).alias("doc_id"), F.explode(f"{items}.{field}").alias(field))
    counted = entries.where(F.col(field).isNotNull()).groupBy(field, "doc_id").agg(F.count("*").alias("n"))
    escaped = F.replace(F.col(field), F.lit("\0"), F.lit("\0\1"))
    write_new_table(spark, counted.select(F.concat(escaped, F.lit("\0\0"), "doc_id").alias(KEY), "*"), sink)


def standard_key(key: Column) -> Column:
    """Keys that start with one to eight digits and a colon or space, with eight digits and a colon."""
    digits = F.regexp_extract(key, "^([0-9]{1,8})[: ]", 1)
    rest = F.substring(key, F.length(digits) + 2, F.length(key))
    return F.when(digits != "", F.concat(F.lpad(digits, 8, "0"), F.lit(":"), rest)).otherwise(key)


def repair_keys(spark: SparkSession, docs: DataFrame, sink: str, conflicts: str, newest: str = "updated") -> None:
    """Write documents to a new table under their standard keys, the old ones in ``old_id``.

    Of documents that get the same key, the one with the greatest ``newest`` stays (null is lowest),
    then the one with the greatest old key; the others go to the folder ``conflicts``. At most 16 old
    keys lead to one new key, so no group is large.
    """
    renamed = docs.withColumn("old_id", F.col(KEY)).withColumn(KEY, standard_key(F.col(KEY)))
    best_first = Window.partitionBy(KEY).orderBy(F.col(newest).desc_nulls_last(), F.col("old_id").desc())
    ranked = renamed.withColumn("_place", F.row_number().over(best_first))
    ranked.where("_place > 1").drop("_place").write.mode("overwrite").parquet(conflicts)
    write_new_table(spark, ranked.where("_place = 1").drop("_place"), sink)
