"""Documents whose keys lie in any of a long list of key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.operators.splits import sampled_split_points


def within_ranges(docs: DataFrame, ranges: DataFrame, split_points: Sequence[str] | None = None) -> DataFrame:
    """The documents whose key lies in at least one range, each once.

    ``ranges`` has string columns ``start`` and ``end``, both included; reversed bounds are swapped, and a
    range without one of them is left out. A key is covered when the greatest end among the ranges that start
    at or below it is not below it. So documents and ranges are ordered together, in buckets of the key space,
    and each bucket starts with the greatest end of all earlier ones. No document meets a range in a join.
    """
    if split_points is None:
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        split_points = sampled_split_points(docs, max(tasks, docs.rdd.getNumPartitions()))
    low, high = F.least("start", "end"), F.greatest("start", "end")
    spans = ranges.dropna(subset=["start", "end"]).select(low.alias("_key"), high.alias("_end")).groupBy("_key").agg(F.max("_end").alias("_end"))
    spans = spans.withColumn("_bucket", range_id_of(F.col("_key"), split_points))
    # One row per bucket: how far the ranges that start in earlier buckets reach.
    ends = spans.groupBy("_bucket").agg(F.max("_end").alias("_end"))
    buckets = docs.sparkSession.range(len(split_points) + 1).select(F.col("id").cast("int").alias("_bucket"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    reach = buckets.join(ends, "_bucket", "left").select(F.lit(None).cast("string").alias("_key"), F.max("_end").over(earlier).alias("_end"), "_bucket")
    whole = F.struct(*(f"`{c}`" for c in docs.columns)).alias("_doc")
    rows = docs.select(F.col(KEY).alias("_key"), F.lit(None).cast("string").alias("_end"), range_id_of(F.col(KEY), split_points).alias("_bucket"), whole)
    both = rows.unionByName(spans.unionByName(reach), allowMissingColumns=True)
    # Ranges come before the documents at their start.
    in_order = Window.partitionBy("_bucket").orderBy("_key", F.col("_doc").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("_reach", F.max("_end").over(in_order)).where("_doc IS NOT NULL AND _key <= _reach").select("_doc.*")
