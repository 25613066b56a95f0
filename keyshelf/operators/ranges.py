"""Per-range statistics and split-point planning over range metadata.

A table's ranges are given by their start keys (``""`` for the lowest); a
document belongs to the range with the greatest start key <= its key.  All
statistics are one partially aggregated ``groupBy(range_id)`` over the key
column, whose result has one row per range; plans over ranges (rebalancing,
merging) then run on that range-sized result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.functions.keys import KEY, range_id_of


def ranges_frame(ranges: DataFrame) -> tuple[DataFrame, list[str]]:
    """(tablet_id, start_key, range_id) for each range, plus the sorted split points.

    ``ranges`` holds one row per range with ``tablet_id`` and ``start_key``.
    Range metadata is small (one row per range), so it is collected.
    """
    rows = ranges.select("tablet_id", "start_key").collect()
    points = sorted(r["start_key"] for r in rows if r["start_key"] != "")
    index = {k: i + 1 for i, k in enumerate(points)}
    spark = ranges.sparkSession
    frame = spark.createDataFrame(
        [(r["tablet_id"], r["start_key"], index.get(r["start_key"], 0)) for r in rows],
        "tablet_id bigint, start_key string, range_id int",
    )
    return frame, points


def range_stats(docs: DataFrame, ranges: DataFrame, hot_account: int | None = None) -> DataFrame:
    """One row per range, empty ranges included: counts and key bounds."""
    frame, points = ranges_frame(ranges)
    aggs = [
        F.count(F.lit(1)).alias("n_docs"),
        F.min(KEY).alias("min_key"),
        F.max(KEY).alias("max_key"),
    ]
    if hot_account is not None:
        aggs.append(F.count(F.when(F.col("acct") == hot_account, 1)).alias("n_hot"))
    stats = docs.withColumn("range_id", range_id_of(F.col(KEY), points)).groupBy("range_id").agg(*aggs)
    out = frame.join(stats, "range_id", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)).cast("long"))
    if hot_account is not None:
        out = out.withColumn("n_hot", F.coalesce("n_hot", F.lit(0)).cast("long"))
    return out


def hot_ranges(stats: DataFrame, factor: float = 2.0) -> DataFrame:
    """Ranges holding more than ``factor`` times the average range's documents."""
    total = stats.agg(F.sum("n_docs").alias("N"), F.count(F.lit(1)).alias("R")).first()
    n, r = int(total["N"] or 0), int(total["R"] or 0)
    if n == 0 or r == 0:
        return stats.where(F.lit(False)).select("tablet_id", "start_key", "n_docs", F.lit(0.0).alias("share"))
    return stats.where(F.col("n_docs") > F.lit(factor * n / r)).select(
        "tablet_id", "start_key", "n_docs", (F.col("n_docs") / F.lit(float(n))).alias("share")
    )


def sample_fraction_for_counts(n_docs: int, n_ranges: int) -> float:
    """Sampling fraction whose per-range count estimates stay within about
    10% of each count plus 1% of the average range, and whose total stays
    within 1% of the true total, at three standard deviations."""
    if n_docs == 0:
        return 1.0
    ratio = min(n_docs / 90_000.0, n_docs / (2_250.0 * max(1, n_ranges)))
    return min(1.0, 1.0 / (1.0 + ratio))


def estimated_range_counts(docs: DataFrame, ranges: DataFrame, *, seed: int = 7) -> DataFrame:
    """Estimated documents per range from a Bernoulli sample of the keys."""
    frame, points = ranges_frame(ranges)
    keys = docs.select(KEY)
    n = keys.count()
    fraction = sample_fraction_for_counts(n, len(points) + 1)
    sample = keys if fraction >= 1.0 else keys.sample(fraction=fraction, seed=seed)
    counts = sample.withColumn("range_id", range_id_of(F.col(KEY), points)).groupBy("range_id").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_docs")
    )
    return frame.join(counts, "range_id", "left").select(
        "tablet_id", "start_key", F.coalesce("est_docs", F.lit(0.0)).cast("double").alias("est_docs")
    )


def halving_cuts(n: int, limit: int) -> list[int]:
    """Local positions where a range of ``n`` keys is cut, halving until no part exceeds ``limit``."""
    cuts: list[int] = []

    def split(offset: int, size: int) -> None:
        if size <= limit:
            return
        half = size // 2
        cuts.append(offset + half)
        split(offset, half)
        split(offset + half, size - half)

    split(0, n)
    return sorted(cuts)


def merge_plan(counts: list[int], limit: int) -> list[tuple[int, int]]:
    """Greedy merge of adjacent ranges: (first range index, documents) per merged range."""
    merged: list[list[int]] = []
    for i, c in enumerate(counts):
        if merged and merged[-1][1] + c <= limit:
            merged[-1][1] += c
        else:
            merged.append([i, c])
    return [(a, b) for a, b in merged]


def average_ceiling(n_docs: int, n_ranges: int) -> int:
    return math.ceil(n_docs / n_ranges) if n_ranges else 0
