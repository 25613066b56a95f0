"""Shards of nearly equal bytes, cut at sampled splitters.

Records are put in an order in which equal texts stand together. A size-weighted sample of keys gives
quantile boundaries, which divide that order into ranges of about equal bytes; a range that turns out
overfull is divided again by a sample of its own. Running sizes are built range by range, and a shard
is a stretch of the order that holds its part of all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table, staged

GROUP_BITS = 20


def quantiles(keys: np.ndarray, parts: int) -> np.ndarray:
    """The keys that cut a sorted sample into `parts` stretches of equal length."""
    return keys[(np.arange(1, parts) * len(keys)) // parts] if len(keys) else keys


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """The number of splitters at or below each key."""

    @F.pandas_udf("int")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)


def sampled_keys(rows: DataFrame, chance: Column, seed: int) -> DataFrame:
    """The keys of rows drawn with the given chance; the draw depends on the row alone."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "key", "id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < chance).select("range", "key")


def split_ranges(rows: DataFrame, ranges: int, per_range: int, seed: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters, and the rows and bytes of every range between them.

    The sample has about `ranges * per_range` keys, whatever the input size.
    """
    whole = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    wanted = ranges * per_range
    sample = sampled_keys(rows.withColumn("range", F.lit(0)), F.col("size") * wanted / float(whole["bytes"] or 1), seed)
    keys = np.sort(sample.toPandas()["key"].to_numpy(dtype=np.int64))
    splitters = np.unique(quantiles(keys, ranges) >> GROUP_BITS << GROUP_BITS)
    for level in range(1, 5):
        ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
        stats = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).toPandas()
        load = np.maximum(stats["rows"] / max(whole["rows"], 1), stats["bytes"] / max(whole["bytes"] or 1, 1)) * ranges
        full = stats["range"][load > 2].tolist()
        if not full:
            break
        chance = F.lit(2.0 * wanted / whole["rows"])
        extra = sampled_keys(ranged.where(F.col("range").isin(full)), chance, seed + level).toPandas()
        finer = [quantiles(np.sort(k.to_numpy()), int(load[stats["range"] == r].iloc[0]) + 1) for r, k in extra.groupby("range")["key"]]
        more = np.unique(np.concatenate([splitters, *finer]))
        if len(more) == len(splitters):
            break
        splitters = more
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    stats = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    return splitters, stats.toPandas().sort_values("range")


def shard_by_size(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", seed: int = 5,
    rows_per_range: int = 200_000, max_ranges: int = 4096, per_range: int = 32, whole_share: float = 0.05,
) -> DataFrame:
    """(`id`, `size`, `text_crc32`, `shard`, `slot`) for every row.

    A row's size is its text's UTF-8 bytes plus 1; a null text has none. Slots count from 0 without
    gaps in each shard. Rows of equal text share a shard unless together they exceed `whole_share` of
    one; then they are spread. Repeated rows get slots of their own. At most `max_ranges * per_range`
    keys are expected in the sample that the driver sorts.
    """
    text = F.col(f"`{text_col}`")
    group = F.xxhash64(text).bitwiseAND(F.lit(-(1 << GROUP_BITS)))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        group.bitwiseOR(F.xxhash64(F.col(f"`{id_col}`")).bitwiseAND(F.lit((1 << GROUP_BITS) - 1))).alias("key"),
    )
    rows = staged(rows, "shard-sizes")
    ranges = int(min(max_ranges, max(4 * shards, rows.count() // rows_per_range)))
    splitters, stats = split_ranges(rows, ranges, per_range, seed)
    stats["rows_before"] = stats["rows"].cumsum() - stats["rows"]
    stats["bytes_before"] = stats["bytes"].cumsum() - stats["bytes"]
    total = int(stats["bytes"].sum()) if len(stats) else 0
    known = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in stats[["range", "rows_before", "bytes_before"]].itertuples(index=False)],
        "range int, rows_before long, bytes_before long",
    )
    ordered = Window.partitionBy("range").orderBy("group", "key", "id", "size", "text_crc32")
    together = Window.partitionBy("range").orderBy("group").rangeBetween(Window.currentRow, Window.currentRow)
    share = total / shards or 1.0
    middle = F.when(
        F.col("group_bytes") <= whole_share * share, F.col("group_end") - F.col("group_bytes") / 2
    ).otherwise(F.col("end") - F.col("size") / 2)
    placed = (
        rows.withColumn("range", range_of(F.col("key"), splitters))
        .withColumn("group", F.shiftright("key", GROUP_BITS))
        .withColumn("end", F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("at", F.row_number().over(ordered) - 1)
        .withColumn("group_bytes", F.sum("size").over(together))
        .withColumn("group_end", F.max("end").over(together))
        .join(F.broadcast(known), "range")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + middle) / share)).cast("int"))
        .select("id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("at")).alias("place"))
    )
    placed = staged(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first")).collect()
    first = F.create_map(*[F.lit(v) for r in firsts for v in (r["shard"], r["first"])]) if firsts else F.create_map(F.lit(0), F.lit(0))
    return placed.select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.element_at(first, F.col("shard"))).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes."""
    placed = shard_by_size(read_table(spark, tables_dir, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
