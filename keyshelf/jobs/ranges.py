"""Key-range jobs: layout, statistics, split-point planning and re-splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.jobs.common import (
    ARCHIVE,
    HOT_ACCOUNT,
    STORED,
    STORED_PATH,
    read_input,
    tablet_ranges,
    tablet_split_points,
    work_dir,
)
from keyshelf.operators import ranges as rg
from keyshelf.operators.layout import create_empty_table, write_new_table, written_positions
from keyshelf.operators.rank import keys_at_ranks
from keyshelf.operators.splits import sampled_split_points
from keyshelf.plans.cluster import cluster_table
from keyshelf.sources.table import RANGE_COL, read_layout, read_table


def presplit_like_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty table with the stored table's split points; its split points read back."""
    sink = fs.join(work_dir(spark, "presplit-like"), "sink")
    points = tablet_split_points(spark, tables_dir, STORED_PATH)
    if not tablet_ranges(spark, tables_dir, STORED_PATH).take(1):
        raise FileNotFoundError(f"no ranges recorded for {STORED_PATH}")
    create_empty_table(spark, sink, read_input(spark, tables_dir, STORED).schema, points)
    layout = read_layout(spark, sink)
    return spark.createDataFrame([(k,) for k in layout.split_points], "split_key string")


def presplit_archive_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived documents laid out along the stored table's ranges; counts per range."""
    sink = fs.join(work_dir(spark, "presplit-layout"), "sink")
    points = tablet_split_points(spark, tables_dir, STORED_PATH)
    write_new_table(spark, read_input(spark, tables_dir, ARCHIVE), sink, points)
    layout = read_layout(spark, sink)
    stats = read_table(spark, sink, with_range=True).groupBy(RANGE_COL).agg(
        F.count(F.lit(1)).alias("n_docs"), F.min(KEY).alias("min_key"), F.max(KEY).alias("max_key")
    )
    all_ranges = spark.range(layout.n_ranges).select(F.col("id").cast("int").alias(RANGE_COL))
    return all_ranges.join(stats, RANGE_COL, "left").select(
        RANGE_COL, F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"), "min_key", "max_key"
    )


def sort_stored_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored table in global key order over 16 ranges; positions as written.

    The 16 boundaries are quantiles of a bounded key sample; the write itself
    uses as many tasks as the input size calls for, so one range may span
    several files.
    """
    docs = read_input(spark, tables_dir, STORED)
    sink = fs.join(work_dir(spark, "sort-by-key"), "sink")
    write_new_table(spark, docs, sink, sampled_split_points(docs, 16))
    return written_positions(spark, sink).select(KEY, "pos")


def cluster_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table rewritten for searches by account and by creation time; each document's file."""
    sink = fs.join(work_dir(spark, "cluster"), "sink")
    cluster_table(spark, read_input(spark, tables_dir, STORED), sink, "acct", "created")
    return read_table(spark, sink, with_range=True).select(KEY, "acct", "created", F.col(RANGE_COL).alias("file_no"))


def route_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived documents written into the archive table's own ranges."""
    sink = fs.join(work_dir(spark, "partition-by-splits"), "sink")
    points = tablet_split_points(spark, tables_dir, "/data/shipments_archive")
    write_new_table(spark, read_input(spark, tables_dir, ARCHIVE), sink, points)
    return read_table(spark, sink, with_range=True).select(KEY, RANGE_COL)


def stored_range_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, key bounds and hot-account documents per stored range."""
    stats = rg.range_stats(
        read_input(spark, tables_dir, STORED), tablet_ranges(spark, tables_dir, STORED_PATH), HOT_ACCOUNT
    )
    return stats.select("tablet_id", "start_key", "n_docs", "min_key", "max_key", "n_hot")


def stored_hot_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ranges holding more than twice the average range's documents."""
    stats = rg.range_stats(read_input(spark, tables_dir, STORED), tablet_ranges(spark, tables_dir, STORED_PATH))
    return rg.hot_ranges(stats)


def stored_range_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated documents per stored range from a sample of the keys."""
    return rg.estimated_range_counts(
        read_input(spark, tables_dir, STORED), tablet_ranges(spark, tables_dir, STORED_PATH)
    )


def _exact_split_points(docs: DataFrame, n_ranges: int) -> list[tuple[int, str]]:
    keys = docs.select(KEY)
    n = keys.count()
    ranks = {i: (i * n) // n_ranges for i in range(1, n_ranges)}
    if n == 0:
        return []
    found = keys_at_ranks(keys, list(ranks.values()), n_rows=n)
    return [(i, found[r]) for i, r in ranks.items()]


def balanced_stored_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact split points cutting the stored table into 16 equal ranges."""
    pairs = _exact_split_points(read_input(spark, tables_dir, STORED), 16)
    return spark.createDataFrame(pairs, "i int, split_key string")


# Sampled keys for approximate quantiles: rank error stays near N / (2 * sqrt(m)).
APPROX_SAMPLE = 60_000


def approx_stored_splits(spark: SparkSession, tables_dir: str, n_ranges: int = 16, seed: int = 11) -> DataFrame:
    """Split points for 16 nearly equal ranges from a bounded sample, without a full sort."""
    keys = read_input(spark, tables_dir, STORED).select(KEY)
    n = keys.count()
    fraction = min(1.0, APPROX_SAMPLE / max(1, n))
    sample = keys if fraction >= 1.0 else keys.sample(fraction=fraction, seed=seed)
    ranked = sample.select(
        KEY,
        F.row_number().over(Window.orderBy(KEY)).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_m"),
    )
    targets = F.explode(F.sequence(F.lit(1), F.lit(n_ranges - 1))).alias("i")
    return (
        ranked.select("*", targets)
        .where(F.col("_r") == F.floor(F.col("_m") * F.col("i") / F.lit(n_ranges)) + 1)
        .select(F.col("i").cast("int").alias("i"), F.col(KEY).alias("split_key"))
    )


def resplit_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored table along 16 exactly equal ranges."""
    docs = read_input(spark, tables_dir, STORED)
    points = []
    for _, k in _exact_split_points(docs, 16):
        if not points or k > points[-1]:
            points.append(k)
    sink = fs.join(work_dir(spark, "resplit"), "sink")
    write_new_table(spark, docs, sink, points)
    return read_table(spark, sink, with_range=True).select(KEY, RANGE_COL)


def _range_counts(docs: DataFrame, ranges: DataFrame):
    stats = rg.range_stats(docs, ranges).select("range_id", "start_key", "n_docs").orderBy("range_id").collect()
    return [(r["range_id"], r["start_key"], int(r["n_docs"])) for r in stats]


def rebalance_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut oversized stored ranges at their medians until none exceeds the average."""
    docs = read_input(spark, tables_dir, STORED)
    counts = _range_counts(docs, tablet_ranges(spark, tables_dir, STORED_PATH))
    n = sum(c for _, _, c in counts)
    limit = rg.average_ceiling(n, len(counts))
    ranks, offset = [], 0
    for _, _, c in counts:
        ranks.extend(offset + cut for cut in rg.halving_cuts(c, limit))
        offset += c
    new_keys = set(keys_at_ranks(docs, ranks, n_rows=n).values()) if ranks else set()
    old_keys = {k for _, k, _ in counts if k != ""}
    final = sorted(old_keys | new_keys)
    sink = fs.join(work_dir(spark, "rebalance"), "sink")
    write_new_table(spark, docs, sink, final)
    recorded = read_layout(spark, sink).split_points
    return spark.createDataFrame(
        [(k, k in new_keys and k not in old_keys) for k in recorded], "split_key string, is_new boolean"
    )


def merge_small_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge adjacent small stored ranges so that each stays within the average size."""
    docs = read_input(spark, tables_dir, STORED)
    counts = _range_counts(docs, tablet_ranges(spark, tables_dir, STORED_PATH))
    n = sum(c for _, _, c in counts)
    plan = rg.merge_plan([c for _, _, c in counts], rg.average_ceiling(n, len(counts)))
    rows = [(i, counts[first][1], size) for i, (first, size) in enumerate(plan)]
    sink = fs.join(work_dir(spark, "merge-small"), "sink")
    write_new_table(spark, docs, sink, [k for _, k, _ in rows if k != ""])
    return spark.createDataFrame(rows, "range_no int, start_key string, n_docs long")


def sample_stored(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A sample of the stored documents by a hash of seed and key, however their files are split."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1 << 30))
    return read_input(spark, tables_dir, STORED).where(draw < int(fraction * (1 << 30)))


def _paths(schema: StructType, prefix: str = ""):
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        yield path, f.dataType
        if isinstance(f.dataType, StructType):
            yield from _paths(f.dataType, path + ".")


def field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null documents per field path, in one aggregation pass."""
    docs = read_input(spark, tables_dir, STORED)
    paths = list(_paths(docs.schema))
    counts = docs.agg(*[F.count(F.col(p)).alias(f"c{i}") for i, (p, _) in enumerate(paths)])
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("path"), F.lit(t.simpleString()).alias("type"), F.col(f"c{i}").alias("n_present"))
            for i, (p, t) in enumerate(paths)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        "r.path", "r.type", F.col("r.n_present").cast("long").alias("n_present")
    )


COMMON = ("acct", "shipper", "weight_kg", "created", "field1")


def stored_vs_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys only in the stored table, only in the archive, or in both with different values."""
    a = read_input(spark, tables_dir, STORED).select(KEY, *[F.col(c).alias(f"a_{c}") for c in COMMON])
    b = read_input(spark, tables_dir, ARCHIVE).select(KEY, *[F.col(c).alias(f"b_{c}") for c in COMMON])
    j = a.withColumn("_in_a", F.lit(True)).join(b.withColumn("_in_b", F.lit(True)), KEY, "full_outer")
    n_diff = sum(F.when(F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), 0).otherwise(1) for c in COMMON)
    status = (
        F.when(F.col("_in_b").isNull(), F.lit("only_source"))
        .when(F.col("_in_a").isNull(), F.lit("only_target"))
        .otherwise(F.lit("changed"))
    )
    out = j.select(KEY, status.alias("status"), F.when(F.col("_in_a") & F.col("_in_b"), n_diff).cast("int").alias("n_diff"))
    return out.where((F.col("status") != "changed") | (F.col("n_diff") > 0))


def _checksums(docs: DataFrame, points, table: str) -> DataFrame:
    from keyshelf.functions.keys import range_id_of

    h = F.xxhash64(*[F.col(c) for c in docs.columns])
    return (
        docs.withColumn("range_id", range_id_of(F.col(KEY), points))
        .groupBy("range_id")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum(h.cast("decimal(38,0)")).alias("_s"),
            F.bit_xor(h).alias("_x"),
        )
        .select(
            F.lit(table).alias("table"),
            "range_id",
            "n_docs",
            F.concat_ws(":", F.col("_s").cast("string"), F.hex("_x")).alias("checksum"),
        )
    )


def range_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored range: count and order-independent checksum of both tables, side by side.

    The checksum combines a sum and an XOR of a 64-bit hash of every column of
    each document, so a range of a copy holds the same documents as its source
    exactly when (barring hash collisions) counts and checksums agree; ``same``
    says so.  Each table is read once and reduced to one row per range.
    """
    frame, points = rg.ranges_frame(tablet_ranges(spark, tables_dir, STORED_PATH))

    def side(name: str, suffix: str) -> DataFrame:
        return _checksums(read_input(spark, tables_dir, name), points, name).select(
            "range_id", F.col("n_docs").alias(f"n_{suffix}"), F.col("checksum").alias(f"checksum_{suffix}")
        )

    out = frame.join(side(STORED, "source"), "range_id", "left").join(side(ARCHIVE, "target"), "range_id", "left")
    out = out.select(
        "tablet_id",
        "start_key",
        F.coalesce("n_source", F.lit(0)).cast("long").alias("n_source"),
        F.coalesce("n_target", F.lit(0)).cast("long").alias("n_target"),
        F.coalesce("checksum_source", F.lit("0:0")).alias("checksum_source"),
        F.coalesce("checksum_target", F.lit("0:0")).alias("checksum_target"),
    )
    return out.withColumn(
        "same", (F.col("n_source") == F.col("n_target")) & (F.col("checksum_source") == F.col("checksum_target"))
    )


# DuckDB SQL stating what each range job with an exact result returns.

_STORED_SPLITS = "SELECT start_key FROM tablets WHERE table_path = '/data/shipments' AND start_key <> ''"


def _range_of(key: str, table_path: str) -> str:
    return (
        f"(SELECT count(*) FROM tablets t WHERE t.table_path = '{table_path}' "
        f"AND t.start_key <> '' AND t.start_key <= {key})::INTEGER"
    )


PRESPLIT_LIKE_SQL = f"SELECT start_key AS split_key FROM ({_STORED_SPLITS})"

PRESPLIT_LAYOUT_SQL = f"""
WITH r AS (SELECT (row_number() OVER (ORDER BY start_key) - 1)::INTEGER AS range_id
           FROM tablets WHERE table_path = '/data/shipments'),
     d AS (SELECT _id, {_range_of('a._id', '/data/shipments')} AS range_id FROM archive_docs a)
SELECT r.range_id, count(d._id)::BIGINT AS n_docs, min(d._id) AS min_key, max(d._id) AS max_key
FROM r LEFT JOIN d USING (range_id) GROUP BY r.range_id
"""

SPLIT_POINTS_SQL = f"""
SELECT min(_id) AS split_key FROM (SELECT _id, {_range_of('s._id', '/data/shipments')} AS range_id
                                   FROM shipment_docs s) WHERE range_id > 0 GROUP BY range_id
"""

VALIDATE_LAYOUT_SQL = f"""
WITH r AS (SELECT (row_number() OVER (ORDER BY start_key) - 1)::INTEGER AS range_id
           FROM tablets WHERE table_path = '/data/shipments'),
     d AS (SELECT _id, {_range_of('s._id', '/data/shipments')} AS range_id FROM shipment_docs s)
SELECT r.range_id, count(d._id)::BIGINT AS n_docs, true AS sorted, true AS in_bounds, 0::BIGINT AS dup_keys
FROM r LEFT JOIN d USING (range_id) GROUP BY r.range_id
"""

SORT_BY_KEY_SQL = "SELECT _id, row_number() OVER (ORDER BY _id) AS pos FROM shipment_docs"

ROUTE_ARCHIVE_SQL = f"SELECT _id, {_range_of('a._id', '/data/shipments_archive')} AS range_id FROM archive_docs a"

RANGE_STATS_SQL = f"""
WITH r AS (SELECT tablet_id, start_key, (row_number() OVER (ORDER BY start_key) - 1)::INTEGER AS range_id
           FROM tablets WHERE table_path = '/data/shipments'),
     d AS (SELECT _id, acct, {_range_of('s._id', '/data/shipments')} AS range_id FROM shipment_docs s)
SELECT r.tablet_id, r.start_key, count(d._id)::BIGINT AS n_docs, min(d._id) AS min_key, max(d._id) AS max_key,
       count(CASE WHEN d.acct = 40404 THEN 1 END)::BIGINT AS n_hot
FROM r LEFT JOIN d USING (range_id) GROUP BY r.tablet_id, r.start_key
"""

HOT_RANGES_SQL = f"""
WITH st AS ({RANGE_STATS_SQL}),
     tot AS (SELECT sum(n_docs) AS n, count(*) AS r FROM st)
SELECT tablet_id, start_key, n_docs, n_docs / n AS share FROM st, tot WHERE n_docs > 2.0 * n / r
"""

BALANCED_SPLITS_SQL = """
WITH k AS (SELECT _id, row_number() OVER (ORDER BY _id) - 1 AS r FROM shipment_docs),
     t AS (SELECT i::INTEGER AS i, (i * (SELECT count(*) FROM shipment_docs)) // 16 AS r FROM range(1, 16) g(i))
SELECT t.i, k._id AS split_key FROM t JOIN k USING (r)
"""

RESPLIT_SQL = f"""
WITH sp AS ({BALANCED_SPLITS_SQL})
SELECT _id, (SELECT count(DISTINCT split_key) FROM sp WHERE sp.split_key <= s._id)::INTEGER AS range_id
FROM shipment_docs s
"""

TABLE_DIFF_SQL = """
SELECT coalesce(a._id, b._id) AS _id,
       CASE WHEN b._id IS NULL THEN 'only_source' WHEN a._id IS NULL THEN 'only_target' ELSE 'changed' END AS status,
       CASE WHEN a._id IS NOT NULL AND b._id IS NOT NULL THEN
            ((a.acct IS DISTINCT FROM b.acct)::INTEGER + (a.shipper IS DISTINCT FROM b.shipper)::INTEGER
             + (a.weight_kg IS DISTINCT FROM b.weight_kg)::INTEGER + (a.created IS DISTINCT FROM b.created)::INTEGER
             + (a.field1 IS DISTINCT FROM b.field1)::INTEGER) END AS n_diff
FROM shipment_docs a FULL OUTER JOIN archive_docs b ON a._id = b._id
WHERE a._id IS NULL OR b._id IS NULL
   OR a.acct IS DISTINCT FROM b.acct OR a.shipper IS DISTINCT FROM b.shipper
   OR a.weight_kg IS DISTINCT FROM b.weight_kg OR a.created IS DISTINCT FROM b.created
   OR a.field1 IS DISTINCT FROM b.field1
"""
