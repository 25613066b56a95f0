"""Jobs compared with DuckDB SQL stating what they return, or with a brute-force computation."""

import bisect
import math

import duckdb
from pyspark.sql import functions as F
import pytest

from keyshelf.jobs import blocks, copying, exporting, landed, merging, orders, ranges, upkeep
from tests import oracle

WITH_SQL = [
    (copying.copy_hot_account_paths, copying.COPY_HOT_ACCOUNT_PATHS_SQL),
    (copying.copy_everything, copying.COPY_EVERYTHING_SQL),
    (copying.copy_from_key, copying.COPY_FROM_KEY_SQL),
    (copying.copy_until_key, copying.COPY_UNTIL_KEY_SQL),
    (copying.copy_reversed_bounds, copying.COPY_REVERSED_BOUNDS_SQL),
    (copying.copy_listed_fields, copying.COPY_LISTED_FIELDS_SQL),
    (copying.copy_into_archive, copying.COPY_INTO_ARCHIVE_SQL),
    (copying.nested_paths, copying.NESTED_PATHS_SQL),
    (copying.copy_hot_account, copying.COPY_HOT_ACCOUNT_SQL),
    (upkeep.archive_old, upkeep.ARCHIVE_OLD_SQL),
    (upkeep.index_parcels, upkeep.INDEX_PARCELS_SQL),
    (upkeep.repair_account_keys, upkeep.REPAIR_ACCOUNT_KEYS_SQL),
    (exporting.export_all, exporting.EXPORT_ALL_SQL),
    (exporting.export_key_range, exporting.EXPORT_KEY_RANGE_SQL),
    (exporting.export_by_field1, exporting.EXPORT_BY_FIELD1_SQL),
    (exporting.export_by_digest, exporting.EXPORT_BY_DIGEST_SQL),
    (exporting.encode_archive, exporting.ENCODE_ARCHIVE_SQL),
    (exporting.round_trip, exporting.ROUND_TRIP_SQL),
    (exporting.migrate, exporting.MIGRATE_SQL),
    (ranges.presplit_like_stored, ranges.PRESPLIT_LIKE_SQL),
    (ranges.presplit_archive_layout, ranges.PRESPLIT_LAYOUT_SQL),
    (ranges.sort_stored_by_key, ranges.SORT_BY_KEY_SQL),
    (ranges.route_archive, ranges.ROUTE_ARCHIVE_SQL),
    (ranges.stored_range_stats, ranges.RANGE_STATS_SQL),
    (ranges.stored_hot_ranges, ranges.HOT_RANGES_SQL),
    (ranges.balanced_stored_splits, ranges.BALANCED_SPLITS_SQL),
    (ranges.resplit_stored, ranges.RESPLIT_SQL),
    (ranges.stored_vs_archive, ranges.TABLE_DIFF_SQL),
    (merging.merge_archive, merging.MERGE_ARCHIVE_SQL),
    (merging.apply_batches, merging.APPLY_BATCHES_SQL),
    (merging.newest_wins, merging.NEWEST_WINS_SQL),
    (merging.clone_stored, merging.CLONE_SQL),
    (merging.resumable_stored_copy, merging.RESUMABLE_COPY_SQL),
    (blocks.scan_stored, blocks.SCAN_STORED_SQL),
    (blocks.write_new, blocks.WRITE_NEW_SQL),
    (blocks.write_existing, blocks.WRITE_EXISTING_SQL),
    (blocks.write_json_lines, blocks.WRITE_JSON_LINES_SQL),
    (blocks.listed_fields, blocks.LISTED_FIELDS_SQL),
    (blocks.keys_between, blocks.KEYS_BETWEEN_SQL),
    (blocks.keys_from, blocks.KEYS_FROM_SQL),
    (blocks.keys_until, blocks.KEYS_UNTIL_SQL),
    (blocks.keys_reversed, blocks.KEYS_BETWEEN_SQL),
    (blocks.keyed_on_path, blocks.KEYED_ON_PATH_SQL),
    (blocks.field1_sort_key, blocks.FIELD1_SORT_KEY_SQL),
    (blocks.split_into_files, blocks.SPLIT_INTO_FILES_SQL),
    (blocks.sorted_by_field1, blocks.SORTED_BY_FIELD1_SQL),
    (orders.build_order_table, orders.BUILD_ORDER_TABLE_SQL),
    (merging.apply_batches_beside, merging.APPLY_BATCHES_SQL),
    (merging.log_loads, merging.LOG_LOADS_SQL),
    (merging.undo_faulty_load, merging.UNDO_FAULTY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, tables, job, sql):
    oracle.assert_same(job(spark, tables), oracle.duck(tables), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (copying.copy_everything, copying.COPY_EVERYTHING_SQL),
        (exporting.round_trip, exporting.ROUND_TRIP_SQL),
        (exporting.export_all, exporting.EXPORT_ALL_SQL),
        (merging.apply_batches, merging.APPLY_BATCHES_SQL),
        (merging.apply_batches_beside, merging.APPLY_BATCHES_SQL),
        (ranges.stored_vs_archive, ranges.TABLE_DIFF_SQL),
    ],
    ids=["copy", "round_trip", "export", "upsert", "upsert_beside", "diff"],
)
def test_job_on_odd_tables(spark, odd_tables, job, sql):
    oracle.assert_same(job(spark, odd_tables), oracle.duck(odd_tables), sql)


def _stored_counts(tables):
    con = oracle.duck(tables)
    points = [r[0] for r in con.execute(
        "SELECT start_key FROM tablets WHERE table_path='/data/shipments' AND start_key<>'' ORDER BY start_key").fetchall()]
    keys = sorted(r[0] for r in con.execute("SELECT _id FROM shipment_docs").fetchall())
    counts = [0] * (len(points) + 1)
    for k in keys:
        counts[bisect.bisect_right(points, k)] += 1
    return points, keys, counts


def test_rebalance_by_brute_force(spark, tables):
    points, keys, counts = _stored_counts(tables)
    limit = math.ceil(len(keys) / len(counts))
    starts = [0]
    for c in counts[:-1]:
        starts.append(starts[-1] + c)
    new = set()

    def cut(lo, n):
        if n > limit:
            half = n // 2
            new.add(keys[lo + half])
            cut(lo, half)
            cut(lo + half, n - half)

    for s, c in zip(starts, counts):
        cut(s, c)
    got = {r["split_key"]: r["is_new"] for r in ranges.rebalance_stored(spark, tables).collect()}
    assert got == {**{p: False for p in points}, **{k: True for k in new if k not in points}}


def test_merge_small_by_brute_force(spark, tables):
    points, keys, counts = _stored_counts(tables)
    limit = math.ceil(len(keys) / len(counts))
    want, start_keys = [], [""] + points
    for i, c in enumerate(counts):
        if want and want[-1][2] + c <= limit:
            want[-1][2] += c
        else:
            want.append([len(want), start_keys[i], c])
    got = sorted(tuple(r) for r in ranges.merge_small_stored(spark, tables).collect())
    assert got == [tuple(w) for w in want]


def test_approximations_within_bounds(spark, tables):
    _, keys, counts = _stored_counts(tables)
    n = len(keys)
    for r in ranges.approx_stored_splits(spark, tables).collect():
        assert abs(keys.index(r["split_key"]) - (r["i"] * n) // 16) <= math.ceil(0.01 * n)
    est = ranges.stored_range_estimates(spark, tables).orderBy("start_key").collect()
    assert abs(sum(r["est_docs"] for r in est) - n) <= 0.01 * n
    for r, exact in zip(est, counts):
        assert abs(r["est_docs"] - exact) <= 0.1 * exact + 0.01 * n / len(counts)
    sample = ranges.sample_stored(spark, tables)
    assert abs(sample.count() - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.collect() == ranges.sample_stored(spark, tables).collect()


def test_field_census_by_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/shipment_docs.parquet").collect()
    got = {r["path"]: (r["type"], r["n_present"]) for r in ranges.field_census(spark, tables).collect()}
    assert got["shipper.flags.status"][0] == "string"
    assert got["dest.geo"][0] == "struct<lat:double,lon:double>"

    def present(row, path):
        v = row
        for part in path.split("."):
            v = v[part] if v is not None else None
        return v is not None

    for path, (_, n) in got.items():
        assert n == sum(present(r, path) for r in rows), path


def test_line_reports(spark, tables):
    con = duckdb.connect()
    lines = spark.read.parquet(f"{tables}/json_lines.parquet")
    rejected = landed.rejected_report(lines)
    assert set(r["reason"] for r in rejected.collect()) <= {
        "malformed", "not_object", "missing_key", "bad_key", "case_clash", "duplicate_key"}
    dups = landed.duplicate_keys(lines).collect()
    n_dup_lines = rejected.where("reason = 'duplicate_key'").count()
    # the report also counts lines whose names differ only in case, which validation rejects first
    assert sum(r["n_lines"] - 1 for r in dups) >= n_dup_lines
    census = {r["path"]: r for r in landed.schema_census(lines).collect()}
    assert "parcels[].sku" in census and "declared" in census
    assert "decimal" in census["declared"]["types"]
    est = landed.estimated_distinct_keys(lines).first()["approx_keys"]
    assert est > 0
    con.close()


def test_range_checksums_agree_exactly_for_a_copy(spark, tables):
    from keyshelf.jobs.ranges import _checksums

    docs = spark.read.parquet(f"{tables}/shipment_docs.parquet")
    points = ["00000030", "00040404"]
    a = {r["range_id"]: (r["n_docs"], r["checksum"]) for r in _checksums(docs, points, "a").collect()}
    b = {r["range_id"]: (r["n_docs"], r["checksum"]) for r in _checksums(docs.repartition(3), points, "b").collect()}
    assert a == b
    changed = docs.withColumn("note", F.when(F.col("_id") == F.lit(docs.first()["_id"]), "x").otherwise(F.col("note")))
    c = {r["range_id"]: r["checksum"] for r in _checksums(changed, points, "c").collect()}
    assert sum(c[k] != a[k][1] for k in a) == 1
    report = ranges.range_checksums(spark, tables).collect()
    assert {"tablet_id", "same"} <= set(report[0].asDict())
