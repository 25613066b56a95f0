"""Removing documents, synchronising replicas, late stream versions and exact ranks in many steps."""

import os

from pyspark.sql import functions as F

from keyshelf.functions.keys import key_after_prefix
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.operators.rank import keys_at_ranks
from keyshelf.plans.upkeep import differing_parts, move_documents, standard_key, sync_table, with_part
from keyshelf.sources.table import read_layout, read_table
from keyshelf.streaming.streams import upsert_stream


def content(spark, path):
    return {r["_id"]: r["v"] for r in read_table(spark, path).collect()}


def docs(spark, **values):
    return spark.createDataFrame(list(values.items()), "_id string, v double")


def test_removal_can_empty_a_range(spark, tmp_path):
    table = str(tmp_path / "t")
    write_new_table(spark, docs(spark, a=1.0, b=2.0, m=3.0, n=None), table, ["m"])
    changes = spark.createDataFrame([("m", True), ("n", True), ("z", True), ("b", None)], "_id string, gone boolean")
    merge_into_table(spark, changes, table, remove="gone")
    assert content(spark, table) == {"a": 1.0, "b": None}
    assert read_layout(spark, table).split_points == ["m"]
    assert read_layout(spark, table).schema.fieldNames() == ["_id", "v"]


def test_sync_and_move(spark, tmp_path):
    replica, archive = str(tmp_path / "r"), str(tmp_path / "a")
    nan = float("nan")
    source = docs(spark, a=1.0, b=nan, c=None, d=4.0)
    write_new_table(spark, docs(spark, b=nan, c=None, d=5.0, x=1.0), replica, ["c"])
    done = {r["_id"]: r["action"] for r in sync_table(spark, source, replica).collect()}
    assert done == {"a": "added", "b": "unchanged", "c": "unchanged", "d": "replaced", "x": "deleted"}
    assert {r["action"] for r in sync_table(spark, source, replica).collect()} == {"unchanged"}
    write_new_table(spark, docs(spark, d=0.0), archive)
    for _ in range(2):
        move_documents(spark, replica, archive, F.col("v") < 10)
        assert sorted(content(spark, replica)) == ["b", "c"]
        assert content(spark, archive) == {"a": 1.0, "d": 4.0}


def test_checksums_find_the_parts_that_differ(spark):
    """Equal sides have none; one changed document has one, also where only the place of a null differs."""
    rows = [(f"k{n:03d}", "x", None) for n in range(200)]
    changed = [(k, None, "x") if k == "k150" else (k, a, b) for k, a, b in rows]
    one, same, other = (
        with_part(spark.createDataFrame(r, "_id string, a string, b string"), ["k100"]) for r in (rows, rows[::-1], changed)
    )
    assert differing_parts(one, same, ["a", "b"]).count() == 0
    place = other.where("_id = 'k150'").select("range_id", "part").first()
    assert differing_parts(one, other, ["a", "b"]).collect() == [place] and place["range_id"] == 1
    assert differing_parts(one, one.where("_id <> 'k150'"), ["a", "b"]).collect() == [place]


def test_late_version_does_not_replace_a_later_one(spark, tmp_path):
    table, landing = str(tmp_path / "t"), str(tmp_path / "in")
    write_new_table(spark, docs(spark, a=0.0, b=0.0), table, ["b"])
    schema = "_id string, v double, batch_id long, batch_pos long, loaded_at timestamp"
    for moment, rows in ((1, [("a", 5.0, 1, 5, None), ("b", 1.0, 1, 1, None)]), (2, [("a", 2.0, 1, 2, None), ("b", 3.0, 1, 3, None)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if name.endswith(".parquet") and os.path.getmtime(os.path.join(landing, name)) > 1000:
                os.utime(os.path.join(landing, name), (moment, moment))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    upsert_stream(stream, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert content(spark, table) == {"a": 5.0, "b": 3.0}


def test_ranks_with_few_buckets(spark):
    keys = spark.range(5000).select(F.format_string("%05d", "id").alias("_id")).repartition(3)
    wanted = [0, 1, 2499, 4999]
    assert keys_at_ranks(keys, wanted, bucket_rows=40, max_buckets=6) == {r: f"{r:05d}" for r in wanted}


def test_standard_keys(spark):
    keys = {"40404:7": "00040404:7", "00040404 7": "00040404:7", "123456789:7": "123456789:7", "1:": "00000001:", "Z1:7": "Z1:7", "5 a\nb": "00000005:a\nb", "7": "7"}
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", standard_key(F.col("k")).alias("new")).collect()
    assert {r["k"]: r["new"] for r in rows} == keys


def test_key_after_prefix():
    assert [key_after_prefix(p) for p in ("ab", "a\U0010ffff", "퟿", "\U0010ffff")] == ["ac", "b", "", None]
