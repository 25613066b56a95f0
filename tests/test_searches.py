"""Reading only what a search needs: many key ranges, clustered tables, value filters and single export files."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.operators.intervals import within_ranges
from keyshelf.operators.layout import merge_into_table, write_new_table
from keyshelf.plans import cluster, lookup
from keyshelf.plans.export import export_json, export_shuffled
from keyshelf.sources.table import read_table


def test_documents_in_many_ranges_equal_trying_each(spark):
    rng = random.Random(8)
    keys = sorted({"".join(rng.choices("abcé🙂", k=rng.randrange(1, 6))) for _ in range(700)})
    ends = [("".join(rng.choices("abcé🙂", k=3)), "".join(rng.choices("abcé🙂", k=3))) for _ in range(40)]
    ranges = [(a, a + rng.choice(["", "b", "bb"])) for a, _ in ends] + ends[:3] + [("b", "b"), ("b", "b"), (None, "c"), ("a", None), ("zz", "y")]
    docs = spark.createDataFrame([(k, None) for k in keys], "_id string, `_key` int").repartition(5)
    frame = spark.createDataFrame(ranges, "start string, end string")
    full = [sorted(r) for r in ranges if None not in r]
    expected = [k for k in keys if any(a <= k <= b for a, b in full)]
    assert 20 < len(expected) < len(keys)
    for points in (None, [], keys[::50]):
        assert sorted(r["_id"] for r in within_ranges(docs, frame, points).collect()) == expected
    assert within_ranges(docs, frame.limit(0)).count() == 0


def test_searches_of_a_clustered_table_skip_files(spark, scratch):
    rng = random.Random(9)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for n in range(2000):
        acct = rng.choice([None, 7, 7, -3, *range(100, 160)])
        rows.append((f"k{n:04d}", acct, rng.choice([None, *[start + dt.timedelta(minutes=rng.randrange(90_000))] * 9])))
    docs = spark.createDataFrame(rows, "_id string, acct long, created timestamp")
    table = fs.join(scratch, "t")
    cluster.cluster_table(spark, docs, table, "acct", "created")
    files = read_table(spark, table).groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(files) == 64 and max(f["count"] for f in files) <= 32
    for field, low, high in [("acct", 7, 7), ("acct", -3, -3), ("acct", 120, 125), ("created", start, start + dt.timedelta(days=7))]:
        found = cluster.search(spark, table, field, low, high)
        k = 1 if field == "acct" else 2
        assert {r["_id"] for r in found.collect()} == {r[0] for r in rows if r[k] is not None and low <= r[k] <= high}
        assert len(cluster.matching_files(spark, table, field, low, high)) <= 32
    few = fs.join(scratch, "few")
    cluster.cluster_table(spark, docs.limit(5), few, "acct", "created")
    assert read_table(spark, few, with_range=True).select("range_id").distinct().count() == 5


def test_value_filters_name_few_files_and_lose_none(spark, scratch):
    table = fs.join(scratch, "t")
    rows = [(f"k{n:04d}", None if n % 9 == 0 else f"T{n * 7919 % 3000 // 2}") for n in range(3000)]
    docs = spark.createDataFrame(rows, "_id string, number string")
    write_new_table(spark, docs, table, [f"k{n:04d}" for n in range(100, 3000, 100)])
    lookup.index_values(spark, table, "number")
    wanted = ["T5", "T77", "nowhere", "T1400"]
    frame = spark.createDataFrame([(w,) for w in wanted], "value string")
    holding = {i[1:3] for i, number in rows if number in wanted}
    files = lookup.files_with(spark, table, "number", frame)
    assert len(holding) <= len(files) <= len(holding) + 2
    expected = {(w, i) for w in wanted for i in ([i for i, number in rows if number == w] or [None])}
    assert {tuple(r) for r in lookup.find_by(spark, table, "number", frame).select("value", "_id").collect()} == expected
    # files of a later merge are read although the index does not know them
    merge_into_table(spark, spark.createDataFrame([("k0001x", "nowhere")], "_id string, number string"), table)
    found = lookup.find_by(spark, table, "number", frame).where("value = 'nowhere'").collect()
    assert [r["_id"] for r in found] == ["k0001x"]


def test_shuffled_export_can_write_one_file_again(spark, scratch):
    docs = spark.createDataFrame([(f"k{n:03d}", n) for n in range(301)], "_id string, v long")

    def export(name, tasks, **options):
        source = fs.join(scratch, f"src-{name}")
        docs.orderBy(F.desc("v")).repartition(tasks).write.parquet(source)
        export_shuffled(spark, source, fs.join(scratch, name), num_splits=2, **options)
        names = [n for n in fs.list_names(spark, fs.join(scratch, name)) if n.startswith("part-")]
        return [fs.read_text(spark, fs.join(scratch, name, n)) for n in names]

    files = export("one", 3, seed=1)
    assert files == export("two", 7, seed=1) != export("other", 3, seed=2)
    assert [f.count("\n") for f in files] == [75, 75, 75, 76]
    assert export("again", 2, seed=1, only=2) == [files[2]]
    plain = fs.join(scratch, "plain")
    export_json(spark, fs.join(scratch, "src-one"), plain)
    assert sorted("".join(files).splitlines()) == sorted(r[0] for r in spark.read.text(plain).collect())
