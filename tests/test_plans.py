"""Physical plans: pushdown, pruning, shuffle counts and no Python on the copy/export path."""

import re

from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.tagged_json import encode_documents
from keyshelf.operators.layout import arrange, guard_unique_non_null, with_range_id, write_new_table
from keyshelf.plans.copy import select_documents
from keyshelf.sources.table import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copy_scan_pushes_bounds_and_prunes_paths(spark, tables):
    df = select_documents(
        spark, f"{tables}/shipment_docs.parquet", start_key="00040404:", end_key="00040404:~",
        fields="shipper.flags.status, weight_kg",
    )
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(_id), GreaterThanOrEqual(_id,00040404:), LessThanOrEqual(_id,00040404:~)]" in plan
    assert "ReadSchema: struct<_id:string,shipper:struct<flags:struct<status:string>>,weight_kg:double>" in plan


def test_key_bounds_prune_range_folders(spark, tables, scratch):
    path = fs.join(scratch, "t")
    docs = spark.read.parquet(f"{tables}/shipment_docs.parquet")
    write_new_table(spark, docs, path, ["00000030", "00000060", "00040404"])
    plan = plan_of(read_table(spark, path, start_key="00000031", end_key="00000050"))
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"range_id#\d+ >= 1", filters) and re.search(r"range_id#\d+ <= 1", filters), filters


def test_write_path_has_one_exchange_and_no_python(spark, tables):
    docs = spark.read.parquet(f"{tables}/shipment_docs.parquet")
    laid = guard_unique_non_null(arrange(with_range_id(docs, ["00000050"]), partitions=4))
    plan = plan_of(laid)
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan


def test_export_is_a_scan_without_shuffle(spark, tables):
    docs = spark.read.parquet(f"{tables}/shipment_docs.parquet")
    plan = plan_of(encode_documents(docs))
    assert "Exchange" not in plan and "EvalPython" not in plan
    ordered = docs.repartitionByRange(8, F.col("field1").asc_nulls_first(), "_id").sortWithinPartitions("field1", "_id")
    assert plan_of(encode_documents(ordered)).count("Exchange") == 1


def test_numbering_lines_leaves_the_join_to_spark(spark, tables):
    from keyshelf.sources import json_lines

    raw = spark.read.parquet(f"{tables}/json_lines.parquet").select(
        "path", F.lit(0).cast("long").alias("_block"), F.monotonically_increasing_id().alias("_mid"), "text"
    )
    rows = []
    for threshold in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            numbered = json_lines.number_lines(raw)
            assert threshold != "-1" or "BroadcastHashJoin" not in plan_of(numbered)
            rows.append(sorted(map(tuple, numbered.select("path", "line_no", "text").collect())))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows[0] == rows[1] and len(rows[0]) == raw.count()


def test_positions_do_not_gather_the_lines_of_a_file(spark):
    from keyshelf.sources.json_lines import file_positions

    lines = spark.createDataFrame([("b", 1, "x"), ("a", 1, "y"), ("a", 2, "z")], "path string, line_no long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = file_positions(lines)
        assert "BroadcastHashJoin" in plan_of(placed) and "SortMergeJoin" not in plan_of(placed)
        assert sorted((r["pos"], r["text"]) for r in placed.collect()) == [(1, "y"), (2, "z"), (3, "x")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_tasks_list_the_folders_of_many_ranges(spark, scratch):
    path = fs.join(scratch, "t")
    docs = spark.range(60).select(F.format_string("k%02d", "id").alias("_id"))
    write_new_table(spark, docs, path, [f"k{n:02d}" for n in range(1, 60)])
    context, usual = spark.sparkContext, spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    context.setJobGroup("listing", "reads a table")
    try:
        table = read_table(spark, path)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism
    assert table.count() == 60
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == usual


def test_input_size_counts_each_file_once(spark, tmp_path):
    from keyshelf.operators.sizing import input_bytes

    names = ["a b/one 1%.txt", "c/two.txt", "c/three.txt"]
    for n, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x" * 10**n)
    (tmp_path / "c/other.txt").write_text("not read")
    assert input_bytes(spark.read.text([str(tmp_path / name) for name in names])) == 111
