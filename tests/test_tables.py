import pytest
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.operators.layout import (
    TableExistsError,
    create_empty_table,
    merge_into_table,
    write_new_table,
    written_positions,
)
from keyshelf.operators.sizing import input_bytes, selected_partitions
from keyshelf.operators.verify import layout_report, recovered_split_points
from keyshelf.plans import resumable
from keyshelf.plans.export import export_json, export_randomized
from keyshelf.plans.import_json import import_json
from keyshelf.plans.resumable import copy_by_range
from keyshelf.sources.table import TableMissingError, read_layout, read_table, read_version


def docs(spark, keys, value=1):
    return spark.createDataFrame([(k, value, None) for k in keys], "_id string, v int, s struct<a:int>")


def test_new_table_with_split_points(spark, scratch):
    path = fs.join(scratch, "t")
    write_new_table(spark, docs(spark, ["d", "a", "c", "b", "e"]), path, ["b", "d"])
    assert read_layout(spark, path).split_points == ["b", "d"]
    got = {r["_id"]: r["range_id"] for r in read_table(spark, path, with_range=True).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2, "e": 2}
    pos = [r["_id"] for r in written_positions(spark, path).orderBy("pos").collect()]
    assert pos == ["a", "b", "c", "d", "e"]
    with pytest.raises(TableExistsError):
        write_new_table(spark, docs(spark, ["x"]), path, [])
    assert all(r["sorted"] and r["in_bounds"] and r["dup_keys"] == 0 for r in layout_report(spark, path).collect())


def test_new_table_without_split_points_records_them(spark, scratch):
    path = fs.join(scratch, "t")
    keys = [f"k{i:04d}" for i in range(400)]
    write_new_table(spark, docs(spark, keys), path, partitions=4)
    points = read_layout(spark, path).split_points
    assert 1 <= len(points) <= 3
    assert sorted(r[0] for r in recovered_split_points(spark, path).collect()) == points
    assert [r["_id"] for r in written_positions(spark, path).orderBy("pos").collect()] == keys


def test_repeated_or_null_key_fails_without_table(spark, scratch):
    path = fs.join(scratch, "t")
    with pytest.raises(Exception):
        write_new_table(spark, docs(spark, ["a", "a"]), path, ["b"])
    with pytest.raises(Exception):
        write_new_table(spark, docs(spark, ["a", None]), fs.join(scratch, "u"))
    with pytest.raises(TableMissingError):
        read_table(spark, path)


def test_merge_replaces_by_key_and_is_idempotent(spark, scratch):
    path = fs.join(scratch, "t")
    write_new_table(spark, docs(spark, ["a", "b", "c", "x", "y"]), path, ["m"])
    before = read_version(spark, path)
    incoming = spark.createDataFrame([("b", 2, "new"), ("z", 2, "new")], "_id string, v int, extra string")
    # only range 0 is touched by "b"; "z" lands in range 1
    merge_into_table(spark, incoming.where(F.col("_id") == "b"), path)
    after = read_version(spark, path)
    assert after.ranges[1] == before.ranges[1] and after.ranges[0] != before.ranges[0]
    merge_into_table(spark, incoming, path)
    merge_into_table(spark, incoming, path)
    got = {r["_id"]: (r["v"], r["extra"]) for r in read_table(spark, path).collect()}
    assert got == {"a": (1, None), "b": (2, "new"), "c": (1, None), "x": (1, None), "y": (1, None), "z": (2, "new")}
    assert "extra" in read_layout(spark, path).schema.fieldNames()


def test_empty_presplit_table(spark, scratch):
    path = fs.join(scratch, "t")
    schema = docs(spark, ["a"]).schema
    assert create_empty_table(spark, path, schema, ["m"])
    assert not create_empty_table(spark, path, schema, ["zzz"])
    assert read_layout(spark, path).split_points == ["m"]
    assert read_table(spark, path).count() == 0


def test_export_refuses_existing_folder_and_checks_sort_field(spark, scratch):
    src = fs.join(scratch, "src")
    write_new_table(spark, docs(spark, ["a", "b"]), src, [])
    out = fs.join(scratch, "out")
    export_json(spark, src, out)
    with pytest.raises(FileExistsError):
        export_json(spark, src, out)
    with pytest.raises(TypeError):
        export_randomized(spark, src, fs.join(scratch, "r"), num_splits=2, field="v")
    with pytest.raises(TableMissingError):
        export_json(spark, fs.join(scratch, "missing"), fs.join(scratch, "o2"))


def test_import_fails_on_bad_line_and_quarantines(spark, scratch):
    # Made-up landed lines for the test, one of them deliberately broken.
    lines = spark.createDataFrame(
        [
            ("f1", 1, '{"_id":"b","v":{"$int":"2"}}'),
            ("f1", 2, '{"_id":"a","v":1'),
            ("f1", 3, "  "),
            ("f2", 1, '{"_id":"b","v":3}'),
            ("f2", 2, '{"_id":"c","v":4,"V":5}'),
        ],
        "path string, line_no long, text string",
    ).withColumn("arrived", F.current_timestamp())
    schema = docs(spark, ["a"]).schema
    sink = fs.join(scratch, "sink")
    with pytest.raises(Exception):
        import_json(spark, lines, sink, schema=schema)
    with pytest.raises(TableMissingError):
        read_table(spark, sink)
    q = fs.join(scratch, "quarantine")
    import_json(spark, lines, sink, schema=schema, quarantine=q)
    assert {r["_id"]: r["v"] for r in read_table(spark, sink).collect()} == {"b": 2}
    reasons = {(r["path"], r["line_no"]): r["reason"] for r in spark.read.parquet(q).collect()}
    assert reasons == {("f1", 2): "malformed", ("f2", 1): "duplicate_key", ("f2", 2): "case_clash"}


def test_copy_by_range_resumes(spark, scratch, monkeypatch):
    from keyshelf.plans import resumable

    src, sink = fs.join(scratch, "src"), fs.join(scratch, "sink")
    keys = [f"k{i:03d}" for i in range(60)]
    write_new_table(spark, docs(spark, keys), src, [])
    commit_load, loads = resumable.commit_load, []

    def stop_at_second(*args):
        loads.append(args[4])
        if len(loads) == 2:
            raise KeyboardInterrupt
        return commit_load(*args)

    monkeypatch.setattr(resumable, "commit_load", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        copy_by_range(spark, src, sink, ["k020", "k040"])
    assert sorted(r["_id"] for r in read_table(spark, sink).collect()) == keys[:20]
    copy_by_range(spark, src, sink, ["k020", "k040"])
    copy_by_range(spark, src, sink, ["k020", "k040"])
    assert len(loads) == 4 and read_version(spark, sink).ranges[0] == loads[0]
    assert [r["_id"] for r in written_positions(spark, sink).orderBy("pos").collect()] == keys


def test_copy_by_range_reads_its_source_once(spark, scratch, monkeypatch):
    """Rows read for many ranges are no more than for one: a pass to count and a pass to deal them out."""
    src, sink = fs.join(scratch, "src"), fs.join(scratch, "sink")
    keys = [f"k{i:03d}" for i in range(60)]
    docs(spark, keys).write.parquet(src)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(key):
        read.add(1)
        return key

    seen = seen.asNondeterministic()
    monkeypatch.setattr(resumable, "read_source", lambda spark, path: spark.read.parquet(path).withColumn("_id", seen("_id")))
    copy_by_range(spark, src, sink, keys[1:40])
    # The range shuffle reads its input twice, once for a sample.
    assert len(keys) <= read.value <= 3 * len(keys)
    assert [r["_id"] for r in written_positions(spark, sink).orderBy("pos").collect()] == keys


def test_write_tasks_stay_small_for_large_inputs(spark, scratch):
    """A sorted write holds many times its compressed input in memory, so no task gets more than 32 MB of it."""
    path = fs.join(scratch, "large")
    spark.range(2_000_000).selectExpr("uuid() as _id").coalesce(2).write.option("compression", "none").parquet(path)
    source = spark.read.parquet(path)
    assert input_bytes(source) / selected_partitions(source, source) <= 32 << 20


def test_one_range_over_many_tasks_stays_in_key_order(spark, scratch, monkeypatch):
    from keyshelf.operators import sizing

    src = fs.join(scratch, "src")
    keys = [f"k{i:05d}" for i in range(3000)]
    docs(spark, list(reversed(keys))).repartition(5).write.parquet(src)
    monkeypatch.setattr(sizing, "TARGET_BYTES", 2_000)
    df = spark.read.parquet(src)
    assert sizing.write_partitions(df, target=2_000) > 8
    path = fs.join(scratch, "t")
    write_new_table(spark, df, path, ["k02900"], partitions=sizing.write_partitions(df, target=2_000))
    load = read_version(spark, path).ranges[0]
    files = fs.list_names(spark, fs.join(path, f"_load={load}", "range_id=0"))
    assert len([f for f in files if f.endswith(".parquet")]) > 1
    assert [r["_id"] for r in written_positions(spark, path).orderBy("pos").collect()] == keys
    assert all(r["sorted"] and r["in_bounds"] for r in layout_report(spark, path).collect())


def test_exact_ranks_over_many_buckets(spark):
    from keyshelf.operators.rank import keys_at_ranks

    keys = [f"k{i:05d}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "_id string").repartition(7)
    ranks = [0, 1, 777, 2500, 4998, 4999]
    assert keys_at_ranks(df, ranks, bucket_rows=300) == {r: keys[r] for r in ranks}


def test_import_from_files_numbers_lines_across_splits(spark, scratch):
    # Made-up landed file for the test: many good lines, a broken one and a repeat.
    landing = fs.join(scratch, "landing")
    texts = [f'{{"_id":"k{i:04d}","v":{{"$int":"{i}"}}}}' for i in range(3000)]
    texts[1234] = '{"_id":"broken"'
    texts[2500] = '{"_id":"k0007","v":1}'
    spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.text(landing)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        schema = docs(spark, ["a"]).schema
        with pytest.raises(Exception):
            import_json(spark, landing, fs.join(scratch, "strict"), schema=schema)
        with pytest.raises(TableMissingError):
            read_table(spark, fs.join(scratch, "strict"))
        q = fs.join(scratch, "q")
        import_json(spark, landing, fs.join(scratch, "sink"), schema=schema, quarantine=q)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r["line_no"], r["reason"]) for r in spark.read.parquet(q).collect()} == {
        (1235, "malformed"), (2501, "duplicate_key")}
    got = {r["_id"]: r["v"] for r in read_table(spark, fs.join(scratch, "sink")).collect()}
    assert len(got) == 2998 and got["k0007"] == 7 and got["k2999"] == 2999


def test_assign_key_and_binary_sort_key(spark):
    from keyshelf.operators.keying import assign_key, binary_sort_key

    df = spark.createDataFrame([("a", 1, b"\x00"), ("b", 2, None)], "_id string, n bigint, f binary")
    keyed = assign_key(df, "n")
    assert [tuple(r) for r in keyed.orderBy("n").collect()] == [("1", 1, bytearray(b"\x00")), ("2", 2, None)]
    with pytest.raises(Exception):
        assign_key(df.union(spark.createDataFrame([("c", None, None)], df.schema)), "n").collect()
    with pytest.raises(TypeError):
        binary_sort_key(df, "n")
    assert binary_sort_key(df, "f").columns == ["_id", "n", "f", "sort_key"]


def test_import_with_quarantine_reruns_to_the_same_result(spark, scratch):
    # Made-up landed lines for the test, one of them deliberately broken.
    lines = spark.createDataFrame(
        [("f", 1, '{"_id":"a","v":1}'), ("f", 2, "{oops"), ("f", 3, '{"_id":"a","v":2}')],
        "path string, line_no long, text string",
    ).withColumn("arrived", F.current_timestamp())
    schema = docs(spark, ["a"]).schema
    sink, q = fs.join(scratch, "sink"), fs.join(scratch, "q")
    import_json(spark, lines, sink, schema=schema, quarantine=q)
    import_json(spark, lines, sink, schema=schema, quarantine=q)
    assert [tuple(r) for r in read_table(spark, sink).select("_id", "v").collect()] == [("a", 1)]
    assert sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(q).collect()) == [
        (2, "malformed"), (3, "duplicate_key")]


def test_randomized_export_orders_unsigned_bytes_nulls_first(spark, scratch):
    from keyshelf.sources.json_lines import file_positions, read_json_lines

    # field1 values in ascending unsigned order, with a tie broken by key
    values = [("k9", None), ("k1", b"\x00"), ("k8", b"\x00\x00"), ("k2", b"\x7f"), ("k7", b"\x80"),
              ("k3", b"\xff"), ("k4", b"\xff")]
    df = spark.createDataFrame(values, "_id string, field1 binary").repartition(3)
    src = fs.join(scratch, "src")
    write_new_table(spark, df, src, [])
    out = fs.join(scratch, "out")
    export_randomized(spark, src, out, num_splits=2)
    lines = file_positions(read_json_lines(spark, out))
    order = [r["_id"] for r in lines.select(F.get_json_object("text", "$._id").alias("_id"), "pos").orderBy("pos").collect()]
    assert order == ["k9", "k1", "k8", "k2", "k7", "k3", "k4"]
    assert len({r["path"] for r in lines.select("path").collect()}) <= 4


def test_several_tasks_prepare_each_file_of_a_randomized_export(spark, scratch, monkeypatch):
    from keyshelf.operators import line_files
    from keyshelf.plans import export

    monkeypatch.setattr(export, "TARGET_BYTES", 500)
    monkeypatch.setattr(line_files, "BLOCK_LINES", 7)
    rows = [(f"k{n:03d}", bytes([n * 37 % 251])) for n in range(250)]
    src, out = fs.join(scratch, "src"), fs.join(scratch, "out")
    write_new_table(spark, spark.createDataFrame(rows, "_id string, field1 binary"), src, ["k100"])
    export_randomized(spark, src, out, num_splits=2)
    lines = spark.read.text(out).select(F.input_file_name().alias("file"), F.get_json_object("value", "$._id").alias("_id"))
    files = {}
    for r in lines.collect():
        files.setdefault(r["file"], []).append(r["_id"])
    assert len(files) == 4 and min(map(len, files.values())) > 30
    assert [k for f in sorted(files) for k in files[f]] == [k for k, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_empty_tables_export_and_presplit(spark, scratch):
    schema = docs(spark, ["a"]).schema
    empty = spark.createDataFrame([], schema)
    src = fs.join(scratch, "src")
    write_new_table(spark, empty, src, ["m"])
    assert read_table(spark, src).count() == 0
    out = fs.join(scratch, "out")
    export_json(spark, src, out)
    assert spark.read.text(out).count() == 0
    assert create_empty_table(spark, fs.join(scratch, "p"), schema, read_layout(spark, src).split_points)
    assert read_layout(spark, fs.join(scratch, "p")).split_points == ["m"]


def test_variant_import_keeps_kinds_and_null_versus_absent(spark, scratch):
    # Made-up landed lines for the test: the same field as number, string, object, null and absent.
    lines = spark.createDataFrame(
        [("f", 1, '{"_id":"a","v":1}'), ("f", 2, '{"_id":"b","v":"x"}'), ("f", 3, '{"_id":"c","v":{"k":1}}'),
         ("f", 4, '{"_id":"d","v":null}'), ("f", 5, '{"_id":"e","V":2,"v":3}'), ("f", 6, '{"_id":"f"}')],
        "path string, line_no long, text string",
    ).withColumn("arrived", F.current_timestamp())
    sink = fs.join(scratch, "sink")
    import_json(spark, lines, sink, variant=True)
    got = {
        r["_id"]: (r["kind"], r["isnull"], r["V"], r["absent"])
        for r in read_table(spark, sink).select(
            "_id",
            F.schema_of_variant(F.try_variant_get("doc", "$.v", "variant")).alias("kind"),
            F.is_variant_null(F.try_variant_get("doc", "$.v", "variant")).alias("isnull"),
            F.try_variant_get("doc", "$.V", "int").alias("V"),
            F.try_variant_get("doc", "$.v", "variant").isNull().alias("absent"),
        ).collect()
    }
    assert got["a"][0] == "BIGINT" and got["b"][0] == "STRING" and got["c"][0].startswith("OBJECT")
    assert got["d"][1] is True and got["d"][3] is False
    assert got["f"][3] is True
    assert got["e"][2] == 2


def test_import_keeps_the_greatest_value_of_a_field(spark, scratch):
    # Made-up landed lines for the test: one key three times with different versions.
    lines = spark.createDataFrame(
        [("f", 1, '{"_id":"a","v":5}'), ("f", 2, '{"_id":"a","v":9}'), ("g", 1, '{"_id":"a","v":7}'),
         ("g", 2, '{"_id":"b"}')],
        "path string, line_no long, text string",
    ).withColumn("arrived", F.current_timestamp())
    sink = fs.join(scratch, "sink")
    import_json(spark, lines, sink, schema=docs(spark, ["a"]).schema, order_by="v")
    assert {r["_id"]: r["v"] for r in read_table(spark, sink).collect()} == {"a": 9, "b": None}


def _lines_of(spark, texts, path="made-up.jsonl"):
    rows = [(path, i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "path string, line_no long, text string")
    return lines.withColumn("arrived", F.lit("2026-01-01").cast("timestamp"))


def test_new_table_keeps_key_order_when_tasks_spill(spark, scratch):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("_id"), "id")
    write_new_table(spark, rows, fs.join(scratch, "spilled"), partitions=2)  # the session spills sorts early
    report = layout_report(spark, fs.join(scratch, "spilled")).collect()
    assert report and all(r["sorted"] for r in report)


def test_every_load_adds_its_rejected_lines(spark, scratch):
    """Made-up lines: two loads share a quarantine, and each line is loaded or rejected."""
    schema = spark.createDataFrame([], "_id string, n long").schema
    deep = '{"_id": "deep", "n": ' + "[" * 1100 + "]" * 1100 + "}"
    long_number = '{"_id": "long", "n": ' + "9" * 1500 + "}"
    loads = [['{"_id": "a", "n": 1}', "{broken", deep, long_number], ['{"_id": "b"}', '{"_id": "x\\ud800"}', "[]"]]
    q = fs.join(scratch, "shared-quarantine")
    for k, texts in enumerate(loads):
        for _ in range(2):  # the second run repeats a load whose table was not finished
            sink = fs.join(scratch, f"load-{k}-{_}")
            import_json(spark, _lines_of(spark, texts, f"{k}.jsonl"), sink, schema=schema, quarantine=q)
    rejected = {(r["path"], r["line_no"]) for r in spark.read.parquet(q).collect()}
    assert rejected == {("0.jsonl", 2), ("0.jsonl", 3), ("0.jsonl", 4), ("1.jsonl", 2), ("1.jsonl", 3)}
    assert spark.read.parquet(q).count() == len(rejected)


def test_a_rerun_with_fewer_tasks_replaces_a_stopped_write(spark, scratch, monkeypatch):
    from keyshelf.operators import layout

    path, keys = fs.join(scratch, "t"), [f"k{i:03d}" for i in range(200)]

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(layout, "commit", stop)
        write_new_table(spark, docs(spark, keys), path, partitions=8)
    with pytest.raises(TableMissingError):
        read_table(spark, path)
    write_new_table(spark, docs(spark, keys), path, partitions=3)
    assert [r["_id"] for r in written_positions(spark, path).orderBy("pos").collect()] == keys
