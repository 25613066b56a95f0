"""Imports from files: line numbers, documents over several lines, and inferred schemas."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from keyshelf import fs
from keyshelf.plans.import_json import import_json
from keyshelf.sources.json_documents import cut_documents, join_documents
from keyshelf.sources.table import TableMissingError, read_layout, read_table


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def land(spark, folder, texts):
    """One file per text."""
    fs.mkdirs(spark, folder)
    for n, text in enumerate(texts):
        fs.write_text(spark, fs.join(folder, f"{n}.json"), text)
    return folder


def values(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()}


def test_blank_lines_count_for_numbers_and_winners(spark, scratch, small_splits):
    """Made-up lines: many blank ones, two versions of a document and a broken line."""
    lines = ["", "  "] * 40 + ['{"_id":"a","v":1}'] + [""] * 60 + ["{broken"] + [""] * 30 + ['{"_id":"a","v":2}', '{"_id":"b","v":3}']
    landing = land(spark, fs.join(scratch, "landing"), ["\n".join(lines), '\n\n\n{"_id":"c","v":4}\n\n[]\n'])
    schema = spark.createDataFrame([], "_id string, v long").schema
    rejected, sink = fs.join(scratch, "rejected"), fs.join(scratch, "sink")
    import_json(spark, landing, sink, schema=schema, quarantine=rejected)
    assert values(read_table(spark, sink), "_id", "v") == {("a", 1), ("b", 3), ("c", 4)}
    name = F.element_at(F.split("path", "/"), -1)
    assert values(spark.read.parquet(rejected), name, "line_no", "reason", "text") == {
        ("0.json", 142, "malformed", "{broken"), ("0.json", 173, "duplicate_key", '{"_id":"a","v":2}'), ("1.json", 6, "not_object", "[]"),
    }
    good = land(spark, fs.join(scratch, "good"), ["\n".join(line for line in lines if "broken" not in line)])
    import_json(spark, good, fs.join(scratch, "latest"), schema=schema, keep="latest")
    assert values(read_table(spark, fs.join(scratch, "latest")), "_id", "v") == {("a", 2), ("b", 3)}


def random_value(rng, depth=0):
    kind = rng.randrange(7 if depth < 4 else 4)
    if kind == 4:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(5))]
    if kind > 4:
        return {f"f{n}": random_value(rng, depth + 1) for n in range(rng.randrange(5))}
    return [rng.randrange(99), 'a "quoted" } brace', "back\\slash\\", "]]}}{{[[é🙂"][kind]


def test_documents_over_several_lines_in_small_splits(spark, scratch, small_splits):
    """Made-up documents of many lines, several on a line, and one longer than many splits."""
    rng = random.Random(4)
    files, expected = [], []
    for file in range(4):
        text = "\n \n" if file % 2 else ""
        for n in range(25):
            doc = {"_id": f"{file}-{n}", "v": random_value(rng)}
            if n == 7:
                doc["v"] = [[rng.randrange(9)] * 3 for _ in range(150)]
            expected.append((f"{file}.json", text.count("\n") + 1, doc))
            text += json.dumps(doc, indent=rng.choice([None, 0, 2, 7]), ensure_ascii=False) + rng.choice(["\n", "\n\n", " \n", " ", ""])
        files.append(text)
    landing = land(spark, fs.join(scratch, "landing"), files)
    parts = cut_documents(spark, landing)
    assert parts.rdd.getNumPartitions() > 100
    found = join_documents(parts.cache()).collect()
    key = lambda row: (row[0], row[2]["_id"])
    assert sorted([(r["path"].split("/")[-1], r["line_no"], json.loads(r["text"])) for r in found], key=key) == sorted(expected, key=key)


def test_multi_line_import_equals_one_per_line(spark, scratch, small_splits):
    docs = [{"_id": f"k{n:03d}", "v": n, "s": {"t": "} \" {" * (n % 3)}} for n in range(60)]
    schema = spark.createDataFrame([], "_id string, v long, s struct<t:string>").schema
    tables = []
    for indent in (None, 3):
        landing = land(spark, fs.join(scratch, f"landing-{indent}"), ["\n".join(json.dumps(d, indent=indent) for d in docs)])
        tables.append(fs.join(scratch, f"table-{indent}"))
        import_json(spark, landing, tables[-1], schema=schema, multi_line=indent is not None)
    one, other = (sorted(map(str, read_table(spark, t).collect())) for t in tables)
    assert one == other and len(one) == 60


@pytest.mark.parametrize("end", ['{"_id": "z",\n "v": [1,\n', '{"_id": "z"}\n}\n{"_id": "y"}', "null"])
def test_a_damaged_document_leaves_no_table(spark, scratch, small_splits, end):
    """Made-up file whose last document is cut off, or that closes a bracket too many."""
    text = "".join(json.dumps({"_id": str(n), "v": n}, indent=1) + "\n" for n in range(20)) + end
    schema = spark.createDataFrame([], "_id string, v long").schema
    with pytest.raises(Exception, match="rejected JSON line .*:81 " if end[0] != "{" or "[" in end else "rejected JSON line"):
        import_json(spark, land(spark, fs.join(scratch, "landing"), [text]), fs.join(scratch, "t"), schema=schema, multi_line=True)
    with pytest.raises(TableMissingError):
        read_table(spark, fs.join(scratch, "t"))


def test_inferred_schema(spark, scratch):
    """Made-up documents with tags, mixed kinds, names that differ in case, and reserved names."""
    texts = [
        '{"_id":"a","n":{"$int":"3"},"w":{"$int":"3"},"d":{"$date":"2026-01-02"},"s":{"x":"u","X":1},"m":1.50,"l":[{"q":1}],'
        '"p":{"$decimal":"12.30"},"note":"x","Note":{"$int":"7"},"range_id":4,"e":{},"f":1,"big":1,"bad":{"$date":"soon"}}',
        '{"_id":"b","n":{"$int":"4"},"w":5,"s":{"x":null},"m":"one","l":[],"p":7,"note":null,"f":2.5e0,"e":[1, {"a":2}],'
        '"big":123456789012345678901234567890,"bad":true,"t":{"$timestamp":"2026-01-02T03:04:05.000006Z"},"y":{"$binary":"AP8="}}',
    ]
    sink = fs.join(scratch, "sink")
    import_json(spark, land(spark, fs.join(scratch, "landing"), texts), sink, schema="infer")
    schema = read_layout(spark, sink).schema
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {
        "_id": "string", "n": "int", "w": "bigint", "d": "date", "s": "struct<X:bigint,x~2:string>", "m": "string",
        "l": "array<struct<q:bigint>>", "p": DecimalType(21, 2).simpleString(), "Note": "int", "note~2": "string", "range_id~2": "bigint",
        "e": "string", "f": "double", "big": "double", "bad": "string", "t": "timestamp", "y": "binary",
    }
    assert schema["note~2"].metadata == {"source_name": "note", "kinds": ["null", "text"]}
    rows = {r["_id"]: r.asDict(recursive=True) for r in read_table(spark, sink).collect()}
    a, b = rows["a"], rows["b"]
    assert (a["n"], a["w"], a["m"], a["s"], str(a["p"]), a["Note"], a["note~2"]) == (3, 3, "1.50", {"X": 1, "x~2": "u"}, "12.30", 7, "x")
    assert (b["w"], b["m"], str(b["p"]), b["f"], b["e"], b["big"], b["bad"]) == (5, "one", "7.00", 2.5, '[1, {"a": 2}]', 123456789012345678901234567890.0, "true")
    assert (a["e"], a["bad"], bytes(b["y"]), a["range_id~2"], str(a["d"])) == ("{}", "soon", b"\x00\xff", 4, "2026-01-02")
