from keyshelf import fs
from keyshelf.cli import main
from keyshelf.operators.layout import write_new_table
from keyshelf.sources.table import read_layout, read_table


def test_tools_from_the_command_line(spark, scratch, tables):
    src = fs.join(scratch, "src")
    docs = spark.read.parquet(f"{tables}/shipment_docs.parquet")
    write_new_table(spark, docs, src, ["00000030", "00040404"])
    copy = fs.join(scratch, "copy")
    assert main(["copy", "--src", src, "--sink", copy, "--start-key", "00000030", "--end-key", "00000039~",
                 "--fields", "acct, dest.geo.lat"], spark) == 0
    copied = read_table(spark, copy)
    assert copied.columns == ["_id", "acct", "dest"]
    assert copied.count() == docs.where("_id BETWEEN '00000030' AND '00000039~'").count()
    out = fs.join(scratch, "export")
    assert main(["export", "--src", src, "--sink", out], spark) == 0
    back = fs.join(scratch, "back")
    assert main(["import", "--src", out, "--sink", back, "--schema-from", src], spark) == 0
    assert read_table(spark, back).count() == docs.count()
    inferred = fs.join(scratch, "inferred")
    assert main(["import", "--src", out, "--sink", inferred, "--infer-schema"], spark) == 0
    schema = read_layout(spark, inferred).schema
    assert schema["created"].dataType.simpleString() == "timestamp"
    assert schema["field1"].dataType.simpleString() == "binary"
    assert schema["shipper"].dataType.simpleString() == "struct<flags:struct<priority:string,status:string>,key:bigint>"
    same = read_table(spark, inferred).select("_id", "created", "field1").exceptAll(docs.select("_id", "created", "field1"))
    assert same.count() == 0
    rnd = fs.join(scratch, "rnd")
    assert main(["export-randomized", "--src", src, "--sink", rnd, "--numsplit", "2"], spark) == 0
    assert spark.read.text(rnd).count() == docs.count()
    pre = fs.join(scratch, "pre")
    assert main(["presplit", "--src", src, "--sink", pre], spark) == 0
    assert read_layout(spark, pre).split_points == ["00000030", "00040404"]
