"""Streams over several micro-batches: how often they write their table, and what is left after a stop."""

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyshelf.operators.layout import create_empty_table, write_new_table
from keyshelf.sources.table import TableMissingError, read_table, versions
from keyshelf.streaming.streams import import_stream, upsert_stream

ARRIVING = "_id string, v long, batch_id long, batch_pos long, loaded_at timestamp"


def _arriving(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, ARRIVING).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ARRIVING).option("maxFilesPerTrigger", 1).parquet(folder)


def _stored(spark, table):
    write_new_table(spark, spark.createDataFrame([("a", 0), ("z", 0)], "_id string, v long"), table, ["m"])


def test_available_batches_are_merged_together(spark, scratch):
    table = f"{scratch}/table"
    _stored(spark, table)
    stream = _arriving(spark, f"{scratch}/in", [[("a", n, n, 1, None), (f"b{n}", n, n, 2, None)] for n in (1, 2, 3)])
    for _ in range(2):
        upsert_stream(stream, table, f"{scratch}/checkpoint").awaitTermination()
    assert {r["_id"]: r["v"] for r in read_table(spark, table).collect()} == {"a": 3, "b1": 1, "b2": 2, "b3": 3, "z": 0}
    assert len(versions(spark, table)) == 2


def test_rows_of_a_run_that_could_not_merge_are_merged_later(spark, scratch):
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    stream = _arriving(spark, f"{scratch}/in", [[("a", 1, 1, 1, None)], [("b", 2, 2, 1, None)]])
    with pytest.raises(TableMissingError):
        upsert_stream(stream, table, checkpoint)
    _stored(spark, table)
    upsert_stream(stream, table, checkpoint).awaitTermination()
    assert {r["_id"]: r["v"] for r in read_table(spark, table).collect()} == {"a": 1, "b": 2, "z": 0}


@pytest.mark.parametrize("bad", ["", "no object\n"])
def test_available_files_are_imported_together(spark, scratch, tmp_path, bad):
    schema = StructType([StructField("_id", StringType()), StructField("v", LongType())])
    for n in (1, 2, 3):
        path = tmp_path / f"{n}.json"
        path.write_text((bad if n == 2 else "") + f'\n{{"_id":"a","v":{n}}}\n{{"_id":"b{n}","v":{n}}}\n')
        os.utime(path, (n * 1000, n * 1000))
    table, aside = f"{scratch}/table", f"{scratch}/aside"
    create_empty_table(spark, table, schema, ["b"])
    import_stream(spark, str(tmp_path), table, aside, f"{scratch}/checkpoint", schema, files_per_batch=1).awaitTermination()
    assert {r["_id"]: r["v"] for r in read_table(spark, table).collect()} == {"a": 3, "b1": 1, "b2": 2, "b3": 3}
    assert len(versions(spark, table)) == 2
    rejected = [(r["path"][-6:], r["line_no"], r["reason"]) for r in spark.read.parquet(aside).collect()]
    assert rejected == ([("2.json", 1, "malformed")] if bad else [])
