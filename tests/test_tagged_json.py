import datetime as dt
import decimal
import json
import math

from pyspark.sql import functions as F

from keyshelf.functions.tagged_json import decode_fields, encode_columns

SCHEMA = (
    "_id string, b boolean, i8 tinyint, i16 smallint, i32 int, i64 bigint, f float, d double, "
    "dec decimal(38,10), bin binary, day date, ts timestamp, ntz timestamp_ntz, "
    "iv interval day to second, arr array<bigint>, m map<string,date>, s struct<x:int>, txt string"
)

ODD_TEXT = 'quote " backslash \\ tab \t newline \n é zero​width \U0001F600'


def rows():
    return [
        (
            "full", True, 1, -2, 3, 2**53 + 1, 1.5, float("nan"),
            decimal.Decimal("-12.3400000000"), bytes(range(200)), dt.date(2026, 1, 31),
            dt.datetime(2026, 1, 2, 3, 4, 5, 7, tzinfo=dt.timezone.utc), dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
            dt.timedelta(days=1, hours=2, minutes=3, seconds=4), [1, None, 3], {"k": dt.date(2000, 2, 29)}, (9,), ODD_TEXT,
        ),
        ("nulls",) + (None,) * 17,
        ("empties", False, 0, 0, 0, 0, 0.0, -0.0, decimal.Decimal(0), b"", None, None, None, None, [], {}, (None,), ""),
    ]


def test_encode_then_decode_is_identity(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    text = df.select(encode_columns(df).alias("value"))
    back = text.select(*decode_fields(F.parse_json("value"), df.schema))
    want = {r["_id"]: r.asDict(recursive=True) for r in df.collect()}
    got = {r["_id"]: r.asDict(recursive=True) for r in back.collect()}
    assert want.keys() == got.keys()
    for key in want:
        for field, value in want[key].items():
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(got[key][field])
            else:
                assert got[key][field] == value, (key, field)


def test_tag_spellings(spark):
    df = spark.createDataFrame(rows()[:1], SCHEMA)
    doc = json.loads(df.select(encode_columns(df).alias("v")).first()["v"])
    assert doc["i64"] == {"$long": str(2**53 + 1)}
    assert doc["i32"] == {"$int": "3"}
    assert doc["dec"] == {"$decimal": "-12.3400000000"}
    assert doc["ts"] == {"$timestamp": "2026-01-02T03:04:05.000007Z"}
    assert doc["ntz"] == {"$timestamp_ntz": "1999-12-31T23:59:59.999999"}
    assert doc["day"] == {"$date": "2026-01-31"}
    assert doc["d"] == "NaN"
    assert doc["arr"] == [{"$long": "1"}, None, {"$long": "3"}]
    assert doc["txt"] == ODD_TEXT


def test_nulls_are_omitted_and_empty_struct_is_braces(spark):
    df = spark.createDataFrame(rows()[1:], SCHEMA)
    got = {r["_id"]: r["v"] for r in df.select("_id", encode_columns(df).alias("v")).collect()}
    assert got["nulls"] == '{"_id":"nulls"}'
    assert '"s":{}' in got["empties"]
    assert '"bin":{"$binary":""}' in got["empties"]


def test_plain_values_and_wrong_kinds(spark):
    # Made-up lines for the test: plain numbers, strings in numeric fields, epoch times.
    lines = [
        '{"declared": 23.7, "pieces": 4, "created": "2026-01-01T00:00:00", "day": {"$date": "2026-02-03"}}',
        '{"declared": "12.30", "pieces": 3.5, "created": 1777180298108}',
        '{"declared": {"$decimal": "1.005"}, "pieces": {"$int": "7"}, "created": {"$timestamp": "2026-01-01T00:00:00.000001Z"}}',
    ]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("declared decimal(18,2), pieces int, created timestamp, day date")
    got = [r.asDict() for r in df.select(*decode_fields(F.parse_json("t"), schema)).collect()]
    assert got[0]["declared"] == decimal.Decimal("23.70") and got[0]["pieces"] == 4
    assert got[0]["created"] is None and got[0]["day"] == dt.date(2026, 2, 3)
    assert got[1]["declared"] is None and got[1]["pieces"] is None and got[1]["created"] is None
    assert got[2]["declared"] == decimal.Decimal("1.01") and got[2]["pieces"] == 7
    assert got[2]["created"].replace(tzinfo=None) == dt.datetime(2026, 1, 1, 0, 0, 0, 1)
