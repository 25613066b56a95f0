"""Export then import is the identity: a property test over generated documents."""

import datetime as dt
import decimal
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyshelf.functions.tagged_json import decode_fields, encode_columns

SCHEMA = (
    "_id string, i int, l bigint, d double, dec decimal(18,2), b binary, day date, ts timestamp, "
    "tags array<string>, parcels array<struct<sku:string,qty:int,w:double>>, "
    "dest struct<city:string,geo:struct<lat:double,lon:double>>"
)

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
doubles = st.floats(allow_nan=True, allow_infinity=True)
decimals = st.decimals(min_value=-10**15, max_value=10**15, places=2, allow_nan=False, allow_infinity=False)
days = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31))
times = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
    lambda t: t.replace(tzinfo=dt.timezone.utc)
)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


documents = st.tuples(
    maybe(st.integers(-(2**31), 2**31 - 1)),
    maybe(st.integers(-(2**63), 2**63 - 1)),
    maybe(doubles),
    maybe(decimals),
    maybe(st.binary(max_size=40)),
    maybe(days),
    maybe(times),
    maybe(st.lists(maybe(texts), max_size=4)),
    maybe(st.lists(maybe(st.tuples(maybe(texts), maybe(st.integers(-5, 5)), maybe(doubles))), max_size=3)),
    maybe(st.tuples(maybe(texts), maybe(st.tuples(maybe(doubles), maybe(doubles))))),
)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents, min_size=1, max_size=25))
def test_encode_decode_round_trip(spark, rows):
    data = [(f"k{i}",) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    text = df.select(encode_columns(df).alias("v"))
    back = text.select(*decode_fields(F.parse_json("v"), df.schema))
    want = {r["_id"]: r.asDict(recursive=True) for r in df.collect()}
    got = {r["_id"]: r.asDict(recursive=True) for r in back.collect()}
    assert want.keys() == got.keys()
    for k in want:
        assert same(want[k], got[k]), (want[k], got[k])
